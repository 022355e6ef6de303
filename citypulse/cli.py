"""Command line: run the whole workflow or one step.

    python -m citypulse.cli workflow  --data-dir DIR --out OUT [--clock utc|local]
    python -m citypulse.cli step NAME --data-dir DIR --out OUT

``DIR`` holds the landed tables (trip_files, trips, taxi_zones,
weather_series as Parquet); ``OUT`` receives the step outputs.  Steps:
load_trips, lookup, centroids, weather, demand, quarantine, result.  The session comes
from ``spark-submit`` or is created locally.
"""

from __future__ import annotations

import argparse
import os
import sys

if __name__ == "__main__" and not __package__:
    # run as a script (spark-submit citypulse/cli.py): make the package importable
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from citypulse.plans import workflow
from citypulse.session import build_session
from citypulse.sources.tables import TAXI_ZONES, TRIP_FILES, TRIPS, WEATHER_SERIES, read_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="citypulse")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("workflow", help="run every step")
    one = sub.add_parser("step", help="run one step from the outputs of the steps before it")
    one.add_argument("name", help="for instance count_demand; see citypulse.plans.workflow")
    for p in (run, one):
        p.add_argument("--data-dir", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--clock", choices=["utc", "local"], default="utc")
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    tables = {name: read_table(spark, args.data_dir, name) for name in (TRIP_FILES, TRIPS, TAXI_ZONES, WEATHER_SERIES)}
    inputs = (spark, tables[TRIP_FILES], tables[TRIPS], tables[TAXI_ZONES], tables[WEATHER_SERIES], args.out, args.clock)
    if args.command == "workflow":
        print(f"rows written: {workflow.run_workflow(*inputs).count()}")
        return
    steps = workflow.steps(*inputs)
    if args.name not in steps:
        parser.error(f"no step {args.name}; choose one of {', '.join(steps)}")
    done = steps[args.name]()
    if isinstance(done, int):
        print(f"rows written: {done}")
    else:
        done.show()


if __name__ == "__main__":
    main()
