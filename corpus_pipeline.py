"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and is saved before the
next one reads it, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.llm import quality, queries, toxicity
from citypulse.llm.jaccard_join import near_duplicate_groups
from citypulse.llm.mixing import add_places
from citypulse.llm.packing import pack_documents
from citypulse.llm.scratch import ScratchTables
from citypulse.llm.tokens import tokenizer_path
from citypulse.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold.

    Every row is judged by its own text, so repeated rows share their fate,
    null ids do not matter, and null and empty texts stay.
    """
    lexicon = queries.toxicity_lexicon(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity_of(F.col("text"), lexicon) < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier of good quality than not.

    Every row is judged by its own text, null texts as empty ones.
    """
    network = queries.quality_network(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality.quality_of(F.col("text"), network) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, and one row of each repeated document."""
    scratch = ScratchTables(spark, "near-duplicates")
    rows = _different_documents(docs, scratch)
    groups = near_duplicate_groups(rows.select(F.col("key").alias("doc_id"), "document.text"), scratch)
    copies = groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("key"))
    return rows.join(copies, "key", "left_anti").select("document.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, in files and rows ordered so that sources follow their target weights throughout.

    Every row stays, whatever is null or repeated; rows without a source form one of their own.
    """
    return (_in_mix(docs).repartitionByRange("position").sortWithinPartitions("position")
            .select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences, which follow the order of the mix.

    A null or empty text has its end token only.  Documents without an id keep
    a null ``doc_id`` and can be told apart by their place alone.
    """
    # saved files have no order that a reader can rely on, so the places are worked out again
    placed = _in_mix(docs.select("doc_id", "text", "source")).select("document.doc_id", "document.text", "position")
    return pack_documents(placed, tokenizer_path(), ScratchTables(spark, "packing"), order="position")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    saved = ScratchTables(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved.save(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


def _different_documents(docs: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Every different pair of id and text once, as ``document`` with a ``key`` of its own.

    The key is the id.  Texts without an id, and all but one of those that
    share an id, get a key from their content above all usual ids.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.xxhash64("text").alias("text_hash"),
                       F.struct(*docs.columns).alias("document"))
    repeated = scratch.save(rows.groupBy("key").agg(F.count("*").alias("times"), F.min("text_hash").alias("first"))
                            .filter("times > 1 OR key IS NULL").drop("times"), "repeated")
    if repeated.isEmpty():
        return rows.select("key", "document")
    single = rows.filter("key IS NOT NULL").join(repeated, "key", "left_anti").select("key", "document")
    unclear = (rows.join(repeated, "key").unionByName(rows.filter("key IS NULL"), allowMissingColumns=True)
               .dropDuplicates(["key", "text_hash"]))
    by_content = F.shiftrightunsigned(F.xxhash64("key", "text_hash"), 2).bitwiseOR(F.lit(1 << 62))
    return single.union(unclear.select(
        F.when(F.col("text_hash") == F.col("first"), F.col("key")).otherwise(by_content).alias("key"), "document"))


def _in_mix(docs: DataFrame) -> DataFrame:
    """Every row as ``document``, with its ``position`` in the mix; ids may be null or repeated."""
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", F.struct(*docs.columns).alias("document"))
    return add_places(rows, ["doc_id", "text_hash"])
