"""Structured Streaming forms of the demand jobs.

Each ``start_*`` function wires a streaming query from a streaming source
DataFrame (or a landing folder) to its sink and returns the running
``StreamingQuery``; progress lives in the given checkpoint folder, so a
restarted query resumes where it stopped without losing or repeating input.
"""
