"""Structured Streaming jobs and persistent keyed tables.

Streams read files as they land in a folder (a glob over arrival folders),
keep running aggregates in Spark's checkpointed state, and merge each
micro-batch's changed rows into a partitioned Parquet table.  A restart
resumes from the checkpoint: committed batches are not replayed, and a
batch interrupted before its commit is replayed with the same content,
which the idempotent merge absorbs.
"""
