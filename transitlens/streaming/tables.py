"""Keyed Parquet tables updated in place, one partition at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def read_keyed(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The table at ``path`` with an explicit schema, or None if it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _overwrite(rows: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions of the table at ``path`` that ``rows`` has."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def replace_partitions(rows: DataFrame, path: str, partition: str) -> None:
    """Replace whole partitions of the table at ``path`` with ``rows``, which must not come from it.

    The caller can make ``rows`` again if the write is stopped on the way.
    """
    _overwrite(rows.hint("rebalance", F.col(partition)), path, partition)


def _folder(spark: SparkSession, path: str):
    """A path and the file system that holds it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def finish_merges(spark: SparkSession, path: str, partition: str, schema: str) -> int:
    """Write again what an earlier run had merged when it was stopped; returns how many merges.

    Replacing a partition removes its old files before the new ones are in
    place, so a stop in between would lose the rows that no later change
    brings back.  The merged rows are still under ``_merges`` in the table,
    which readers ignore.  They stay there, marked as applied.
    """
    merges, files = _folder(spark, f"{path}/_merges")
    if not files.exists(merges):
        return 0
    done = 0
    for entry in files.listStatus(merges):
        merge = entry.getPath().toString()
        ready, applied = (_folder(spark, f"{merge}/{mark}")[0] for mark in ("_READY", "_APPLIED"))
        if files.exists(ready) and not files.exists(applied):
            _overwrite(spark.read.schema(schema).parquet(merge), path, partition)
            files.create(applied).close()
            done += 1
    return done


def upsert_partitions(spark: SparkSession, changes: DataFrame, path: str, keys: Sequence[str],
                      partition: str, schema: str,
                      combine: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> None:
    """Merge ``changes`` into the partitioned table at ``path``.

    Only partitions that ``changes`` touches are read and rewritten (dynamic
    partition overwrite), so a batch costs the size of its partitions, not of
    the table.  By default a changed key replaces the stored row; ``combine``
    may instead decide between stored and incoming rows.  The merged rows are
    stored under ``_merges`` in the table before the overwrite, so the write
    never reads the files it replaces, and a merge that was stopped on the way
    is finished by the next one.  Re-applying the same changes leaves the table
    unchanged.  One writer at a time.
    """
    finish_merges(spark, path, partition, schema)
    changes = changes.persist()
    touched = [r[0] for r in changes.select(partition).distinct().collect()]
    if not touched:
        changes.unpersist()
        return
    existing = read_keyed(spark, path, schema)
    if existing is not None:
        present = [t for t in touched if t not in (None, "")]  # null and empty text share a folder
        cond = F.col(partition).isin(present)
        if len(present) < len(touched):
            cond = cond | F.col(partition).isNull()
        existing = existing.where(cond)
    cols = [c.split()[0].strip("`") for c in schema.split(",")]
    incoming = changes.select(*cols)
    if combine is not None:
        stored = existing if existing is not None else spark.createDataFrame([], schema)
        merged = combine(stored.select(*cols), incoming)
    elif existing is None:
        merged = incoming
    else:
        kept = existing.alias("e").join(incoming.select(*keys).alias("i"), _null_safe_keys(keys), "left_anti")
        merged = kept.select(*cols).unionByName(incoming)
    # Rows are dealt by table partition; adaptive execution splits a large one over several files.
    merge = f"{path}/_merges/{uuid.uuid4().hex}"
    merged.hint("rebalance", F.col(partition)).write.parquet(merge)
    folder, files = _folder(spark, merge)
    files.create(_folder(spark, f"{merge}/_READY")[0]).close()
    _overwrite(spark.read.schema(schema).parquet(merge), path, partition)
    files.delete(folder, True)
    changes.unpersist()


def _null_safe_keys(keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(f"e.{k}").eqNullSafe(F.col(f"i.{k}"))
        cond = c if cond is None else cond & c
    return cond
