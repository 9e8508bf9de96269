"""Stored intermediate tables and what they leave on disk."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from transitlens.session import materialize, staged


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = [files.apply(i).getName() for i in range(files.size())]
    return {name for name in names if name.startswith("shuffle_")}


def test_storing_a_table_leaves_no_shuffle_files(spark):
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    left = []
    for _ in range(4):  # soon after each write, before garbage collection could remove them
        before = _shuffle_files(spark)
        kept = materialize(rows)
        time.sleep(0.3)
        left.append(len(_shuffle_files(spark) - before))
        before = _shuffle_files(spark)
        with staged(rows) as stage:
            time.sleep(0.3)
            left.append(len(_shuffle_files(spark) - before))
            assert stage.columns == ["k", "count"]
    assert left == [0] * 8
    assert {r["count"] for r in kept.collect()} == {142, 143}
