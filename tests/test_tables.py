"""Keyed partition upserts and SQL over named views."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from transitlens.sources.sql import sql_over_views
from transitlens.streaming import tables
from transitlens.streaming.tables import read_keyed, upsert_partitions

SCHEMA = "k string, v long, p string"


def _table(spark, path):
    return sorted(((r["k"], r["v"], r["p"]) for r in read_keyed(spark, path, SCHEMA).collect()), key=str)


def test_upsert_replaces_touched_keys_only_and_is_idempotent(spark, scratch):
    path = f"{scratch}/t"
    first = spark.createDataFrame([("a", 1, "x"), ("b", 2, "x"), ("c", 3, "y"), (None, 4, None)], SCHEMA)
    upsert_partitions(spark, first, path, ["k"], "p", SCHEMA)
    change = spark.createDataFrame([("b", 20, "x"), ("d", 5, "x")], SCHEMA)
    upsert_partitions(spark, change, path, ["k"], "p", SCHEMA)
    once = _table(spark, path)
    upsert_partitions(spark, change, path, ["k"], "p", SCHEMA)
    assert _table(spark, path) == once
    assert sorted(once, key=str) == sorted([("a", 1, "x"), ("b", 20, "x"), ("d", 5, "x"), ("c", 3, "y"),
                                            (None, 4, None)], key=str)
    nulls = spark.createDataFrame([(None, 40, None)], SCHEMA)
    upsert_partitions(spark, nulls, path, ["k"], "p", SCHEMA)
    assert (None, 40, None) in _table(spark, path) and (None, 4, None) not in _table(spark, path)


def test_sql_over_views(spark):
    days = spark.createDataFrame([(dt.date(2020, 1, 1), 3), (dt.date(2020, 1, 2), 4)], "date date, rides long")
    out = sql_over_views(spark, "SELECT sum(rides) AS r FROM days WHERE date > DATE '2020-01-01'", days=days)
    assert out.select(F.col("r")).first()[0] == 4


def test_combine_runs_on_the_first_write(spark, scratch):
    path = f"{scratch}/c"

    def add_total(stored, incoming):
        rows = stored.where(F.col("k") != "total").unionByName(incoming)
        total = rows.groupBy("p").agg(F.lit("total").alias("k"), F.sum("v").alias("v"))
        return rows.unionByName(total.select("k", "v", "p"))

    upsert_partitions(spark, spark.createDataFrame([("a", 1, "x"), ("b", 2, "x")], SCHEMA), path, ["k"], "p",
                      SCHEMA, combine=add_total)
    assert ("total", 3, "x") in _table(spark, path)


def test_merges_leave_no_stored_rows_behind(spark, scratch):
    change = spark.createDataFrame([("a", 1, "x")], SCHEMA)
    upsert_partitions(spark, change, f"{scratch}/s", ["k"], "p", SCHEMA)
    upsert_partitions(spark, change, f"{scratch}/s", ["k"], "p", SCHEMA)
    assert os.listdir(f"{scratch}/s/_merges") == []


def test_a_merge_stopped_while_it_replaces_a_partition_is_finished_later(spark, scratch, monkeypatch):
    path = f"{scratch}/stopped"
    first = spark.createDataFrame([("a", 1, "x"), ("b", 2, "x"), ("c", 3, "y")], SCHEMA)
    upsert_partitions(spark, first, path, ["k"], "p", SCHEMA)
    change = spark.createDataFrame([("b", 20, "x")], SCHEMA)
    overwrite = tables._overwrite

    def stop_half_way(rows, path, partition):
        overwrite(rows.where("k = 'b'"), path, partition)  # the other rows are gone from the partition
        raise RuntimeError("stopped")

    monkeypatch.setattr(tables, "_overwrite", stop_half_way)
    with pytest.raises(RuntimeError, match="stopped"):
        upsert_partitions(spark, change, path, ["k"], "p", SCHEMA)
    assert _table(spark, path) == [("b", 20, "x"), ("c", 3, "y")]
    monkeypatch.setattr(tables, "_overwrite", overwrite)
    for _ in range(2):
        upsert_partitions(spark, change, path, ["k"], "p", SCHEMA)
        assert _table(spark, path) == [("a", 1, "x"), ("b", 20, "x"), ("c", 3, "y")]
    assert tables.finish_merges(spark, path, "p", SCHEMA) == 0
