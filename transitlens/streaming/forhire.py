"""Daily for-hire ride counts kept current from a stream of trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import date_prefix
from transitlens.streaming.runner import file_stream, run_available
from transitlens.streaming.tables import read_keyed, upsert_partitions

RIDES_SCHEMA = "day string, rides long, month string"


def run_fhv_rides_stream(spark: SparkSession, source_glob: str, schema, table: str, checkpoint: str,
                         max_files_per_trigger: int = 1) -> None:
    """Count rows per pickup-day text; each batch rewrites only changed days.

    The running counts live in the query's state; update mode emits the new
    total of every day a batch changed, and the merge replaces those rows in
    the daily table (partitioned by the day's month text).
    """
    trips = file_stream(spark, source_glob, schema, max_files_per_trigger)
    counts = trips.groupBy(date_prefix("pickup_datetime").alias("day")).agg(F.count(F.lit(1)).alias("rides"))

    def merge(batch: DataFrame, epoch: int) -> None:
        changes = batch.withColumn("month", F.substring("day", 1, 7))
        upsert_partitions(spark, changes, table, ["day"], "month", RIDES_SCHEMA)

    run_available(counts, merge, checkpoint)


def read_fhv_rides(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, RIDES_SCHEMA).select("day", "rides")
