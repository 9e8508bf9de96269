"""Bike trip series kept current from trips arriving as files.

Repeated rows may arrive long after their first copy, so every distinct trip
is kept, in files beside the stream's checkpoint, by month.  Copies have the
same start time: a micro-batch is compared with the trips of its own months
only, and costs nothing for the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from transitlens.functions.dates import month_start
from transitlens.functions.numeric import seconds_to_hours
from transitlens.streaming.runner import file_stream, run_available
from transitlens.streaming.tables import read_keyed, replace_partitions

DAILY_SCHEMA = "date date, trips long, seconds long, month date"
SERIES_SCHEMA = "grain string, period_start date, trips long, seconds long, month date"


def _take_in(spark: SparkSession, batch: DataFrame, epoch: int, folder: str) -> DataFrame | None:
    """Store the trips of a micro-batch that earlier ones did not have.

    Returns the daily totals of all distinct trips in the months that the batch
    touches, or None for an empty batch.  A batch that is processed again after
    a stop replaces what it had stored.
    """
    trips = batch.withColumn("_month", month_start("starttime"))
    months = [r[0] for r in trips.select("_month").distinct().collect()]
    if not months:
        return None
    touched = F.col("_month").isin([m for m in months if m is not None])
    if None in months:
        touched = F.col("_month").isNull() | touched
    schema = StructType([*trips.schema, StructField("_epoch", LongType())])
    rows = trips.withColumn("_new", F.lit(1))
    known = read_keyed(spark, folder, schema)
    if known is not None:
        earlier = known.where(touched & (F.col("_epoch") < epoch)).drop("_epoch").withColumn("_new", F.lit(0))
        rows = earlier.unionByName(rows)
    new = rows.groupBy(*trips.columns).agg(F.min("_new").alias("_new")).where("_new = 1").drop("_new")
    new.write.mode("overwrite").partitionBy("_month").parquet(f"{folder}/_epoch={epoch}")
    stored = read_keyed(spark, folder, schema).where(touched & (F.col("_epoch") <= epoch))
    return stored.groupBy(F.to_date("starttime").alias("date"), F.col("_month").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tripduration").alias("seconds"))


def run_bike_stream(spark: SparkSession, source_glob: str, schema, daily_table: str, checkpoint: str,
                    max_files_per_trigger: int = 1) -> None:
    """Distinct trips and trip seconds per start day, kept in ``daily_table`` by month."""
    def merge(batch: DataFrame, epoch: int) -> None:
        daily = _take_in(spark, batch, epoch, f"{checkpoint}/trips")
        if daily is not None:
            replace_partitions(daily.select("date", "trips", "seconds", "month"), daily_table, "month")

    run_available(file_stream(spark, source_glob, schema, max_files_per_trigger), merge, checkpoint)


def _with_month_totals(daily: DataFrame) -> DataFrame:
    """Daily rows and one row for each month, from a single pass over the trips."""
    both = F.explode(F.array(F.struct(F.lit("day").alias("grain"), F.col("date").alias("period_start")),
                             F.struct(F.lit("month").alias("grain"), F.col("month").alias("period_start"))))
    return (daily.select(both.alias("period"), "trips", "seconds", "month")
            .groupBy("period.grain", "period.period_start", "month")
            .agg(F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds"))
            .select("grain", "period_start", "trips", "seconds", "month"))


def run_bike_series_stream(spark: SparkSession, source_glob: str, schema, series_table: str, checkpoint: str,
                           max_files_per_trigger: int = 1) -> None:
    """Daily and monthly bike series kept in one table, partitioned by month.

    A month's partition holds its daily rows and its monthly row, so each
    batch rewrites exactly the months whose days it changed, and every write
    leaves the monthly rows equal to the sum of their days.
    """
    def merge(batch: DataFrame, epoch: int) -> None:
        daily = _take_in(spark, batch, epoch, f"{checkpoint}/trips")
        if daily is not None:
            replace_partitions(_with_month_totals(daily), series_table, "month")

    run_available(file_stream(spark, source_glob, schema, max_files_per_trigger), merge, checkpoint)


def read_bike_daily(spark: SparkSession, daily_table: str) -> DataFrame:
    d = read_keyed(spark, daily_table, DAILY_SCHEMA)
    return d.select("date", "trips", seconds_to_hours("seconds").alias("hours"))


def read_bike_series(spark: SparkSession, series_table: str) -> DataFrame:
    """The series table in the long ``(grain, period_start, trips, hours)`` layout."""
    s = read_keyed(spark, series_table, SERIES_SCHEMA)
    return s.select("grain", "period_start", "trips", seconds_to_hours("seconds").alias("hours"))
