"""Per-device daily counter ranges kept current from streamed readings.

Late readings for earlier days still count, so the state keeps every
device-day's running minimum and maximum (no watermark); its size is the
number of device-days, not of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start, us_date
from transitlens.operators.aggregate import COUNTER_CAP
from transitlens.streaming.runner import file_stream, run_available
from transitlens.streaming.tables import read_keyed, upsert_partitions

DEVICE_SCHEMA = "unit string, scp string, date date, rides long, over_cap boolean, month date"


def run_turnstile_stream(spark: SparkSession, source_glob: str, schema, table: str, checkpoint: str,
                         cap: int = COUNTER_CAP, max_files_per_trigger: int = 1) -> None:
    readings = file_stream(spark, source_glob, schema, max_files_per_trigger)
    regular = readings.where(F.col("description") == "REGULAR").withColumn("day", us_date("date"))
    ranges = regular.where(F.col("day").isNotNull()).groupBy("unit", "scp", F.col("day").alias("date")).agg(
        (F.max("entries") - F.min("entries")).alias("rides"))

    def merge(batch: DataFrame, epoch: int) -> None:
        changes = batch.withColumns({"over_cap": F.col("rides") >= F.lit(cap), "month": month_start("date")})
        upsert_partitions(spark, changes, table, ["unit", "scp", "date"], "month", DEVICE_SCHEMA)

    run_available(ranges, merge, checkpoint)


def read_device_daily(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, DEVICE_SCHEMA).select("unit", "scp", "date", "rides", "over_cap")
