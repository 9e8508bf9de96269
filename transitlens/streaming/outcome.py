"""Merging dated case-count extracts into a persistent daily outcome table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start, us_date
from transitlens.plans.outcome import MEASURES
from transitlens.streaming.tables import read_keyed, upsert_partitions

OUTCOME_SCHEMA = ("date date, case_count long, hospitalized_count long, death_count long, "
                  "extract_date date, month date")


def _later_wins(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per date keep the row of the latest extract; an incoming row wins ties."""
    both = (existing.withColumn("_incoming", F.lit(1)).unionByName(incoming.withColumn("_incoming", F.lit(2))))
    w = Window.partitionBy("date").orderBy(F.col("extract_date").desc(), F.col("_incoming").desc())
    return both.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_incoming")


def apply_extract(spark: SparkSession, extract: DataFrame, table: str) -> None:
    """Insert new dates and replace dates this extract restates (same or later).

    ``extract`` holds raw case-count rows of one extract.  Applying the same
    extract again changes nothing.
    """
    rows = extract.withColumn("date", us_date("date_of_interest")).where(F.col("date").isNotNull())
    rows = rows.select("date", *MEASURES, "extract_date", month_start("date").alias("month"))
    upsert_partitions(spark, rows, table, ["date"], "month", OUTCOME_SCHEMA, combine=_later_wins)


def read_outcomes(spark: SparkSession, table: str) -> DataFrame:
    return read_keyed(spark, table, OUTCOME_SCHEMA).drop("month")
