"""Date-field audit of the raw feeds: null, unparseable and parsed span."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import ISO_DATE_TIME, SHORT_DATE_TIME, US_DATE, US_DATE_LOOSE
from transitlens.sources.tables import read_table


def _timestamp(fmt: str):
    return lambda c: F.to_date(F.try_to_timestamp(F.col(c), F.lit(fmt)))


def _date(fmt: str):
    return lambda c: F.try_to_date(F.col(c), fmt)


# (feed, date column, strict parser giving a date) for every dated raw feed.
DATE_FIELDS = (
    ("fhv_trips", "pickup_datetime", _timestamp(ISO_DATE_TIME)),
    ("turnstile_readings", "date", _date(US_DATE)),
    ("toll_traffic", "date", _date(US_DATE)),
    ("pedestrian_counts", "hour_beginning", _timestamp(SHORT_DATE_TIME)),
    ("checkpoint_throughput", "date", _date(US_DATE_LOOSE)),
    ("case_counts", "date_of_interest", _date(US_DATE)),
)


def audit_dates(feed: str, df: DataFrame, col: str, parse) -> DataFrame:
    """One row: rows, null rows, unparseable rows and the parsed date span."""
    parsed: Column = parse(col)
    return df.select(col).agg(
        F.lit(feed).alias("feed"), F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(col).isNull(), True)).alias("null_rows"),
        F.count(F.when(F.col(col).isNotNull() & parsed.isNull(), True)).alias("bad_rows"),
        F.min(parsed).alias("min_date"), F.max(parsed).alias("max_date"))


def feed_date_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    parts = [audit_dates(feed, read_table(spark, folder, feed), col, parse) for feed, col, parse in DATE_FIELDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
