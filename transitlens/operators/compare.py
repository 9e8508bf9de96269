"""Year-over-year comparisons: positional, calendar and same-weekday."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions.numeric import pct_change


def yoy_positional(series: DataFrame, value: str, prior_year: int, current_year: int, date: str = "date",
                   value_name: str | None = None) -> DataFrame:
    """Pair the n-th row of each year; the side without a row is NULL.

    Pairs are by position, so a missing day in either year shifts every later
    pair.  The input is an aggregated daily series, read once for both years.
    """
    name = value_name or value
    year = F.year(date)
    rows = series.where(year.isin(prior_year, current_year)).select(
        (year == current_year).alias("now"), F.col(date).alias("day"), F.col(value).alias("value"),
        (F.row_number().over(Window.partitionBy(year).orderBy(date)) - 1).cast("long").alias("ordinal"))
    side = lambda now, column: F.max(F.when(F.col("now") == now, F.col(column)))
    out = rows.groupBy("ordinal").agg(
        side(False, "day").alias("prior_date"), side(False, "value").alias(f"prior_{name}"),
        side(True, "day").alias("current_date"), side(True, "value").alias(f"current_{name}"))
    return out.withColumn("change_pct", pct_change(f"current_{name}", f"prior_{name}"))


def yoy_calendar(df: DataFrame, values: Sequence[str], period: str = "month_start",
                 keys: Sequence[str] = (), months: int = 12,
                 prior_names: dict[str, str] | None = None) -> DataFrame:
    """Each period beside the one ``months`` earlier, reading ``df`` once.

    Periods are unique for each key.  A day that the earlier month lacks is
    compared with that month's last: 29 February with 28 February.  Adds
    ``prior_<value>`` for every value; the percentage columns are left to the
    caller, which knows their names.
    """
    return _beside(df, F.add_months(period, -months), period, values, keys, prior_names)


def yoy_same_weekday(df: DataFrame, value: str, date: str = "date", days: int = 364, keys: Sequence[str] = ()) -> DataFrame:
    """Each date beside the same weekday a year earlier (``date - 364``), reading ``df`` once."""
    return _beside(df, F.date_sub(date, days), date, [value], keys).withColumn("prior_date", F.date_sub(date, days))


def _beside(df: DataFrame, earlier: Column, period: str, values: Sequence[str], keys: Sequence[str],
            prior_names: dict[str, str] | None = None) -> DataFrame:
    prior_names = prior_names or {v: f"prior_{v}" for v in values}
    # Every row counts twice: as itself, and as what a later period looks back to.
    both = df.withColumn("_now", F.explode(F.array(F.lit(True), F.lit(False))))
    both = both.withColumn("_meet", F.when(F.col("_now"), earlier).otherwise(F.col(period)))
    same = Window.partitionBy(*keys, "_meet")
    return (both.withColumns({prior_names[v]: F.max(F.when(~F.col("_now"), F.col(v))).over(same) for v in values})
            .where("_now").drop("_now", "_meet"))
