"""Counts and sums per period, and cumulative-counter usage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start

COUNTER_CAP = 1_000_000  # device-days at or above this many entries are implausible


def daily_trips(df: DataFrame, ts: str, seconds: str | None = None,
                keys: Sequence[str] = ()) -> DataFrame:
    """Trips (and summed integer seconds) per start day.

    A trip belongs wholly to the day it starts.  Seconds stay integers so
    that monthly roll-ups are exact; divide by 3600 at the end.
    """
    aggs = [F.count(F.lit(1)).alias("trips")]
    if seconds:
        aggs.append(F.sum(seconds).alias("seconds"))
    return df.groupBy(*keys, F.to_date(F.col(ts)).alias("date")).agg(*aggs)


def roll_up_months(daily: DataFrame, measures: Sequence[str], keys: Sequence[str] = (),
                   date: str = "date") -> DataFrame:
    """Sum daily rows into months (``month_start`` = first day of month)."""
    return (daily.groupBy(*keys, month_start(date).alias("month_start"))
            .agg(*[F.sum(m).alias(m) for m in measures]))


def part_sums(df: DataFrame, group: Sequence[Column | str], parts: Sequence[str]) -> DataFrame:
    """Each part summed separately per group (NULLs skipped; NULL if a part has no value)."""
    return df.groupBy(*group).agg(*[F.sum(p).alias(p) for p in parts])


def added_parts(parts: Sequence[str]) -> Column:
    """The sum of already-summed parts: NULL when any part sum is NULL.

    With ``part_sums`` this gives ``sum(a) + sum(b)``: a row with one NULL
    part still counts its other part, and a group in which a part has no
    value at all gives NULL.  Never ``sum(a + b)``.
    """
    total = F.col(parts[0])
    for p in parts[1:]:
        total = total + F.col(p)
    return total


def daily_text_count(df: DataFrame, day: Column, name: str = "rides") -> DataFrame:
    """Rows per day text; a NULL day is its own group."""
    return df.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias(name))


def counter_daily_range(df: DataFrame, device: Sequence[str], date: Column | str,
                        counter: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Usage per device and day: largest minus smallest counter reading.

    Readings between a device's last reading of one day and its first of the
    next are not counted; a lone reading gives 0.  Partial aggregation keeps
    the shuffle to one row per device-day and map task.
    """
    d = F.col(date) if isinstance(date, str) else date
    return (df.groupBy(*device, d.alias("date"))
            .agg((F.max(counter) - F.min(counter)).alias("rides"), *extra))


def counter_drop_outliers(df: DataFrame, cap: int = COUNTER_CAP, col: str = "rides") -> DataFrame:
    """Drop device-days at or above the cap (rows are dropped, not clamped)."""
    return df.where(F.col(col) < F.lit(cap))


def daily_total(df: DataFrame, value: str, name: str | None = None,
                keys: Sequence[str] = (), date: str = "date") -> DataFrame:
    return df.groupBy(*keys, date).agg(F.sum(value).alias(name or value))


def month_of_year_sum(df: DataFrame, measures: Sequence[str], date: str = "date") -> DataFrame:
    """Sum by month number, merging every year into one row per month."""
    return (df.groupBy(F.month(date).alias("month"))
            .agg(*[F.sum(m).alias(m) for m in measures]))


def year_month_sum(df: DataFrame, measures: Sequence[str], date: str = "date") -> DataFrame:
    return (df.groupBy(F.year(date).alias("year"), F.month(date).alias("month"))
            .agg(*[F.sum(m).alias(m) for m in measures]))


def pivot_years(df: DataFrame, value: str, years: Sequence[int], prefix: str) -> DataFrame:
    """One row per month number, one column per listed year.

    The listed years are given to ``pivot`` so no extra job discovers them.
    """
    out = df.where(F.col("year").isin(list(years))).groupBy("month").pivot("year", list(years)).agg(F.sum(value))
    return out.select("month", *[F.col(str(y)).alias(f"{prefix}{y}") for y in years])
