"""Whole calendar weeks of daily series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_weeks(daily: DataFrame, values: Sequence[str], first: date, last: date, keys: Sequence[str] = (),
                day: str = "date") -> DataFrame:
    """``week`` (its Monday) and sums of the values, for each Monday-to-Sunday week.

    A week counts if it lies wholly between ``first`` and ``last`` and all of its
    seven days have all values.  So the days that spill over from the year before
    or into the next one are left out, and so is a last week that is incomplete.
    ``daily`` has one row for each day and key.
    """
    known = daily.where(reduce(and_, [F.col(v).isNotNull() for v in values]))
    weeks = known.groupBy(*keys, F.trunc(day, "week").alias("week")).agg(
        F.count("*").alias("_days"), *[F.sum(v).alias(v) for v in values])
    inside = (F.col("week") >= F.lit(first)) & (F.date_add("week", 6) <= F.lit(last))
    return weeks.where(inside & (F.col("_days") == 7)).drop("_days")
