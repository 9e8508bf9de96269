"""Grouped statistics over series: correlations and coverage gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows with both values; NULL on zero variance.

    Built from the population covariance and variances (numerically stable
    streaming moments) with ``try_divide``: under ANSI mode ``corr`` itself
    raises a division by zero on a constant column.
    """
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    return F.try_divide(F.covar_pop(xv, yv), F.nullif(F.sqrt(F.var_pop(xv) * F.var_pop(yv)), F.lit(0.0)))


def long_form(df: DataFrame, ids: Sequence[str], cols: Sequence[str], name: str = "feature",
              value: str = "value") -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., name, value)`` rows, as doubles."""
    casted = df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols])
    return casted.unpivot(list(ids), list(cols), name, value)


def coverage_gaps(series: DataFrame, key: str = "series", date: str = "date") -> DataFrame:
    """Maximal runs of missing dates strictly inside each series' span.

    ``series`` has one row per (key, date) with data.  Each row looks back to
    the previous date of its series; a step of more than one day is a gap.
    """
    w = Window.partitionBy(key).orderBy(date)
    prev = F.lag(F.col(date)).over(w)
    steps = series.select(key, date, prev.alias("prev"))
    gaps = steps.where(F.datediff(F.col(date), F.col("prev")) > 1)
    return gaps.select(key, F.date_add("prev", 1).alias("gap_start"),
                       F.date_sub(F.col(date), 1).alias("gap_end"),
                       (F.datediff(F.col(date), F.col("prev")) - 1).cast("int").alias("days"))
