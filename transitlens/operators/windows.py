"""Row-counting windows over series.

Windows count rows, not calendar days, so they step over missing dates.
With ``keys`` the window partitions by them; without keys the window runs
in one task, which is only used on aggregated series whose length the
calendar bounds (a few thousand days), never on raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order_window(keys: Sequence[str], order: str):
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(order)


def strict_mean(value: Column | str, n: int, keys: Sequence[str] = (), order: str = "date") -> Column:
    """Mean of the row and the ``n - 1`` rows before it; NULL unless all ``n`` are non-NULL."""
    v = F.col(value) if isinstance(value, str) else value
    w = _order_window(keys, order).rowsBetween(1 - n, 0)
    return F.when(F.count(v).over(w) == F.lit(n), F.avg(v).over(w))


def trailing_mean(value: Column | str, n: int, keys: Sequence[str] = (), order: str = "date") -> Column:
    """Mean of the row and the ``n - 1`` rows before it, NULL for the first ``n - 1`` rows."""
    v = F.col(value) if isinstance(value, str) else value
    w = _order_window(keys, order).rowsBetween(1 - n, 0)
    return F.when(F.count(F.lit(1)).over(w) == F.lit(n), F.avg(v).over(w))


def rolling_mean(df: DataFrame, value: str, n: int = 7, keys: Sequence[str] = (),
                 order: str = "date", out: str | None = None) -> DataFrame:
    return df.withColumn(out or f"{value}_mean_{n}", strict_mean(value, n, keys, order))


def rolling_features(df: DataFrame, cols: Sequence[str], n: int = 4, keys: Sequence[str] = (),
                     order: str = "date") -> DataFrame:
    """Strict trailing mean of each column, sharing one window."""
    return df.withColumns({c: strict_mean(c, n, keys, order) for c in cols})


def lead_value(value: str, horizon: int, keys: Sequence[str] = (), order: str = "date") -> Column:
    """The value ``horizon`` rows later (NULL past the end)."""
    return F.lead(F.col(value), horizon).over(_order_window(keys, order))


def rolling_mean_warmup(df: DataFrame, cols: Sequence[str], warm_from: str, start: str,
                        end: str, n: int = 7, order: str = "date") -> DataFrame:
    """Slice from an earlier date, smooth, then trim the warm-up rows."""
    sliced = df.where((F.col(order) >= F.lit(warm_from).cast("date"))
                      & (F.col(order) <= F.lit(end).cast("date")))
    smoothed = sliced.select(order, *[strict_mean(c, n, (), order).alias(c) for c in cols])
    return smoothed.where(F.col(order) >= F.lit(start).cast("date"))


def row_ordinal(df: DataFrame, order: str = "date", keys: Sequence[str] = (),
                name: str = "ordinal") -> DataFrame:
    """Number rows from 0 in ``order`` (which must be unique per key)."""
    return df.withColumn(name, (F.row_number().over(_order_window(keys, order)) - 1).cast("long"))


def slice_rows(df: DataFrame, start: int, stop: int | None = None, order: str = "date",
               keys: Sequence[str] = ()) -> DataFrame:
    """Half-open positional slice ``[start, stop)`` in ``order`` per key."""
    rn = F.row_number().over(_order_window(keys, order)) - 1
    out = df.withColumn("_rn", rn).where(F.col("_rn") >= start)
    if stop is not None:
        out = out.where(F.col("_rn") < stop)
    return out.drop("_rn")


def drop_last_rows(df: DataFrame, n: int = 1, order: str = "date", keys: Sequence[str] = ()) -> DataFrame:
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(F.col(order).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > n).drop("_rn")
