"""Min-max scaling with bounds kept for reuse and inverse scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Bounds = dict[str, tuple[float, float]]


def fit_bounds(df: DataFrame, cols: Sequence[str]) -> Bounds:
    """Minimum and maximum of each column, from one aggregation.

    The result is the fitted scaler: two numbers per column.
    """
    row = df.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
                 *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols]).first()
    return {c: (row[f"lo_{c}"], row[f"hi_{c}"]) for c in cols}


def scale_column(c: str, lo: float, hi: float) -> Column:
    """(x - lo) / (hi - lo); a constant column (hi == lo) maps to 0."""
    x = F.col(c).cast("double")
    if hi is None or lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def minmax_scale(df: DataFrame, cols: Sequence[str], bounds: Bounds | None = None) -> tuple[DataFrame, Bounds]:
    """Scale ``cols`` to [0, 1]; other columns pass through unchanged.

    Pass ``bounds`` fitted elsewhere (e.g. on training rows only) to apply
    them instead of fitting on ``df``.
    """
    bounds = bounds or fit_bounds(df, cols)
    scaled = df.withColumns({c: scale_column(c, *bounds[c]) for c in cols})
    return scaled, bounds


def minmax_inverse(c: Column | str, lo: float, hi: float) -> Column:
    """Map a scaled value back to the original units."""
    x = F.col(c) if isinstance(c, str) else c
    return x * F.lit(hi - lo) + F.lit(lo)
