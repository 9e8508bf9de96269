"""Aligning many daily series into one panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_series(frames: Sequence[DataFrame], date: str = "date", keys: Sequence[str] = ()) -> DataFrame:
    """Full outer alignment on ``(keys, date)`` of series with one row per date.

    Expressed as one union and one aggregation instead of a chain of full
    outer joins: a single shuffle, whatever the number of series.  Each
    measure column must come from exactly one frame.
    """
    measures: list[tuple[str, str]] = []
    for f in frames:
        for name, dtype in f.dtypes:
            if name not in (date, *keys):
                measures.append((name, dtype))
    names = [m for m, _ in measures]
    if len(set(names)) != len(names):
        raise ValueError(f"measure names repeat across series: {names}")
    wide = []
    for f in frames:
        own = set(f.columns)
        wide.append(f.select(*keys, date, *[
            (F.col(m) if m in own else F.lit(None)).cast(t).alias(m) for m, t in measures]))
    stacked = wide[0]
    for w in wide[1:]:
        stacked = stacked.unionByName(w)
    return stacked.groupBy(*keys, date).agg(*[F.max(m).alias(m) for m in names])
