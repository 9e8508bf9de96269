"""Projection, filtering and de-duplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column.

    Must run before any projection: rows that differ only in a column dropped
    later are different trips.  The shuffle is keyed on the whole row, so a
    hot station or day cannot skew it, and partial aggregation removes
    repeats inside each input split before they are shuffled.
    """
    return df.dropDuplicates()


def select_columns(df: DataFrame, keep: Sequence[str] | None = None,
                   drop: Iterable[str] = ()) -> DataFrame:
    out = df.select(*keep) if keep else df
    drop = list(drop)
    return out.drop(*drop) if drop else out


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    return df.withColumnsRenamed(dict(mapping))


def derive_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(dict(exprs))


def filter_status(df: DataFrame, col: str, value: str) -> DataFrame:
    """Keep rows whose ``col`` equals ``value`` exactly (NULLs dropped)."""
    return df.where(F.col(col) == F.lit(value))


def filter_min_date(df: DataFrame, col: str, first_day: str) -> DataFrame:
    return df.where(F.col(col) >= F.lit(first_day).cast("date"))


def filter_years(df: DataFrame, col: str, years: Iterable[int]) -> DataFrame:
    return df.where(F.year(col).isin(list(years)))


def filter_date_range(df: DataFrame, col: str, start: str, end: str | None = None) -> DataFrame:
    """Both ends included; ``end=None`` leaves the range open."""
    cond = F.col(col) >= F.lit(start).cast("date")
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df.where(cond)


def filter_date_interior(df: DataFrame, col: str, after: str, before: str) -> DataFrame:
    """Both ends excluded."""
    return df.where((F.col(col) > F.lit(after).cast("date"))
                    & (F.col(col) < F.lit(before).cast("date")))


def split_periods(df: DataFrame, col: str, prior: tuple[str, str],
                  current: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    """Two inclusive date slices: a baseline and a current period."""
    return (filter_date_range(df, col, *prior), filter_date_range(df, col, *current))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(subset) if subset else None)
