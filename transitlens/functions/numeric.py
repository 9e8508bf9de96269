"""Arithmetic and text rendering of series values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_to_hours(c: Column | str) -> Column:
    """True division by 3600, as a double."""
    return _col(c).cast("double") / F.lit(3600.0)


def pct_change(cur: Column | str, prior: Column | str) -> Column:
    """(cur - prior) / prior * 100; NULL when either is NULL or prior is 0."""
    cur, prior = _col(cur).cast("double"), _col(prior).cast("double")
    return F.try_divide(cur - prior, F.nullif(prior, F.lit(0.0))) * F.lit(100.0)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, NULL when den is NULL or 0."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))


def format_line(fmt: str, *cols: Column | str) -> Column:
    """printf-style line; a NULL value is rendered as the text ``null``."""
    return F.format_string(fmt, *[_col(c) for c in cols])


def series_line(date: Column | str, value: Column | str) -> Column:
    """``yyyy-MM-dd, value`` with the value in plain decimal digits."""
    v = _col(value)
    return F.concat(F.date_format(_col(date), "yyyy-MM-dd"), F.lit(", "),
                    F.coalesce(v.cast("string"), F.lit("null")))
