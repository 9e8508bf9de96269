"""Date and time parsing for the raw feeds.

Feeds carry dates as text in their own formats.  Parsing is strict (the whole
text must match and be a real calendar date) and never raises under ANSI
mode: text that does not parse becomes NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of the raw feeds, in Spark datetime-pattern syntax.
US_DATE = "MM/dd/yyyy"          # toll, turnstile and case-count dates
US_DATE_LOOSE = "M/d/yyyy"      # checkpoint dates, padded or not
SHORT_DATE = "M/d/yy"           # pedestrian days; yy reads as 20yy
SHORT_DATE_TIME = "M/d/yy H:mm"  # pedestrian hour_beginning
ISO_DATE = "yyyy-MM-dd"
ISO_DATE_TIME = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_prefix(c: Column | str) -> Column:
    """Text before the first space; the whole text when there is none."""
    return F.substring_index(_col(c), " ", 1)


def parse_date(c: Column | str, fmt: str) -> Column:
    """Strict parse of a date text; NULL when it does not match."""
    return F.try_to_date(_col(c), fmt)


def parse_date_any(c: Column | str, formats: Sequence[str]) -> Column:
    """First of ``formats`` that parses, else NULL."""
    return F.coalesce(*[F.try_to_date(_col(c), f) for f in formats])


def us_date(c: Column | str) -> Column:
    """``MM/dd/yyyy`` text as a date."""
    return parse_date(c, US_DATE)


def us_date_loose(c: Column | str) -> Column:
    """``M/d/yyyy`` text as a date, with month and day padded or not."""
    return parse_date(c, US_DATE_LOOSE)


def iso_date(c: Column | str) -> Column:
    return parse_date(c, ISO_DATE)


def short_date(c: Column | str) -> Column:
    """``M/d/yy`` text as a date in the 2000s."""
    return parse_date(c, SHORT_DATE)


def strict_timestamp(c: Column | str, fmt: str) -> Column:
    """Strictly parsed timestamp text, as wall-clock time (no time zone).

    Validity is checked with the exact pattern; the value itself is taken as
    ``TIMESTAMP_NTZ`` so that differences do not depend on the session zone.
    """
    c = _col(c)
    return F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(),
                  c.try_cast("timestamp_ntz"))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def period_key(c: Column | str, grain: str) -> Column:
    """Padded ``yyyy-MM-dd`` (day) or ``yyyy-MM`` (month) text of a date."""
    return F.date_format(_col(c), "yyyy-MM-dd" if grain == "day" else "yyyy-MM")


def format_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    return F.date_format(_col(c), pattern)


def calendar_fields(c: Column | str) -> dict[str, Column]:
    """Month number, year and English month name of a date."""
    c = _col(c)
    return {"month": F.month(c), "year": F.year(c), "month_name": F.date_format(c, "MMMM")}


def iso_date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month and day of a timestamp as integers."""
    c = _col(c)
    return {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c)}


def us_date_parts(c: Column | str) -> dict[str, Column]:
    """Month, day and year items of ``M/d/y`` text (NULL where missing)."""
    parts = F.split(_col(c), "/")
    return {"month": F.get(parts, 0), "day": F.get(parts, 1), "year": F.get(parts, 2)}
