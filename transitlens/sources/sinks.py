"""Sinks for series: single ordered files, headed CSV and formatted text.

Single-file sinks gather all rows into one task, so they are only used on
aggregated series whose length the calendar bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def sink_csv_single(df: DataFrame, path: str, order: str = "date", line_sep: str | None = None) -> None:
    """One ordered, headerless CSV part file; fails if ``path`` exists."""
    w = (df.repartition(1).sortWithinPartitions(order).write.mode("errorifexists")
         .option("header", False).option("timestampNTZFormat", NTZ_FORMAT))
    if line_sep:
        w = w.option("lineSep", line_sep)
    w.csv(path)


def sink_csv_header(df: DataFrame, path: str, single: bool = True, order: str | None = None) -> None:
    """CSV with a header, replacing any earlier output at ``path``."""
    out = df.repartition(1) if single else df
    if order:
        out = out.sortWithinPartitions(order)
    (out.write.mode("overwrite").option("header", True)
     .option("timestampNTZFormat", NTZ_FORMAT).csv(path))


def sink_text(df: DataFrame, path: str, line: Column, order: str = "date",
              line_sep: str | None = None, mode: str = "errorifexists") -> None:
    """One formatted line per row, in ``order``, as a single text file."""
    w = (df.repartition(1).sortWithinPartitions(order)
         .select(line.alias("value")).write.mode(mode))
    if line_sep:
        w = w.option("lineSep", line_sep)
    w.text(path)


def sink_series(df: DataFrame, path: str, value: str, date: str = "date") -> None:
    """A ``(date, value)`` series as one date-ordered headerless CSV file."""
    sink_csv_single(df.select(date, value), path, order=date)
