"""Dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str, columns: dict[str, str]) -> DataFrame:
    """Left join of dimension columns (``{dim_column: new_name}``) by key.

    The dimension key must be unique; unmatched rows get NULLs.  Spark
    broadcasts the dimension if its size in bytes allows.
    """
    side = dim.select(F.col(right_key).alias("_lookup_key"),
                      *[F.col(c).alias(n) for c, n in columns.items()])
    return (df.join(side, F.col(left_key) == F.col("_lookup_key"), "left")
            .drop("_lookup_key"))
