"""Running Spark SQL over DataFrames given by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword and run ``sql``.

    Views are session-scoped names for logical plans, so chained statements
    are inlined and optimised as one plan.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
