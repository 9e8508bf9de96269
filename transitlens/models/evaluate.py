"""Error measures and model ranking."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def mean_squared_error(df: DataFrame, label: str = "actual", prediction: str = "predicted") -> float:
    return df.agg(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).first()[0]


def compare_models(predictions: DataFrame, models: Mapping[str, str], label: str = "actual") -> DataFrame:
    """Rows, MSE and rank per model from one table of prediction columns.

    One aggregation over the shared test rows; rank 1 is the smallest MSE and
    ties share the lower rank.
    """
    aggs = []
    for name, col in models.items():
        aggs.append(F.struct(F.lit(name).alias("model"), F.count(F.col(col)).alias("test_rows"),
                             F.avg(F.pow(F.col(label) - F.col(col), 2)).alias("mse")))
    row = predictions.agg(F.array(*aggs).alias("m"))
    table = row.select(F.inline("m"))
    w = Window.partitionBy().orderBy("mse")
    return table.withColumn("rank", F.rank().over(w).cast("int"))
