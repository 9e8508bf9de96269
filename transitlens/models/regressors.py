"""Spark ML regressors for the forecast: least squares, forest, boosting, voting.

Tree settings mirror the classic single-machine defaults where Spark
allows: the forest grows deep trees (Spark caps depth at 30) on bootstrap
samples with all features at every split; boosting uses depth 3 and
learning rate 0.1 for squared error.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES_COL = "features"
MODEL_COLUMNS = {"linear": "pred_linear", "random_forest": "pred_random_forest",
                 "gradient_boosting": "pred_gradient_boosting"}


def assembler(features: Sequence[str], out: str = FEATURES_COL) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def linear_regressor(label: str = "label", prediction: str = "prediction") -> LinearRegression:
    """Unpenalised least squares with an intercept, solved exactly (normal equations)."""
    return LinearRegression(featuresCol=FEATURES_COL, labelCol=label, predictionCol=prediction,
                            solver="normal", regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                            standardization=False)


def forest_regressor(label: str = "label", prediction: str = "prediction", trees: int = 10,
                     seed: int = 1) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=FEATURES_COL, labelCol=label, predictionCol=prediction,
                                 numTrees=trees, maxDepth=30, featureSubsetStrategy="all",
                                 bootstrap=True, subsamplingRate=1.0, minInstancesPerNode=1, seed=seed)


def boosting_regressor(label: str = "label", prediction: str = "prediction", rounds: int = 10,
                       seed: int = 1) -> GBTRegressor:
    return GBTRegressor(featuresCol=FEATURES_COL, labelCol=label, predictionCol=prediction,
                        maxIter=rounds, maxDepth=3, stepSize=0.1, lossType="squared",
                        subsamplingRate=1.0, seed=seed)


def fit_single(train: DataFrame, features: Sequence[str], kind: str, label: str = "label",
               prediction: str = "prediction") -> PipelineModel:
    """Fit one regressor (``linear``, ``random_forest`` or ``gradient_boosting``)."""
    make = {"linear": linear_regressor, "random_forest": forest_regressor,
            "gradient_boosting": boosting_regressor}[kind]
    return Pipeline(stages=[assembler(features), make(label, prediction)]).fit(train)


def voting_pipeline(features: Sequence[str], label: str = "label", prediction: str = "prediction") -> Pipeline:
    """Forest, boosting and least squares fitted on the same rows, then averaged.

    Each member writes its own prediction column; a SQL stage adds their
    unweighted mean as ``prediction``.
    """
    members = [forest_regressor(label, MODEL_COLUMNS["random_forest"]),
               boosting_regressor(label, MODEL_COLUMNS["gradient_boosting"]),
               linear_regressor(label, MODEL_COLUMNS["linear"])]
    cols = list(MODEL_COLUMNS.values())
    mean = SQLTransformer(statement=f"SELECT *, ({' + '.join(cols)}) / {len(cols)} AS {prediction} FROM __THIS__")
    return Pipeline(stages=[assembler(features), *members, mean])


def monomials(features: Sequence[str], degree: int) -> list[tuple[str, ...]]:
    """Every product of features of total degree 1..degree, in feature order."""
    out: list[tuple[str, ...]] = []
    for d in range(1, degree + 1):
        out.extend(combinations_with_replacement(list(features), d))
    return out


def monomial_column(factors: tuple[str, ...]) -> Column:
    expr = F.col(factors[0])
    for f in factors[1:]:
        expr = expr * F.col(f)
    return expr
