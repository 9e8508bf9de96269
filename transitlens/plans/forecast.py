"""Week-ahead case-count forecast from the smoothed indicator panel.

The forecast rows (a few hundred per year of panel) are materialised once
in the checkpoint folder, so the many passes of model fitting read a small
table instead of recomputing seven feed aggregations.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.models.evaluate import compare_models, mean_squared_error
from transitlens.models.ols import coefficient_table, diagnostics
from transitlens.models.regressors import (MODEL_COLUMNS, fit_single, monomial_column, monomials,
                                           voting_pipeline)
from transitlens.models.scaling import Bounds, fit_bounds, minmax_inverse, minmax_scale
from transitlens.models.split import holdout_flag
from transitlens.operators.stats import long_form
from transitlens.plans.panel import FEATURES, Feeds, forecast_dataset, indicator_panel, smoothed_with_label
from transitlens.session import materialize

SCALED = (*FEATURES, "label")
SEED = 4
TEST_FRACTION = 0.3


@dataclass
class Prepared:
    """Materialised forecast rows, their scaled form and the scaling bounds."""

    panel: DataFrame
    dataset: DataFrame
    scaled: DataFrame
    bounds: Bounds


def prepare_from_panel(panel: DataFrame, seed: int = SEED) -> Prepared:
    """Complete forecast rows, their scaled form and the split flag, from a panel.

    Pass a stored panel (e.g. the written output of ``indicator_panel``) so
    that model runs do not repeat the seven feed aggregations.
    """
    dataset = materialize(forecast_dataset(panel))
    scaled, bounds = minmax_scale(dataset, SCALED)
    scaled = scaled.withColumn("is_test", holdout_flag("date", seed, TEST_FRACTION))
    return Prepared(panel, dataset, scaled, bounds)


def prepare(spark: SparkSession, folder: str, seed: int = SEED) -> Prepared:
    """Build the panel from the raw feeds in ``folder``, materialise it, and prepare."""
    return prepare_from_panel(materialize(indicator_panel(Feeds.from_folder(spark, folder))), seed)


def panel_minmax_scaled(dataset: DataFrame) -> tuple[DataFrame, Bounds]:
    """Features and label scaled to [0, 1] by their bounds over all rows."""
    return minmax_scale(dataset, SCALED)


def panel_minmax_scaled_query(spark: SparkSession, folder: str) -> DataFrame:
    return prepare(spark, folder).scaled.drop("is_test")


def forecast_split(dataset: DataFrame, seed: int = SEED) -> DataFrame:
    return dataset.select("date", holdout_flag("date", seed, TEST_FRACTION).alias("is_test"))


def forecast_split_query(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_split(forecast_dataset(indicator_panel(Feeds.from_folder(spark, folder))))


def _single_model(prep: Prepared, kind: str) -> DataFrame:
    train = prep.scaled.where(~F.col("is_test"))
    model = fit_single(train, FEATURES, kind)
    test = prep.scaled.where(F.col("is_test"))
    return model.transform(test).select("date", F.col("label").alias("actual"),
                                        F.col("prediction").alias("predicted"))


def linear_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares forecast of the scaled label, test rows only."""
    return _single_model(prepare(spark, folder), "linear")


def random_forest_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model(prepare(spark, folder), "random_forest")


def gradient_boosting_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    return _single_model(prepare(spark, folder), "gradient_boosting")


def fit_voting(prep: Prepared) -> PipelineModel:
    return voting_pipeline(FEATURES).fit(prep.scaled.where(~F.col("is_test")))


def forecast_outcome(prep: Prepared, model: PipelineModel | None = None) -> DataFrame:
    """Every dataset date with the ensemble's scaled prediction and case units."""
    model = model or fit_voting(prep)
    lo, hi = prep.bounds["label"]
    scored = model.transform(prep.scaled)
    return scored.select("date", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
                         "is_test", minmax_inverse("prediction", lo, hi).alias("predicted_cases"))


def forecast_outcome_query(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_outcome(prepare(spark, folder))


def error_in_cases(test_rows: DataFrame, lo: float, hi: float) -> DataFrame:
    """Test error in scaled units and in cases; never through the inverse scaler."""
    span = hi - lo
    err = F.col("actual") - F.col("predicted")
    agg = test_rows.agg(F.avg(err * err).alias("mse_scaled"), F.avg(F.abs(err)).alias("mae_scaled"))
    return agg.select("mse_scaled", (F.col("mse_scaled") * F.lit(span * span)).alias("mse_cases"),
                      (F.sqrt("mse_scaled") * F.lit(abs(span))).alias("rmse_cases"),
                      (F.col("mae_scaled") * F.lit(abs(span))).alias("mae_cases"))


def forecast_error_in_cases_query(spark: SparkSession, folder: str) -> DataFrame:
    prep = prepare(spark, folder)
    lo, hi = prep.bounds["label"]
    return error_in_cases(forecast_outcome(prep).where(F.col("is_test")), lo, hi)


def report_test_error(prep: Prepared, outcome: DataFrame) -> dict[str, float]:
    """Test MSE in scaled units, as cases squared, and its root in cases."""
    lo, hi = prep.bounds["label"]
    row = error_in_cases(outcome.where(F.col("is_test")), lo, hi).first()
    return row.asDict()


def model_comparison(prep: Prepared) -> DataFrame:
    """Test MSE and rank of the three members and their unweighted mean.

    The members are fitted once inside the voting pipeline, so the voting
    prediction is exactly the mean of the three single-model predictions.
    """
    model = fit_voting(prep)
    scored = model.transform(prep.scaled.where(F.col("is_test")))
    cols = {name: col for name, col in MODEL_COLUMNS.items()}
    cols["voting"] = "prediction"
    return compare_models(scored.withColumnRenamed("label", "actual"), cols)


def model_comparison_query(spark: SparkSession, folder: str) -> DataFrame:
    return model_comparison(prepare(spark, folder))


def forecast_all_rows(prep: Prepared, model: PipelineModel | None = None) -> DataFrame:
    """``date, target_date, label, last_known, predicted_cases`` of every date with all seven feature means.

    The label is the case count seven rows later, null where it is not known, and
    ``last_known`` the latest date that has one.
    """
    model = model or fit_voting(prep)
    known = F.max(F.when(F.col("label").isNotNull(), F.col("date"))).over(Window.partitionBy())
    rows = smoothed_with_label(prep.panel).withColumn("last_known", known).dropna(subset=list(FEATURES))
    scaled, _ = minmax_scale(rows, FEATURES, prep.bounds)
    return model.transform(scaled).select("date", "target_date", "label", "last_known",
                                          minmax_inverse("prediction", *prep.bounds["label"]).alias("predicted_cases"))


def forecast_next_week(prep: Prepared, model: PipelineModel | None = None) -> DataFrame:
    """Forecasts for every date whose case count a week later is not known.

    These are the rows with all seven feature means and no case count seven
    rows later: the latest dates, whose outcome is ``upcoming``, and those before
    the outcome feed starts.
    """
    pending = forecast_all_rows(prep, model).where(F.col("label").isNull())
    return pending.select("date", F.coalesce("target_date", F.date_add("date", 7)).alias("target_date"), "predicted_cases",
                          F.coalesce(F.col("date") > F.col("last_known"), F.lit(True)).alias("upcoming"))


def forecast_next_week_query(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_next_week(prepare(spark, folder))


def forecast_without_indicator(prep: Prepared, at_once: int = 4) -> DataFrame:
    """Test error of the ensemble without each indicator, beside that with all (``none`` left out).

    Without any (``all``) the guess is the mean label of the training rows.  Up to
    ``at_once`` fits run side by side, as one alone leaves most of a cluster idle.
    """
    train, test = prep.scaled.where(~F.col("is_test")), prep.scaled.where(F.col("is_test"))

    def error(left_out: str) -> float | None:
        if left_out == "all":
            mean = train.agg(F.avg("label")).first()[0]
            return mean_squared_error(test.withColumn("prediction", F.lit(mean).cast("double")), "label", "prediction")
        model = voting_pipeline([f for f in FEATURES if f != left_out]).fit(train)
        return mean_squared_error(model.transform(test), "label", "prediction")

    left_out = ["none", *FEATURES, "all"]
    with ThreadPoolExecutor(at_once) as pool:
        errors = dict(zip(left_out, pool.map(error, left_out), strict=True))
    rows = [(name, mse, None if mse is None else mse - errors["none"]) for name, mse in errors.items()]
    return prep.scaled.sparkSession.createDataFrame(rows, "left_out string, test_mse double, mse_change double")


def forecast_without_indicator_query(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_without_indicator(prepare(spark, folder))


def chronological_backtest(prep: Prepared, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Train on earlier dates, test on the latest ``test_fraction`` of dates.

    Training rows must have their label date (7 panel rows later) before the
    first test date, so no training label overlaps the test period.  Bounds
    come from training rows only.
    """
    labelled = (smoothed_with_label(prep.panel).dropna(how="any", subset=[*FEATURES, "label"]))
    n = labelled.count()
    n_test = math.ceil(test_fraction * n)
    w = Window.partitionBy().orderBy("date")
    ranked = materialize(labelled.withColumn("_pos", F.row_number().over(w)))
    first_test = ranked.where(F.col("_pos") == n - n_test + 1).select("date").first()[0]
    test = ranked.where(F.col("_pos") > n - n_test)
    train = ranked.where((F.col("_pos") <= n - n_test) & (F.col("target_date") < F.lit(first_test)))
    bounds = fit_bounds(train, SCALED)
    train_s, _ = minmax_scale(train, SCALED, bounds)
    test_s, _ = minmax_scale(test, SCALED, bounds)
    model = voting_pipeline(FEATURES).fit(train_s)
    scored = model.transform(test_s)
    cols = {**MODEL_COLUMNS, "voting": "prediction"}
    long = scored.select("date", F.col("label").alias("actual"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(col).alias("predicted")) for name, col in cols.items()])))
    return long.select("model", "date", "actual", "predicted")


def forecast_chronological_backtest_query(spark: SparkSession, folder: str) -> DataFrame:
    return chronological_backtest(prepare(spark, folder))


def feature_label_pairs(scaled: DataFrame) -> DataFrame:
    """Each scaled feature beside the scaled label, one row per date and feature."""
    long = long_form(scaled, ["date", "label"], FEATURES, "feature", "value")
    return long.select("date", "feature", "value", "label")


def feature_label_pairs_query(spark: SparkSession, folder: str) -> DataFrame:
    return feature_label_pairs(prepare(spark, folder).scaled)


def polynomial_features(scaled: DataFrame, degree: int = 2) -> DataFrame:
    """All monomials of the scaled features up to ``degree``, long layout."""
    terms = monomials(FEATURES, degree)
    return scaled.select("date", F.inline(F.array(*[
        F.struct(F.lit("*".join(m)).alias("monomial"), monomial_column(m).alias("value")) for m in terms])))


def polynomial_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return polynomial_features(prepare(spark, folder).scaled)


def polynomial_sweep(prep: Prepared, degrees=(2, 3, 4, 5)) -> DataFrame:
    """Test MSE of least squares on all monomials up to each degree.

    ``well_posed`` tells whether the training rows are at least as many as the
    monomials and the intercept.  Beyond that many fits are equally good on the
    training rows, and the error is that of the one the solver settles on.
    """
    spark = prep.scaled.sparkSession
    out = []
    train_rows = prep.scaled.where(~F.col("is_test")).count()
    for d in degrees:
        terms = monomials(FEATURES, d)
        names = ["*".join(m) for m in terms]
        expanded = prep.scaled.select("date", "label", "is_test",
                                      *[monomial_column(m).alias(n) for m, n in zip(terms, names)])
        model = fit_single(expanded.where(~F.col("is_test")), names, "linear")
        test = model.transform(expanded.where(F.col("is_test")))
        mse = test.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
        out.append((d, len(names), train_rows, mse, len(names) + 1 <= train_rows))
    return spark.createDataFrame(out, "degree int, terms int, train_rows long, mse double, well_posed boolean")


def polynomial_sweep_query(spark: SparkSession, folder: str) -> DataFrame:
    return polynomial_sweep(prepare(spark, folder))


def ols_coefficients_query(spark: SparkSession, folder: str) -> DataFrame:
    scaled = prepare(spark, folder).scaled
    rows = coefficient_table(scaled, FEATURES, "label")
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, t double, "
                                       "p_value double, ci_low double, ci_high double")


def ols_diagnostics_query(spark: SparkSession, folder: str) -> DataFrame:
    scaled = prepare(spark, folder).scaled
    return spark.createDataFrame(diagnostics(scaled, FEATURES, "label"), "statistic string, value double")
