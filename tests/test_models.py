"""Scaling, split, least squares with inference, trees and the voting ensemble."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from transitlens.models.distributions import betainc, f_survival, t_cdf, t_quantile, t_two_sided_p
from transitlens.models.evaluate import compare_models
from transitlens.models.ols import coefficient_table, diagnostics, fit_ols
from transitlens.models.regressors import MODEL_COLUMNS, fit_single, monomials, voting_pipeline
from transitlens.models.split import holdout_flag

FEATS = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up linear signal with noise: y = 0.5 + 2 x1 - x2 + 0 x3."""
    rng = np.random.default_rng(7)
    n = 240
    x = rng.uniform(0, 1, size=(n, 3))
    y = 0.5 + 2 * x[:, 0] - x[:, 1] + rng.normal(0, 0.1, n)
    rows = [(dt.date(2020, 1, 1) + dt.timedelta(days=i), *map(float, x[i]), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "date date, x1 double, x2 double, x3 double, label double")
    return df.withColumn("is_test", holdout_flag("date")), x, y


def test_distribution_helpers_against_closed_forms():
    assert t_two_sided_p(1.0, 1) == pytest.approx(0.5, abs=1e-12)
    assert t_quantile(0.975, 1) == pytest.approx(math.tan(math.pi * 0.475), rel=1e-9)
    t = 1.7
    assert t_cdf(t, 2) == pytest.approx(0.5 + t / (2 * math.sqrt(2 + t * t)), abs=1e-12)
    assert f_survival(3.0, 2, 10) == pytest.approx(1.6 ** -5, rel=1e-10)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986, rel=1e-9)
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-12)


def test_split_depends_only_on_key(spark):
    dates = spark.range(1000).select(F.date_add(F.lit(dt.date(2018, 1, 1)), F.col("id").cast("int")).alias("date"))
    a = {r["date"]: r["t"] for r in dates.select("date", holdout_flag("date").alias("t")).collect()}
    b = {r["date"]: r["t"] for r in dates.repartition(7).orderBy(F.rand(3))
         .select("date", holdout_flag("date").alias("t")).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert 0.25 < share < 0.35


def test_ols_matches_numpy(spark, planted):
    df, x, y = planted
    design = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    fit = fit_ols(df, FEATS, "label")
    assert np.allclose(fit["beta"], beta, atol=1e-9)
    resid = y - design @ beta
    dof = len(y) - design.shape[1]
    se = np.sqrt(np.diag(resid @ resid / dof * np.linalg.inv(design.T @ design)))
    table = {r[0]: r for r in coefficient_table(df, FEATS, "label")}
    for i, term in enumerate([*FEATS, "const"]):
        assert table[term][2] == pytest.approx(se[i], rel=1e-8)
        assert table[term][5] < beta[i] < table[term][6]
    assert table["x3"][4] > 0.01 and table["x1"][4] < 1e-10


def test_diagnostics_match_numpy(spark, planted):
    df, x, y = planted
    design = np.column_stack([x, np.ones(len(y))])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    resid = y - design @ beta
    stats = dict(diagnostics(df, FEATS, "label"))
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert stats["r2"] == pytest.approx(r2, rel=1e-9)
    assert stats["durbin_watson"] == pytest.approx(np.sum(np.diff(resid) ** 2) / (resid @ resid), rel=1e-9)
    assert stats["condition_number"] == pytest.approx(np.linalg.cond(design), rel=1e-6)
    m = resid - resid.mean()
    assert stats["skew"] == pytest.approx(np.mean(m ** 3) / np.mean(m ** 2) ** 1.5, rel=1e-6)
    assert stats["kurtosis"] == pytest.approx(np.mean(m ** 4) / np.mean(m ** 2) ** 2, rel=1e-6)
    assert 0 < stats["omnibus_p_value"] <= 1 and 0 < stats["jarque_bera_p_value"] <= 1
    assert stats["f_p_value"] < 1e-10


def test_models_recover_the_planted_signal(spark, planted):
    df, _, y = planted
    train, test = df.where(~F.col("is_test")), df.where(F.col("is_test"))
    model = voting_pipeline(FEATS).fit(train)
    scored = model.transform(test).persist()
    rows = scored.collect()
    for r in rows:
        members = [r[c] for c in MODEL_COLUMNS.values()]
        assert r["prediction"] == pytest.approx(sum(members) / 3, abs=1e-12)
    lo = train.agg(F.min("label")).first()[0]
    hi = train.agg(F.max("label")).first()[0]
    assert all(lo - 1e-12 <= r[MODEL_COLUMNS["random_forest"]] <= hi + 1e-12 for r in rows)
    table = {r["model"]: r for r in compare_models(scored.withColumnRenamed("label", "actual"),
                                                    {**MODEL_COLUMNS, "voting": "prediction"}).collect()}
    mean_mse = float(np.var(y))
    assert table["linear"]["mse"] < 0.02 < mean_mse
    assert len({r["test_rows"] for r in table.values()}) == 1
    assert sorted(r["rank"] for r in table.values())[0] == 1


def test_linear_residuals_sum_to_zero_and_boosting_beats_the_mean(spark, planted):
    df, _, _ = planted
    train = df.where(~F.col("is_test"))
    lin = fit_single(train, FEATS, "linear").transform(train)
    assert abs(lin.agg(F.sum(F.col("label") - F.col("prediction"))).first()[0]) < 1e-8
    gbt = fit_single(train, FEATS, "gradient_boosting").transform(train)
    mse = gbt.agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
    var = train.agg(F.var_pop("label")).first()[0]
    assert mse < var


def test_monomial_counts():
    seven = ["a", "b", "c", "d", "e", "f", "g"]
    assert len(monomials(seven, 2)) == 35
    assert len(monomials(seven, 3)) == 119
    assert ("a", "a") in monomials(seven, 2) and ("b", "a") not in monomials(seven, 2)


def test_polynomial_sweep_matches_numpy_least_squares(spark, sf001):
    """Each well-posed degree's test error equals a dense least-squares fit of the same monomials."""
    from itertools import combinations_with_replacement

    from transitlens.plans import forecast
    from transitlens.plans.panel import FEATURES

    prep = forecast.prepare(spark, sf001)
    got = {r["degree"]: r for r in forecast.polynomial_sweep(prep, degrees=(1, 2, 5)).collect()}
    pdf = prep.scaled.select("label", "is_test", *FEATURES).toPandas()
    train, test = pdf[~pdf["is_test"]], pdf[pdf["is_test"]]

    def design(frame, degree):
        cols = [np.prod(frame[list(m)].to_numpy(dtype=float), axis=1)
                for d in range(1, degree + 1) for m in combinations_with_replacement(FEATURES, d)]
        return np.column_stack([*cols, np.ones(len(frame))])

    for degree in (1, 2):
        beta, *_ = np.linalg.lstsq(design(train, degree), train["label"].to_numpy(dtype=float), rcond=None)
        resid = test["label"].to_numpy(dtype=float) - design(test, degree) @ beta
        row = got[degree]
        assert row["well_posed"] and row["train_rows"] == len(train)
        assert row["terms"] == design(train, degree).shape[1] - 1
        assert row["mse"] == pytest.approx(float(np.mean(resid ** 2)), rel=1e-5)
    # 791 monomials of degree up to 5 exceed the training rows: a fit is made, but not the only one.
    assert got[5]["terms"] == 791 and not got[5]["well_posed"] and got[5]["mse"] >= 0


def test_polynomial_features_brute_force(spark):
    """Every monomial by explicit index loops, on made-up rows with a NULL and a zero."""
    from transitlens.plans.forecast import polynomial_features
    from transitlens.plans.panel import FEATURES

    rows = [(dt.date(2020, 3, 1), 0.5, 1.0, 0.0, 0.25, 0.75, 0.1, 0.9),
            (dt.date(2020, 3, 2), None, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7)]
    schema = "date date, " + ", ".join(f"{f} double" for f in FEATURES)
    scaled = spark.createDataFrame(rows, schema)
    for degree, count in ((1, 7), (2, 35), (3, 119)):
        got = {(r["date"], r["monomial"]): r["value"] for r in polynomial_features(scaled, degree).collect()}
        want = {}
        k = len(FEATURES)
        idx = [(i,) for i in range(k)]
        if degree >= 2:
            idx += [(i, j) for i in range(k) for j in range(i, k)]
        if degree >= 3:
            idx += [(i, j, m) for i in range(k) for j in range(i, k) for m in range(j, k)]
        for row in rows:
            for t in idx:
                vals = [row[1 + i] for i in t]
                want[(row[0], "*".join(FEATURES[i] for i in t))] = (
                    None if None in vals else math.prod(vals))
        assert len(want) == 2 * count
        assert got.keys() == want.keys()
        for key, value in want.items():
            assert got[key] == (None if value is None else pytest.approx(value, rel=1e-12)), key
