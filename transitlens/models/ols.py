"""Ordinary least squares with inference, from Spark-aggregated moments.

One aggregation collects the Gram matrix X'X, X'y and y'y (with a constant
column), so the fit reads the data once however many rows there are; the
(k+1)-square system is solved on the driver.  A second pass computes the
residual statistics (sum of squares, moments, Durbin-Watson in date order).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.models.distributions import chi2_survival_2df, f_survival, t_quantile, t_two_sided_p


def gram_moments(df: DataFrame, features: Sequence[str], label: str) -> tuple[int, np.ndarray, np.ndarray, float]:
    """n, X'X, X'y and y'y with the constant column last."""
    cols = [*features, None]

    def term(c):
        return F.lit(1.0) if c is None else F.col(c).cast("double")

    k = len(cols)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(label) * F.col(label)).alias("yy")]
    for i in range(k):
        aggs.append(F.sum(term(cols[i]) * F.col(label)).alias(f"xy_{i}"))
        for j in range(i, k):
            aggs.append(F.sum(term(cols[i]) * term(cols[j])).alias(f"xx_{i}_{j}"))
    row = df.agg(*aggs).first()
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = row[f"xx_{i}_{j}"]
    xty = np.array([row[f"xy_{i}"] for i in range(k)])
    return int(row["n"]), xtx, xty, float(row["yy"])


def fit_ols(df: DataFrame, features: Sequence[str], label: str = "label") -> dict:
    """Coefficients (features then ``const``) and the moments behind them."""
    n, xtx, xty, yy = gram_moments(df, features, label)
    beta = np.linalg.solve(xtx, xty)
    return {"n": n, "xtx": xtx, "xty": xty, "yy": yy, "beta": beta,
            "terms": [*features, "const"]}


def residuals(df: DataFrame, fit: dict, features: Sequence[str], label: str = "label") -> DataFrame:
    beta = fit["beta"]
    pred = F.lit(float(beta[-1]))
    for b, c in zip(beta[:-1], features):
        pred = pred + F.lit(float(b)) * F.col(c)
    return df.withColumn("resid", F.col(label) - pred)


def coefficient_table(df: DataFrame, features: Sequence[str], label: str = "label") -> list[tuple]:
    """Per term: estimate, standard error, t, two-sided p and 95% interval."""
    fit = fit_ols(df, features, label)
    n, k1 = fit["n"], len(fit["terms"])
    dof = n - k1
    ssr = residuals(df, fit, features, label).agg(F.sum(F.col("resid") * F.col("resid"))).first()[0]
    sigma2 = ssr / dof
    cov = sigma2 * np.linalg.inv(fit["xtx"])
    tq = t_quantile(0.975, dof)
    rows = []
    for i, term in enumerate(fit["terms"]):
        est = float(fit["beta"][i])
        se = float(math.sqrt(cov[i, i]))
        t = est / se if se > 0 else float("nan")
        rows.append((term, est, se, t, t_two_sided_p(t, dof), est - tq * se, est + tq * se))
    return rows


def _skew_z(skew: float, n: int) -> float:
    """D'Agostino's normal approximation for sample skewness."""
    y = skew * math.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))
    beta2 = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9))
    w2 = -1 + math.sqrt(2 * (beta2 - 1))
    delta = 1 / math.sqrt(0.5 * math.log(w2))
    alpha = math.sqrt(2.0 / (w2 - 1))
    return delta * math.log(y / alpha + math.sqrt((y / alpha) ** 2 + 1))


def _kurtosis_z(kurt: float, n: int) -> float:
    """Anscombe and Glynn's normal approximation for sample kurtosis (not excess)."""
    mean = 3.0 * (n - 1) / (n + 1)
    var = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1.0) * (n + 3) * (n + 5))
    x = (kurt - mean) / math.sqrt(var)
    sqrt_beta1 = (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
                  * math.sqrt((6.0 * (n + 3) * (n + 5)) / (n * (n - 2) * (n - 3))))
    a = 6.0 + 8.0 / sqrt_beta1 * (2.0 / sqrt_beta1 + math.sqrt(1 + 4.0 / sqrt_beta1 ** 2))
    term1 = 1 - 2 / (9.0 * a)
    denom = 1 + x * math.sqrt(2 / (a - 4.0))
    if denom == 0:
        return float("nan")
    term2 = math.copysign(1.0, denom) * ((1 - 2.0 / a) / abs(denom)) ** (1 / 3.0)
    return (term1 - term2) / math.sqrt(2 / (9.0 * a))


def diagnostics(df: DataFrame, features: Sequence[str], label: str = "label", order: str = "date") -> list[tuple]:
    """Fit summary: R², F, likelihood, information criteria, residual tests, condition number."""
    fit = fit_ols(df, features, label)
    n, k = fit["n"], len(features)
    res = residuals(df, fit, features, label)
    w = Window.partitionBy().orderBy(order)
    stepped = res.withColumn("prev", F.lag("resid").over(w))
    s = stepped.agg(F.sum(F.col("resid") * F.col("resid")).alias("ssr"),
                    F.sum(F.pow(F.col("resid") - F.col("prev"), 2)).alias("dw_num"),
                    F.skewness("resid").alias("skew"), F.kurtosis("resid").alias("exkurt"),
                    F.var_pop(label).alias("var_y")).first()
    ssr, sst = s["ssr"], s["var_y"] * n
    r2 = 1.0 - ssr / sst
    dof = n - k - 1
    adj = 1.0 - (1.0 - r2) * (n - 1) / dof
    f_stat = (r2 / k) / ((1.0 - r2) / dof)
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0)
    skew, kurt = s["skew"], s["exkurt"] + 3.0
    jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0)
    omnibus = _skew_z(skew, n) ** 2 + _kurtosis_z(kurt, n) ** 2
    eig = np.linalg.eigvalsh(fit["xtx"])
    cond = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else float("inf")
    return [("n", float(n)), ("r2", r2), ("adj_r2", adj), ("f_stat", f_stat),
            ("f_p_value", f_survival(f_stat, k, dof)), ("log_likelihood", llf),
            ("aic", -2 * llf + 2 * (k + 1)), ("bic", -2 * llf + (k + 1) * math.log(n)),
            ("durbin_watson", s["dw_num"] / ssr), ("skew", skew), ("kurtosis", kurt),
            ("jarque_bera", jb), ("jarque_bera_p_value", chi2_survival_2df(jb)),
            ("omnibus", omnibus), ("omnibus_p_value", chi2_survival_2df(omnibus)),
            ("condition_number", cond)]
