"""Panel jobs against pandas computations over the collected panel.

The panel is an aggregated daily series (a few hundred rows here), so pandas
can recompute each job row by row as a second, independent oracle.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from transitlens.plans.panel import (FEATURES, PANEL_COLUMNS, Feeds, indicator_lag_correlation, indicator_panel,
                                     panel_rolling_warmup, travel_decline_summary)


@pytest.fixture(scope="module")
def panel(spark, sf001):
    df = indicator_panel(Feeds.from_folder(spark, sf001)).cache()
    pdf = df.toPandas().sort_values("date").reset_index(drop=True)
    pdf["date"] = pd.to_datetime(pdf["date"])
    for c in PANEL_COLUMNS:
        pdf[c] = pdf[c].astype(float)
    yield df, pdf
    df.unpersist()


def _close(a, b, rel=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and not math.isnan(b) and a == pytest.approx(b, rel=rel, abs=1e-9)


def test_travel_decline_summary_matches_pandas(panel):
    df, pdf = panel
    got = {(r["indicator"], r["month_start"]): r for r in travel_decline_summary(df).collect()}
    want = {}
    month = pdf["date"].dt.to_period("M")
    for c in FEATURES:
        g = pdf.groupby(month)[c].agg(value=lambda s: s.sum(min_count=1), days="count")
        for period, row in g.iterrows():
            if period.year != 2020 or pd.isna(row["value"]):
                continue
            prior = g.loc[period - 12] if (period - 12) in g.index else None
            prior_value = None if prior is None or pd.isna(prior["value"]) else float(prior["value"])
            change = None if not prior_value else (row["value"] - prior_value) / prior_value * 100
            key = (c, dt.date(period.year, period.month, 1))
            want[key] = (float(row["value"]), int(row["days"]), prior_value,
                         0 if prior is None else int(prior["days"]), change)
    assert set(got) == set(want)
    for key, (value, days, prior_value, prior_days, change) in want.items():
        r = got[key]
        assert _close(r["value"], value) and r["days"] == days and r["prior_days"] == prior_days
        assert _close(r["prior_value"], prior_value) and _close(r["change_pct"], change)


def test_panel_rolling_warmup_matches_pandas(panel):
    df, pdf = panel
    got = {r["date"]: r for r in panel_rolling_warmup(df).collect()}
    sliced = pdf[(pdf["date"] >= "2020-02-22") & (pdf["date"] <= "2020-06-30")].reset_index(drop=True)
    smoothed = sliced[list(PANEL_COLUMNS)].rolling(7, min_periods=7).mean()
    smoothed["date"] = sliced["date"].dt.date
    kept = smoothed[sliced["date"] >= "2020-03-01"]
    assert set(got) == set(kept["date"])
    for rec in kept.to_dict("records"):
        r = got[rec["date"]]
        for c in PANEL_COLUMNS:
            assert _close(r[c], None if pd.isna(rec[c]) else float(rec[c])), (rec["date"], c)


def test_indicator_lag_correlation_matches_pandas(panel):
    df, pdf = panel
    got = {(r["indicator"], r["lag"]): r for r in indicator_lag_correlation(df).collect()}
    assert len(got) == len(FEATURES) * 15
    for c in FEATURES:
        mean = pdf[c].rolling(4, min_periods=4).mean()
        for lag in range(15):
            y = pdf["case_count"].shift(-lag)
            both = mean.notna() & y.notna()
            x_, y_ = mean[both].to_numpy(), y[both].to_numpy()
            n = int(both.sum())
            want = None
            if n >= 3 and np.std(x_) > 0 and np.std(y_) > 0:
                want = float(np.corrcoef(x_, y_)[0, 1])
            r = got[(c, lag)]
            assert r["n"] == n, (c, lag)
            assert _close(r["pearson"], want, rel=1e-7), (c, lag, r["pearson"], want)


def test_forecast_next_week_rows_are_the_pending_dates(spark, sf001):
    """Rows without a case count a week later and with all seven means, each with a finite forecast."""
    from transitlens.plans import forecast

    prep = forecast.prepare(spark, sf001)
    pdf = prep.panel.toPandas().sort_values("date").reset_index(drop=True)
    means = pdf[list(FEATURES)].astype(float).rolling(4, min_periods=4).mean()
    label = pdf["case_count"].astype(float).shift(-7)
    pending = pdf["date"][label.isna() & means.notna().all(axis=1)]
    assert len(pending) > 100
    got = forecast.forecast_next_week(prep).collect()
    assert sorted(r["date"] for r in got) == sorted(pending)
    assert all(r["predicted_cases"] is not None and math.isfinite(r["predicted_cases"]) for r in got)
    assert all(r["target_date"] > r["date"] for r in got)
