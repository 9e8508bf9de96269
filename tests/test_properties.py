"""Laws the jobs must keep on the real tables, with pandas as a second oracle."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from transitlens.plans import bike, forecast, forhire, panel, subway
from transitlens.plans.panel import FEATURES, Feeds
from transitlens.sources.tables import read_table


@pytest.fixture(scope="module")
def panel_pdf(spark, sf001):
    return panel.indicator_panel_query(spark, sf001).toPandas().sort_values("date").reset_index(drop=True)


def test_days_add_up_to_months(spark, sf001):
    out = panel.daily_monthly_reconciliation_query(spark, sf001).toPandas()
    exact = out[out["series"].isin(["bike_trips", "bike_hours", "pedestrians"])]
    assert len(exact) > 0
    assert (exact["difference"] == 0).all()
    tolls = out[out["series"] == "vehicles"]
    assert (tolls["difference"].fillna(0) >= 0).all()


def test_forecast_dataset_matches_pandas(spark, sf001, panel_pdf):
    pdf = panel_pdf.copy()
    expected = pd.DataFrame({"date": pdf["date"]})
    for c in FEATURES:
        expected[c] = pdf[c].astype(float).rolling(4, min_periods=4).mean()
    expected["label"] = pdf["case_count"].astype(float).shift(-7)
    expected = expected.dropna().reset_index(drop=True)
    got = panel.forecast_dataset_query(spark, sf001).toPandas().sort_values("date").reset_index(drop=True)
    assert len(got) == len(expected) > 100
    assert list(got["date"]) == list(expected["date"])
    for c in [*FEATURES, "label"]:
        assert np.allclose(got[c].astype(float), expected[c], rtol=1e-9), c


def test_panel_is_the_outer_alignment_of_its_series(spark, sf001, panel_pdf):
    series = panel.indicator_series(Feeds.from_folder(spark, sf001))
    merged = None
    for frame in series.values():
        pdf = frame.toPandas()
        merged = pdf if merged is None else merged.merge(pdf, on="date", how="outer")
    assert len(merged) == len(panel_pdf)
    assert panel_pdf["date"].is_unique


def test_coverage_gaps_match_pandas(spark, sf001):
    gaps = panel.feed_coverage_gaps_query(spark, sf001).toPandas()
    turnstile = subway.turnstile_rides_query(spark, sf001).toPandas()["date"].sort_values()
    steps = pd.Series(pd.to_datetime(turnstile)).diff().dt.days.fillna(1)
    expected_days = int((steps[steps > 1] - 1).sum())
    assert int(gaps[gaps["series"] == "turnstile"]["days"].sum()) == expected_days


def test_keyed_rolling_equals_separate_runs(spark, sf001):
    got = bike.station_rolling_week_query(spark, sf001).toPandas()
    hot = got[got["start_station_id"] == 3164].sort_values("date")
    expected = hot["trips"].astype(float).rolling(7, min_periods=7).mean()
    assert np.allclose(hot["trips_mean_7"].astype(float).fillna(-1), expected.fillna(-1))


def test_zone_pickups_add_up_to_daily_rides(spark, sf001):
    zones = forhire.zone_daily_pickups_query(spark, sf001).groupBy("date").agg(F.sum("pickups").alias("p"))
    rides = forhire.daily_rides(read_table(spark, sf001, "fhv_trips"))
    diff = zones.join(rides, "date", "full_outer").where(~F.col("p").eqNullSafe(F.col("rides")))
    assert diff.count() == 0


def test_device_days_add_up_to_daily_rides(spark, sf001):
    dev = (subway.turnstile_device_daily_query(spark, sf001).where(~F.col("over_cap"))
           .groupBy("date").agg(F.sum("rides").alias("r")))
    rides = subway.turnstile_rides_query(spark, sf001)
    assert dev.join(rides, "date", "full_outer").where(~F.col("r").eqNullSafe(F.col("rides"))).count() == 0


def test_active_bikes_within_allowed_error(spark, sf001):
    approx = bike.bike_daily_active_bikes_query(spark, sf001)
    exact = (read_table(spark, sf001, "bike_trips").groupBy(F.to_date("starttime").alias("date"))
             .agg(F.countDistinct("bikeid").alias("exact")))
    rows = approx.join(exact, "date").collect()
    for r in rows:
        if r["exact"] < 20:
            assert abs(r["active_bikes"] - r["exact"]) <= 1
        else:
            assert abs(r["active_bikes"] - r["exact"]) <= 0.05 * r["exact"]


def test_trip_minutes_quantiles_within_rank_tolerance(spark, sf001):
    got = forhire.fhv_trip_minutes_quantiles_query(spark, sf001).toPandas()
    raw = read_table(spark, sf001, "fhv_trips").select("pickup_datetime", "dropoff_datetime").toPandas()
    pu = pd.to_datetime(raw["pickup_datetime"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    do = pd.to_datetime(raw["dropoff_datetime"], format="%Y-%m-%d %H:%M:%S", errors="coerce")
    ok = pu.notna() & do.notna() & (do >= pu)
    minutes = ((do - pu).dt.total_seconds() / 60)[ok]
    month = pu[ok].dt.to_period("M").dt.to_timestamp().dt.date
    for _, r in got.iterrows():
        vals = np.sort(minutes[month == r["month_start"]].to_numpy())
        assert len(vals) == r["trips"]
        for q, col in ((0.5, "p50_minutes"), (0.9, "p90_minutes")):
            target = math.ceil(q * len(vals))
            lo_rank = np.searchsorted(vals, r[col], side="left") + 1
            hi_rank = np.searchsorted(vals, r[col], side="right")
            assert r[col] in vals
            assert lo_rank - 0.01 * len(vals) - 1 <= target <= hi_rank + 0.01 * len(vals) + 1


def test_split_share_and_forecast_beats_the_mean(spark, sf001):
    prep = forecast.prepare(spark, sf001)
    share = prep.scaled.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.2 <= share <= 0.4
    out = forecast.forecast_outcome(prep).toPandas()
    train, test = out[~out["is_test"]], out[out["is_test"]]
    baseline = ((test["actual"] - train["actual"].mean()) ** 2).mean()
    assert ((test["actual"] - test["predicted"]) ** 2).mean() < baseline
    lo, hi = prep.bounds["label"]
    assert np.allclose(out["predicted_cases"], out["predicted"] * (hi - lo) + lo)


def test_chronological_backtest_does_not_leak(spark, sf001):
    prep = forecast.prepare(spark, sf001)
    out = forecast.chronological_backtest(prep).toPandas()
    n = prep.dataset.count()
    per_model = out.groupby("model")["date"].count()
    assert set(per_model.index) == {"linear", "random_forest", "gradient_boosting", "voting"}
    assert (per_model == math.ceil(0.3 * n)).all()
    wide = out.pivot(index="date", columns="model", values="predicted")
    assert np.allclose(wide["voting"], wide[["linear", "random_forest", "gradient_boosting"]].mean(axis=1))


def test_ols_on_scaled_panel_matches_numpy(spark, sf001):
    scaled = forecast.prepare(spark, sf001).scaled.toPandas()
    x = np.column_stack([scaled[list(FEATURES)].to_numpy(float), np.ones(len(scaled))])
    beta, *_ = np.linalg.lstsq(x, scaled["label"].to_numpy(float), rcond=None)
    got = {r["term"]: r["estimate"] for r in forecast.ols_coefficients_query(spark, sf001).collect()}
    assert np.allclose([got[t] for t in [*FEATURES, "const"]], beta, atol=1e-7)


def test_scaled_panel_laws(spark, sf001):
    scaled = forecast.panel_minmax_scaled_query(spark, sf001).toPandas()
    for c in [*FEATURES, "label"]:
        assert scaled[c].min() == pytest.approx(0.0) and scaled[c].max() == pytest.approx(1.0)


@pytest.mark.parametrize("query", [forhire.fhv_trip_minutes_quantiles_query, bike.bike_activity_query,
                                   forhire.fhv_trip_validation_query])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, query):
    from transitlens.plans import pedestrian
    queries = [query, pedestrian.pedestrian_hourly_profile_query]
    for q in queries:
        utc = sorted(map(tuple, q(spark, sf001).collect()), key=str)
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        try:
            local = sorted(map(tuple, q(spark, sf001).collect()), key=str)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        assert utc == local


def test_feature_correlations_match_numpy(spark, sf001):
    data = panel.forecast_dataset_query(spark, sf001).toPandas()
    got = {r["feature"]: r for r in panel.feature_label_correlation_query(spark, sf001).collect()}
    for c in FEATURES:
        assert got[c]["n"] == len(data)
        want = np.corrcoef(data[c].astype(float), data["label"].astype(float))[0, 1]
        assert got[c]["pearson"] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_prepare_from_a_stored_panel(spark, sf001, scratch):
    panel.indicator_panel_query(spark, sf001).write.parquet(f"{scratch}/panel")
    stored = forecast.prepare_from_panel(spark.read.parquet(f"{scratch}/panel"))
    fresh = forecast.prepare(spark, sf001)
    a = stored.scaled.orderBy("date").collect()
    b = fresh.scaled.orderBy("date").collect()
    assert a == b and stored.bounds == fresh.bounds
