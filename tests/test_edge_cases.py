"""Hand-made inputs for the semantic traps of each job.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlens.functions.dates import parse_date_any, us_date
from transitlens.functions.numeric import pct_change
from transitlens.models.scaling import minmax_inverse, minmax_scale
from transitlens.operators.aggregate import month_of_year_sum, year_month_sum
from transitlens.operators.compare import yoy_positional
from transitlens.operators.sets import stack_years
from transitlens.operators.windows import strict_mean
from transitlens.plans.bike import bike_activity
from transitlens.plans.crossing import crossing_traffic
from transitlens.plans.forecast import error_in_cases
from transitlens.plans.panel import forecast_dataset
from transitlens.plans.subway import turnstile_rides
from transitlens.sources.csv import scan_series_csv

TURNSTILE = ("booth string, unit string, scp string, station string, linename string, division string, "
             "date string, time string, description string, entries long, exits long")
BIKE = ("tripduration long, starttime timestamp_ntz, stoptime timestamp_ntz, start_station_id long, "
        "start_station_name string, bikeid long, usertype string")
TOLL = "plaza_id long, date string, direction string, ezpass_amounts long, toll_amounts long"


def _reading(unit, scp, date, time, entries, description="REGULAR"):
    return ("A1", unit, scp, "ST", "1", "IRT", date, time, description, entries, 0)


def test_counter_range_is_within_one_day(spark):
    rows = [_reading("R1", "00", "01/01/2020", "04:00:00", 100), _reading("R1", "00", "01/01/2020", "08:00:00", 130),
            _reading("R1", "00", "01/01/2020", "12:00:00", 180), _reading("R1", "00", "01/02/2020", "04:00:00", 200)]
    out = {r["date"]: r["rides"] for r in turnstile_rides(spark.createDataFrame(rows, TURNSTILE)).collect()}
    assert out == {dt.date(2020, 1, 1): 80, dt.date(2020, 1, 2): 0}


def test_counter_cap_drops_the_device_day(spark):
    rows = [_reading("R1", "00", "01/01/2020", "04:00:00", 0), _reading("R1", "00", "01/01/2020", "08:00:00", 999_999),
            _reading("R2", "00", "01/01/2020", "04:00:00", 5), _reading("R2", "00", "01/01/2020", "08:00:00", 1_000_005),
            _reading("R3", "00", "01/01/2020", "04:00:00", 5, "RECOVR AUD"),
            _reading("R3", "00", "01/01/2020", "09:00:00", 50, "RECOVR AUD")]
    out = turnstile_rides(spark.createDataFrame(rows, TURNSTILE)).collect()
    assert [(r["date"], r["rides"]) for r in out] == [(dt.date(2020, 1, 1), 999_999)]


def test_dedup_uses_every_column_and_a_trip_keeps_its_start_day(spark):
    start = dt.datetime(2020, 1, 1, 23, 50)
    stop = start + dt.timedelta(seconds=5400)
    rows = [(5400, start, stop, 1, "A & B", 10, "Subscriber"), (5400, start, stop, 1, "A & B", 10, "Subscriber"),
            (5400, start, stop, 1, "A and B", 10, "Subscriber")]
    out = bike_activity(spark.createDataFrame(rows, BIKE)).where(F.col("grain") == "day").collect()
    assert len(out) == 1
    assert out[0]["period_start"] == dt.date(2020, 1, 1)
    assert out[0]["trips"] == 2
    assert out[0]["hours"] == pytest.approx(3.0)


def test_positional_pairs_with_uneven_periods(spark):
    prior = spark.createDataFrame([(dt.date(2019, 1, 1), 10), (dt.date(2019, 1, 2), 20)], "date date, v long")
    cur = spark.createDataFrame([(dt.date(2020, 1, 1), 15), (dt.date(2020, 1, 2), 10), (dt.date(2020, 1, 3), 7)],
                                "date date, v long")
    out = yoy_positional(prior.union(cur), "v", 2019, 2020).orderBy("ordinal").collect()
    assert [r["change_pct"] for r in out] == [50.0, -50.0, None]
    assert out[2]["prior_v"] is None and out[2]["current_v"] == 7


def test_weekday_baseline_relabelled_or_true(spark):
    df = spark.createDataFrame([(dt.date(2020, 3, 1), 5, 4), (dt.date(2020, 2, 29), 3, 2)],
                               "d date, cur long, pri long")
    relabel = {r["date"]: r["v"] for r in stack_years(df, "d", "cur", "pri", "v", "relabel").collect()}
    assert relabel == {dt.date(2020, 3, 1): 5, dt.date(2020, 2, 29): 3, dt.date(2019, 3, 1): 4}
    true = {r["date"]: r["v"] for r in stack_years(df, "d", "cur", "pri", "v", "true").collect()}
    assert true[dt.date(2019, 3, 3)] == 4 and true[dt.date(2019, 3, 2)] == 2


def test_current_year_value_wins_on_a_shared_date(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1), 7, 1), (dt.date(2020, 1, 1), 9, 2)],
                               "d date, cur long, pri long")
    out = {r["date"]: r["v"] for r in stack_years(df, "d", "cur", "pri", "v").collect()}
    assert out[dt.date(2020, 1, 1)] == 9


def test_null_parts_are_summed_separately(spark):
    rows = [(1, "01/01/2020", "I", 10, None), (1, "01/01/2020", "O", 5, 2), (1, "01/02/2020", "I", 7, None)]
    out = {(r["grain"], r["period_start"]): r["vehicles"]
           for r in crossing_traffic(spark.createDataFrame(rows, TOLL)).collect()}
    assert out[("day", dt.date(2020, 1, 1))] == 17
    assert out[("day", dt.date(2020, 1, 2))] is None
    assert out[("month", dt.date(2020, 1, 1))] == 24


def test_month_of_year_merges_years(spark):
    df = spark.createDataFrame([(dt.date(2018, 12, 5), 3), (dt.date(2019, 12, 5), 4)], "date date, rides long")
    assert [(r["month"], r["rides"]) for r in month_of_year_sum(df, ["rides"]).collect()] == [(12, 7)]
    assert year_month_sum(df, ["rides"]).count() == 2


def test_strict_mean_needs_every_value(spark):
    vals = [1, 2, 3, 4, None, 6]
    df = spark.createDataFrame([(dt.date(2020, 1, i + 1), v) for i, v in enumerate(vals)], "date date, v long")
    out = [r["m"] for r in df.select("date", strict_mean("v", 4).alias("m")).orderBy("date").collect()]
    assert out == [None, None, None, 2.5, None, None]


def test_label_is_the_raw_target_seven_rows_later(spark):
    cols = ["taxi", "pedestrians", "turnstile", "checkpoint", "bridges", "bike_hours", "bike_count", "case_count"]
    rows = [(dt.date(2020, 1, i),) + tuple([float(i)] * len(cols)) for i in range(1, 13)]
    panel = spark.createDataFrame(rows, ", ".join(["date date"] + [f"{c} double" for c in cols]))
    out = forecast_dataset(panel).orderBy("date").collect()
    assert [(r["taxi"], r["label"]) for r in out] == [(2.5, 11.0), (3.5, 12.0)]


def test_mixed_padding_sorts_by_calendar(spark):
    df = spark.createDataFrame([("2021-10-01",), ("2021-9-30",)], "d string")
    out = df.select(parse_date_any("d", ["yyyy-M-d"]).alias("x")).orderBy("x").collect()
    assert [r["x"] for r in out] == [dt.date(2021, 9, 30), dt.date(2021, 10, 1)]


def test_bad_values_become_null(spark):
    df = spark.createDataFrame([("n/a", 5, 0)], "d string, cur long, prior long")
    row = df.select(us_date("d").alias("x"), pct_change("cur", "prior").alias("p")).first()
    assert row["x"] is None and row["p"] is None


def test_comma_space_and_crlf_series(spark, scratch):
    path = f"{scratch}/series.csv"
    with open(path, "wb") as fh:
        fh.write(b"2021-05-01, 42\r\n2021-05-02,43\r\n")
    out = scan_series_csv(spark, path, ["date", "value"], ["date", "bigint"]).orderBy("date").collect()
    assert [(r["date"], r["value"]) for r in out] == [(dt.date(2021, 5, 1), 42), (dt.date(2021, 5, 2), 43)]


def test_minmax_scaling_and_constant_column(spark):
    df = spark.createDataFrame([(2.0, 3.0), (4.0, 3.0), (6.0, 3.0)], "a double, b double")
    scaled, bounds = minmax_scale(df, ["a", "b"])
    rows = scaled.orderBy("a").collect()
    assert [r["a"] for r in rows] == [0.0, 0.5, 1.0]
    assert [r["b"] for r in rows] == [0.0, 0.0, 0.0]
    back = scaled.select(minmax_inverse("a", *bounds["a"]).alias("x")).orderBy("x").collect()
    assert [r["x"] for r in back] == [2.0, 4.0, 6.0]


def test_error_units_are_not_inverse_scaled(spark):
    df = spark.createDataFrame([(0.0, 0.2), (0.4, 0.2)], "actual double, predicted double")
    row = error_in_cases(df, 100.0, 600.0).first()
    assert row["mse_scaled"] == pytest.approx(0.04)
    assert row["mse_cases"] == pytest.approx(10_000.0)
    assert row["rmse_cases"] == pytest.approx(100.0)
    assert row["mae_cases"] <= row["rmse_cases"] + 1e-9


def test_counter_drops_count_only_between_times(spark):
    from transitlens.plans.subway import turnstile_counter_anomalies
    rows = [_reading("R1", "00", "01/01/2020", "04:00:00", 500), _reading("R1", "00", "01/01/2020", "08:00:00", 20),
            _reading("R1", "00", "01/01/2020", "08:00:00", 10), _reading("R1", "00", "01/01/2020", "08:00:00", 10),
            _reading("R1", "00", "01/01/2020", "12:00:00", 30), _reading("R1", "00", "01/01/2020", "16:00:00", 25),
            _reading("R2", "00", "01/01/2020", "04:00:00", 7), _reading("R2", "00", "01/01/2020", "04:00:00", 3),
            _reading("R2", "00", "01/01/2020", "08:00:00", 9)]
    out = [r.asDict() for r in turnstile_counter_anomalies(spark.createDataFrame(rows, TURNSTILE)).collect()]
    assert out == [{"unit": "R1", "scp": "00", "date": dt.date(2020, 1, 1), "drops": 2,
                    "min_entries": 10, "max_entries": 500}]
