"""CSV files with awkward texts and headers, and the jobs that work from files alone."""

from __future__ import annotations

import pytest

from transitlens.functions.dates import month_start
from transitlens.plans import forecast, refresh, stored
from transitlens.plans.bike import bike_activity_query
from transitlens.plans.crossing import crossing_traffic_query
from transitlens.plans.panel import Feeds, indicator_panel, indicator_panel_query
from transitlens.plans.pedestrian import pedestrian_totals_query
from transitlens.sources.csv import scan_csv, write_csv

AWKWARD = [None, "", " ", "\n", "\r\n", "a\nb", "a\r\nb", '"', '""', 'a"b', "\\", 'a\\"', ",", " lead", "trail ", "\t", "#", "null",
           "\\N", "é😀", 'x\n"y",z', "﻿", "-"]


@pytest.mark.parametrize("order", [["id", "text", "note"], ["text", "note", "id"]])
def test_awkward_texts_survive(spark, scratch, order):
    rows = [(k, t, t) for k, t in enumerate(AWKWARD)]
    frame = spark.createDataFrame(rows, "id long, text string, note string").select(*order)
    write_csv(frame, f"{scratch}/t", {"note": "Note, as given (1)"}, rows_per_file=4)
    types = {"id": "bigint", "text": "string", "note": "string", "missing": "date"}
    back = scan_csv(spark, f"{scratch}/t", types, {"note": "note, AS given (1)"})
    assert sorted(tuple(r) for r in back.collect()) == [(*r, None) for r in rows]


def test_files_may_order_their_columns_differently(spark, scratch):
    for name, text in {"a": "Day,Rides\n2020-01-01,5\n", "b": "rides ,other,DAY\n6,x,2020-01-02\n,y,2020-01-03\n", "c": "",
                       "d": "﻿day,Rides\nnever,7\n"}.items():
        with open(f"{scratch}/{name} 1.csv", "w", encoding="utf-8") as file:
            file.write(text)
    got = scan_csv(spark, f"{scratch}/*.csv", {"day": "date", "rides": "int"}).collect()
    assert sorted((str(r.day), r.rides) for r in got) == [("2020-01-01", 5), ("2020-01-02", 6), ("2020-01-03", None), ("None", 7)]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_series_from_raw_files_equal_the_panel(spark, folder, request):
    folder = request.getfixturevalue(folder)
    panel = indicator_panel_query(spark, folder).toPandas().set_index("date")
    want = {(name, day): value for name in panel for day, value in panel[name].dropna().items()}
    got = {(r.series, r.date): r.value for r in refresh.raw_csv_refresh_query(spark, folder).collect()}
    assert {k: v for k, v in got.items() if v is not None} == pytest.approx(want)


def test_forecast_from_stored_series(spark, sf001, scratch):
    feeds = Feeds.from_folder(spark, sf001)
    stored.write_series_files(feeds, scratch)
    panel = stored.panel_from_files(spark, scratch)
    assert all(scratch in file for file in panel.inputFiles())
    want = indicator_panel(feeds)
    assert panel.exceptAll(want).count() == want.exceptAll(panel).count() == 0
    rows = {r.date: r.predicted_cases for r in stored.stored_series_forecast(spark, scratch).collect()}
    assert len(rows) == want.count()
    prep = forecast.prepare_from_panel(panel)
    model = forecast.fit_voting(prep)
    known = {r.date: r.predicted_cases for r in forecast.forecast_outcome(prep, model).collect()}
    assert {day: rows[day] for day in known} == pytest.approx(known)
    pending = {r.date: r for r in forecast.forecast_next_week(prep, model).collect()}
    assert {day for day, cases in rows.items() if cases is not None} == {*known, *pending}
    dates = sorted(rows)
    cases = {r.date: r.case_count for r in panel.collect()}
    labelled = [a for a, b in zip(dates, dates[7:]) if cases[b] is not None]
    assert all(r.upcoming == (day > max(labelled)) for day, r in pending.items())
    assert {r.upcoming for r in pending.values()} == {True, False}


def test_without_any_indicator_the_guess_is_the_mean(spark, sf0001):
    prep = forecast.prepare(spark, sf0001)
    rows = {r.left_out: r for r in forecast.forecast_without_indicator(prep).collect()}
    scaled = prep.scaled.toPandas()
    mean = scaled.loc[~scaled["is_test"], "label"].mean()
    assert rows["all"].test_mse == pytest.approx(((scaled.loc[scaled["is_test"], "label"] - mean) ** 2).mean())
    assert len(rows) == 9 and rows["none"].mse_change == 0
    assert rows["none"].test_mse == pytest.approx(forecast.report_test_error(prep, forecast.forecast_outcome(prep))["mse_scaled"])


def test_monthly_report_equals_the_jobs_behind_its_files(spark, sf001):
    report = {r.month_start: r for r in stored.monthly_report_from_files_query(spark, sf001).collect()}
    jobs = {"bike_trips": (bike_activity_query, "trips"), "bike_hours": (bike_activity_query, "hours"),
            "vehicles": (crossing_traffic_query, "vehicles"), "pedestrians": (pedestrian_totals_query, "pedestrians")}
    for measure, (query, column) in jobs.items():
        want = {r.period_start: r[column] for r in query(spark, sf001).where("grain = 'month'").collect()}
        assert {m: r[measure] for m, r in report.items() if r[measure] is not None} == {m: v for m, v in want.items() if v is not None}
    cases = indicator_panel_query(spark, sf001).groupBy(month_start("date").alias("m")).sum("case_count").dropna().collect()
    assert {r.m: r[1] for r in cases} == {m: r.case_count for m, r in report.items() if r.case_count is not None}
