"""The writing steps: series files, text lines, headed CSV, quarantine tables."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from transitlens.plans import bike, checkpoint, crossing, forhire, outcome, pedestrian, refresh, subway
from transitlens.sources.csv import scan_series_csv
from transitlens.sources.tables import read_table


def _part_files(path):
    return [p for p in glob.glob(f"{path}/part-*") if not p.endswith(".crc")]


def _lines(path):
    files = _part_files(path)
    assert len(files) == 1
    with open(files[0], newline="") as fh:
        return fh.read().splitlines()


def test_bike_series_files_are_single_and_ordered(spark, sf0001, scratch):
    activity = bike.bike_activity_query(spark, sf0001)
    paths = bike.write_bike_activity(activity, scratch)
    assert set(paths) == {"bike_daily_trips", "bike_daily_hours", "bike_monthly_trips", "bike_monthly_hours"}
    lines = _lines(paths["bike_daily_trips"])
    dates = [ln.split(",")[0] for ln in lines]
    assert dates == sorted(dates)
    back = scan_series_csv(spark, paths["bike_daily_hours"], ["date", "hours"], ["date", "double"])
    want = activity.where(F.col("grain") == "day").select(F.col("period_start").alias("date"), "hours")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_turnstile_text_lines_and_existing_path_fails(spark, sf0001, scratch):
    series = subway.turnstile_rides_query(spark, sf0001)
    path = f"{scratch}/turnstile"
    subway.write_turnstile_rides(series, path)
    lines = _lines(path)
    assert len(lines) == series.count()
    first = series.orderBy("date").first()
    assert lines[0] == f"{first['date']:%Y-%m-%d}, {first['rides']}"
    with pytest.raises(Exception):
        subway.write_turnstile_rides(series, path)


def test_pedestrian_line_formats(spark, sf0001, scratch):
    totals = pedestrian.pedestrian_totals_query(spark, sf0001)
    pedestrian.write_pedestrian_totals(totals, f"{scratch}/daily", f"{scratch}/monthly")
    daily, monthly = _lines(f"{scratch}/daily"), _lines(f"{scratch}/monthly")
    assert daily[0].startswith("2017-10-01, ")
    assert monthly[0].startswith("2017-10: ") and any(ln.startswith("2018-1: ") for ln in monthly)


def test_for_hire_lines_and_checkpoint_file(spark, sf0001, scratch):
    rides = forhire.for_hire_rides_query(spark, sf0001)
    forhire.write_for_hire_rides(rides, f"{scratch}/fhv")
    assert len(_lines(f"{scratch}/fhv")) == rides.count()
    cp = checkpoint.checkpoint_travelers_query(spark, sf0001)
    checkpoint.write_checkpoint_travelers(cp, f"{scratch}/cp")
    lines = _lines(f"{scratch}/cp")
    assert all(len(ln.split(",")[0]) == 10 for ln in lines)
    assert [ln.split(",")[0] for ln in lines] == sorted(ln.split(",")[0] for ln in lines)


def test_crossing_files(spark, sf0001, scratch):
    paths = crossing.write_crossing_traffic(crossing.crossing_traffic_query(spark, sf0001), scratch)
    assert set(paths) == {"crossing_daily", "crossing_monthly"}
    assert all(len(_part_files(p)) == 1 for p in paths.values())


def test_outcome_csv_overwrites(spark, sf0001, scratch):
    series = outcome.outcome_series_query(spark, sf0001)
    path = f"{scratch}/outcomes"
    outcome.write_outcome_series(series, path)
    outcome.write_outcome_series(series, path)
    back = spark.read.option("header", True).csv(path)
    assert back.columns == series.columns and back.count() == series.count()


def test_trip_validation_tables(spark, sf0001, scratch):
    trips = read_table(spark, sf0001, "fhv_trips")
    forhire.write_trip_validation(trips, f"{scratch}/clean", f"{scratch}/quarantine")
    counts = {r["reason"]: r["rows"] for r in forhire.fhv_trip_validation(trips).collect()}
    assert spark.read.parquet(f"{scratch}/clean").count() == counts["ok"]
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.count() == sum(v for k, v in counts.items() if k != "ok")
    assert "reason" in q.columns


def test_multi_feed_refresh_needs_a_folder(spark, scratch):
    with pytest.raises(ValueError):
        refresh.multi_feed_refresh(spark, "", scratch)


def test_multi_feed_refresh_reads_monthly_files(spark, sf0001, scratch):
    src = f"{scratch}/in"
    os.makedirs(src)
    trips = read_table(spark, sf0001, "bike_trips")
    months = [r[0] for r in trips.select(F.date_format("starttime", "yyyy-MM")).distinct().collect()]
    for m in months[:3]:
        trips.where(F.date_format("starttime", "yyyy-MM") == m).write.parquet(f"{src}/bike_trips_{m}.parquet")
    for name in ("checkpoint_throughput", "toll_traffic"):
        read_table(spark, sf0001, name).write.parquet(f"{src}/{name}.parquet")
    out = {r["series"]: r["rows"] for r in refresh.multi_feed_refresh(spark, src, f"{scratch}/out").collect()}
    assert out["bike_monthly_trips"] == 3
    subset = trips.where(F.date_format("starttime", "yyyy-MM").isin(months[:3]))
    assert out["bike_daily_trips"] == subset.select(F.to_date("starttime")).distinct().count()


def test_round_trips_are_exact(spark, sf0001, scratch):
    rows = {r["table_name"]: r for r in refresh.feed_csv_roundtrip(spark, sf0001, scratch).collect()}
    assert set(rows) == {"bike_trips", "turnstile_readings", "toll_traffic"}
    for r in rows.values():
        assert r["mismatched"] == 0 and r["rows_read"] == r["rows_written"]
    files = refresh.series_file_roundtrip(spark, sf0001, f"{scratch}/series")
    a = files.where(F.col("file") == "comma_space_crlf").drop("file")
    b = files.where(F.col("file") == "comma_lf").drop("file")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert files.where(F.col("rides").isNull() | F.col("date").isNull()).count() == 0


def test_command_line_needs_both_folders():
    from transitlens.__main__ import main
    with pytest.raises(SystemExit):
        main(["refresh"])
