"""The small operators and column functions, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitlens.functions.dates import (calendar_fields, format_date, iso_date_parts, period_key,
                                         strict_timestamp, us_date_parts)
from transitlens.functions.numeric import format_line, series_line
from transitlens.operators.aggregate import added_parts, daily_total, part_sums, pivot_years
from transitlens.operators.align import align_series
from transitlens.operators.clean import (derive_columns, drop_incomplete, filter_date_interior, filter_date_range,
                                         filter_min_date, filter_years, rename_columns, select_columns,
                                         split_periods)
from transitlens.operators.compare import yoy_calendar, yoy_same_weekday
from transitlens.operators.sets import union_distinct
from transitlens.operators.stats import coverage_gaps, long_form, pearson
from transitlens.operators.windows import drop_last_rows, rolling_mean, rolling_mean_warmup, row_ordinal, slice_rows

D = dt.date


@pytest.fixture(scope="module")
def days(spark):
    rows = [(D(2019, 12, 30), 1, 10), (D(2019, 12, 31), 2, None), (D(2020, 1, 1), 3, 30), (D(2020, 1, 3), 4, 40)]
    return spark.createDataFrame(rows, "date date, v long, w long")


def test_projection_and_filters(days):
    assert select_columns(days, ["date", "v"], drop=["v"]).columns == ["date"]
    assert rename_columns(days, {"v": "x"}).columns == ["date", "x", "w"]
    assert derive_columns(days, {"z": F.col("v") * 2}).agg(F.sum("z")).first()[0] == 20
    assert filter_min_date(days, "date", "2020-01-01").count() == 2
    assert filter_years(days, "date", [2019]).count() == 2
    assert filter_date_range(days, "date", "2019-12-31", "2020-01-01").count() == 2
    assert filter_date_range(days, "date", "2019-12-31").count() == 3
    assert filter_date_interior(days, "date", "2019-12-30", "2020-01-03").count() == 2
    prior, cur = split_periods(days, "date", ("2019-01-01", "2019-12-31"), ("2020-01-01", "2020-12-31"))
    assert (prior.count(), cur.count()) == (2, 2)
    assert drop_incomplete(days).count() == 3 and drop_incomplete(days, ["v"]).count() == 4


def test_positions(days):
    ordered = [r["ordinal"] for r in row_ordinal(days).orderBy("date").collect()]
    assert ordered == [0, 1, 2, 3]
    assert [r["v"] for r in slice_rows(days, 1, 3).orderBy("date").collect()] == [2, 3]
    assert [r["v"] for r in drop_last_rows(days, 1).orderBy("date").collect()] == [1, 2, 3]


def test_rolling_and_warmup(days):
    out = [r["w_mean_2"] for r in rolling_mean(days, "w", 2).orderBy("date").collect()]
    assert out == [None, None, None, 35.0]
    warm = rolling_mean_warmup(days, ["v"], "2019-12-31", "2020-01-01", "2020-01-03", n=2).orderBy("date").collect()
    assert [(r["date"], r["v"]) for r in warm] == [(D(2020, 1, 1), 2.5), (D(2020, 1, 3), 3.5)]


def test_parts_totals_and_pivot(spark, days):
    sums = part_sums(days, [F.year("date").alias("y")], ["v", "w"])
    out = {r["y"]: r["t"] for r in sums.select("y", added_parts(["v", "w"]).alias("t")).collect()}
    assert out == {2019: 13, 2020: 77}
    assert daily_total(days, "v", "total").count() == 4
    monthly = spark.createDataFrame([(2019, 1, 5), (2020, 1, 6), (2021, 1, 7)], "year int, month int, rides long")
    row = pivot_years(monthly, "rides", [2019, 2020], "rides_").first()
    assert (row["month"], row["rides_2019"], row["rides_2020"]) == (1, 5, 6)


def test_year_over_year_forms(spark):
    monthly = spark.createDataFrame([("a", D(2019, 1, 1), 10), ("a", D(2020, 1, 1), 15), ("b", D(2020, 1, 1), 3)],
                                    "k string, month_start date, trips long")
    out = {(r["k"], r["month_start"]): r["prior_trips"]
           for r in yoy_calendar(monthly, ["trips"], keys=["k"]).collect()}
    assert out[("a", D(2020, 1, 1))] == 10 and out[("b", D(2020, 1, 1))] is None
    daily = spark.createDataFrame([(D(2019, 3, 3), 4), (D(2020, 3, 1), 5)], "date date, v long")
    row = yoy_same_weekday(daily, "v").where(F.col("date") == D(2020, 3, 1)).first()
    assert (row["prior_date"], row["prior_v"]) == (D(2019, 3, 3), 4)


def test_alignment_and_sets(spark):
    a = spark.createDataFrame([(D(2020, 1, 1), 1)], "date date, a long")
    b = spark.createDataFrame([(D(2020, 1, 2), 2.5)], "date date, b double")
    rows = {r["date"]: (r["a"], r["b"]) for r in align_series([a, b]).collect()}
    assert rows == {D(2020, 1, 1): (1, None), D(2020, 1, 2): (None, 2.5)}
    with pytest.raises(ValueError):
        align_series([a, a])
    assert union_distinct([a, a, a]).count() == 1


def test_stats_helpers(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0)], "x double, y double, c double")
    row = df.agg(pearson("x", "y").alias("r"), pearson("x", "c").alias("z")).first()
    assert row["r"] > 0.99 and row["z"] is None
    assert long_form(df, [], ["x", "y"]).count() == 6
    dates = spark.createDataFrame([("s", D(2020, 1, 1)), ("s", D(2020, 1, 4)), ("s", D(2020, 1, 5))],
                                  "series string, date date")
    gap = coverage_gaps(dates).first()
    assert (gap["gap_start"], gap["gap_end"], gap["days"]) == (D(2020, 1, 2), D(2020, 1, 3), 2)


def test_column_functions(spark):
    df = spark.createDataFrame([(D(2020, 3, 5), "3/05/2020", "2020-03-05 07:08:09", None)],
                               "d date, us string, ts string, v long")
    row = df.select(period_key("d", "day").alias("k1"), period_key("d", "month").alias("k2"),
                    format_date("d", "yyyy/MM/dd").alias("f"), *[c.alias(n) for n, c in calendar_fields("d").items()],
                    *[c.alias(f"us_{n}") for n, c in us_date_parts("us").items()],
                    *[c.alias(f"iso_{n}") for n, c in iso_date_parts(strict_timestamp("ts", "yyyy-MM-dd HH:mm:ss"))
                      .items()],
                    format_line("%s: %s", F.col("us"), F.col("v")).alias("line"),
                    series_line("d", "v").alias("series")).first()
    assert (row["k1"], row["k2"], row["f"]) == ("2020-03-05", "2020-03", "2020/03/05")
    assert (row["month"], row["year"], row["month_name"]) == (3, 2020, "March")
    assert (row["us_month"], row["us_day"], row["us_year"]) == ("3", "05", "2020")
    assert (row["iso_year"], row["iso_month"], row["iso_day"]) == (2020, 3, 5)
    assert row["line"] == "3/05/2020: null" and row["series"] == "2020-03-05, null"


def test_calendar_year_over_year_around_a_leap_day(spark):
    days = [dt.date(2019, 2, 28), dt.date(2020, 2, 28), dt.date(2020, 2, 29), dt.date(2021, 2, 28)]
    daily = spark.createDataFrame([(d, k) for k, d in enumerate(days)], "day date, v long")
    got = sorted((r["day"], r["prior_v"]) for r in yoy_calendar(daily, ["v"], "day").collect())
    assert got == [(days[0], None), (days[1], 0), (days[2], 0), (days[3], 1)]
