"""Weekly falls against a plain pandas version, hourly shifts and rain against SQL."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from compare import assert_same, duck

from transitlens.operators.weeks import whole_weeks
from transitlens.plans import forhire, subway, travel
from transitlens.plans.panel import FEATURES, indicator_panel_query

D = dt.date


def plain_falls(panel: pd.DataFrame, checkpoint: pd.DataFrame) -> dict[str, tuple]:
    """The same report, day by day."""
    panel["date"] = pd.to_datetime(panel["date"])
    given = checkpoint.assign(date=pd.to_datetime(checkpoint["date"], format="%m/%d/%Y", errors="coerce")).groupby("date").max()
    found = {}
    for name in FEATURES:
        now = panel.set_index("date")[name].dropna().astype(float).to_dict()
        prior = {day + pd.Timedelta(days=364): v for day, v in now.items()}
        if name == "checkpoint":
            now, prior = (given[c].dropna().astype(float).to_dict() for c in given.columns)
        weeks = []
        for monday in pd.date_range("2020-01-06", "2020-12-21", freq="7D"):
            days = pd.date_range(monday, periods=7)
            if all(d in now and d in prior for d in days) and sum(prior[d] for d in days):
                weeks.append((monday.date(), sum(now[d] for d in days), sum(prior[d] for d in days)))
        if weeks:
            change = [(100 * (a - b) / b, monday) for monday, a, b in weeks]
            a, b = (sum(w[k] for w in weeks) for k in (1, 2))
            found[name] = (len(weeks), 100 * (a - b) / b, min(change)[1], min(change)[0], change[-1][1], change[-1][0])
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_falls_match_a_plain_version(spark, folder, request):
    folder = request.getfixturevalue(folder)
    want = plain_falls(indicator_panel_query(spark, folder).toPandas(), pd.read_parquet(f"{folder}/checkpoint_throughput.parquet"))
    got = {r.indicator: tuple(r)[1:] for r in travel.travel_fall_and_recovery_query(spark, folder).collect()}
    assert got.keys() == want.keys()
    for name, row in want.items():
        assert all(
            a == b if isinstance(b, D) else a == pytest.approx(b, abs=1e-6) for a, b in zip(got[name], row, strict=True)), name


@pytest.mark.parametrize(("first", "days", "weeks"), [
    (D(2020, 1, 1), 366, 51),    # starts on a Wednesday, and its last week reaches into 2021
    (D(2020, 1, 1), 355, 50),    # one day short of a whole week
    (D(2018, 1, 1), 365, 52),    # starts on a Monday
])
def test_only_whole_weeks_count(spark, first, days, weeks):
    rows = [(first + dt.timedelta(k - 10), 1.0) for k in range(days + 10)]
    last = D(first.year, 12, 31)
    found = whole_weeks(spark.createDataFrame(rows, "date date, v double"), ["v"], first, last).collect()
    assert len(found) == weeks and all(r.v == 7 and r.week.weekday() == 0 and r.week >= first for r in found)


def test_a_missing_value_leaves_its_week_out(spark):
    rows = [(D(2020, 6, 1) + dt.timedelta(k), None if k == 9 else 1.0) for k in range(21)]
    found = whole_weeks(spark.createDataFrame(rows, "date date, v double"), ["v"], D(2020, 1, 1), D(2020, 12, 31)).collect()
    assert sorted(r.week for r in found) == [D(2020, 6, 1), D(2020, 6, 15)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(("query", "sql", "keys"), [
    (travel.hourly_travel_shift_query, travel.HOURLY_TRAVEL_SHIFT_SQL, ["feed", "month", "weekend", "hour"]),
    (travel.rain_and_travel_query, travel.RAIN_AND_TRAVEL_SQL, ["feed", "month_start"]),
    (subway.subway_entries_exits_query, subway.SUBWAY_ENTRIES_EXITS_SQL, ["date"]),
    (forhire.borough_monthly_yoy_query, forhire.BOROUGH_MONTHLY_YOY_SQL, ["borough", "month_start"])])
def test_trips_and_rides_match_sql(spark, folder, request, query, sql, keys):
    folder = request.getfixturevalue(folder)
    assert_same(query(spark, folder), duck(folder, sql), keys)
