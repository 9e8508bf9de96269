"""The date audit against a plain Python strict parser over the raw columns."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from transitlens.plans.audit import feed_date_audit_query


def _checked(pattern: str, build):
    rx = re.compile(pattern)

    def parse(text: str):
        m = rx.fullmatch(text)
        if not m:
            return None
        try:
            return build(*map(int, m.groups()))
        except ValueError:
            return None
    return parse


def _short(month, day, yy, hour, minute):
    dt.time(hour, minute)
    return dt.date(2000 + yy, month, day)


def _iso(y, mo, d, h, mi, s):
    dt.time(h, mi, s)
    return dt.date(y, mo, d)


US = _checked(r"(\d{2})/(\d{2})/(\d{4})", lambda m, d, y: dt.date(y, m, d))
PARSERS = {
    "fhv_trips": ("pickup_datetime", _checked(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})", _iso)),
    "turnstile_readings": ("date", US),
    "toll_traffic": ("date", US),
    "pedestrian_counts": ("hour_beginning", _checked(r"(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})", _short)),
    "checkpoint_throughput": ("date", _checked(r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda m, d, y: dt.date(y, m, d))),
    "case_counts": ("date_of_interest", US),
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_feed_date_audit_matches_python_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["feed"]: r for r in feed_date_audit_query(spark, folder).collect()}
    assert set(got) == set(PARSERS)
    for feed, (col, parse) in PARSERS.items():
        texts = pd.read_parquet(f"{folder}/{feed}.parquet", columns=[col])[col]
        present = texts[texts.notna()]
        dates = [d for d in (parse(t) for t in present) if d is not None]
        r = got[feed]
        assert (r["rows"], r["null_rows"]) == (len(texts), len(texts) - len(present)), feed
        assert r["bad_rows"] == len(present) - len(dates), feed
        assert (r["min_date"], r["max_date"]) == ((min(dates), max(dates)) if dates else (None, None)), feed
