"""Comparing a Spark result with a DuckDB result over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("fhv_trips", "bike_trips", "turnstile_readings", "toll_traffic", "pedestrian_counts",
          "checkpoint_throughput", "case_counts", "bike_stations", "taxi_zones")


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _as_date(v):
    if isinstance(v, dt.datetime):
        return v.date() if v.time() == dt.time(0) else v
    return v


def rows_of(pdf: pd.DataFrame, cols):
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_as_date(_norm(v)) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, duck_df: pd.DataFrame, keys, rel=1e-9, abs_tol=1e-9) -> None:
    """Same columns, same rows by key, equal values (floats within tolerance)."""
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    left = rows_of(spark_df.toPandas(), cols)
    right = rows_of(duck_df, cols)
    assert len(left) == len(right), (len(left), len(right))
    idx = [cols.index(k) for k in keys]
    left.sort(key=lambda r: _key([r[i] for i in idx]))
    right.sort(key=lambda r: _key([r[i] for i in idx]))
    for a, b in zip(left, right):
        for name, x, y in zip(cols, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (name, a, b)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (name, a, b)
            else:
                assert x == y, (name, a, b)
