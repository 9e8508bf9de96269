"""Subway turnstiles: cumulative entry counters turned into daily rides.

A device is ``(unit, scp)``.  Its usage on a day is the range of its
counter readings that day (largest minus smallest), so counts between a
day's last reading and the next day's first are not counted, and repeated
rows or row order change nothing.  Device-days at or above the cap are
counter resets or jumps and are dropped, not clamped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start, us_date
from transitlens.functions.numeric import series_line
from transitlens.operators.aggregate import (COUNTER_CAP, counter_daily_range, counter_drop_outliers, daily_total,
                                             month_of_year_sum, pivot_years, year_month_sum)
from transitlens.operators.clean import filter_status
from transitlens.operators.compare import yoy_positional
from transitlens.operators.windows import trailing_mean
from transitlens.sources.sinks import sink_text
from transitlens.sources.tables import read_table

DEVICE = ("unit", "scp")


def _regular(raw: DataFrame) -> DataFrame:
    rows = filter_status(raw, "description", "REGULAR")
    return rows.withColumn("day", us_date("date")).where(F.col("day").isNotNull())


def turnstile_device_daily(raw: DataFrame, cap: int = COUNTER_CAP) -> DataFrame:
    """Readings, counter range and cap flag per device and day."""
    per = counter_daily_range(_regular(raw), DEVICE, "day", "entries",
                              extra=[F.count(F.lit(1)).alias("readings")])
    return per.select(*DEVICE, "date", "readings", "rides", (F.col("rides") >= F.lit(cap)).alias("over_cap"))


def turnstile_device_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    return turnstile_device_daily(read_table(spark, folder, "turnstile_readings"))


def turnstile_rides(raw: DataFrame, cap: int = COUNTER_CAP) -> DataFrame:
    """Daily entries: the sum of plausible device-day counter ranges."""
    devices = counter_drop_outliers(counter_daily_range(_regular(raw), DEVICE, "day", "entries"), cap)
    return daily_total(devices, "rides")


def turnstile_rides_query(spark: SparkSession, folder: str) -> DataFrame:
    return turnstile_rides(read_table(spark, folder, "turnstile_readings"))


def subway_entries_exits(raw: DataFrame, cap: int = COUNTER_CAP, hours: int = 24) -> DataFrame:
    """Daily entries and exits from each reading of a device to its next one, beside the daily range.

    This counts what happens between a day's last reading and the next day's
    first.  A change counts in either direction, for the day of the earlier
    reading.  Pairs more than ``hours`` apart and changes of ``cap`` or more are
    left out.  Readings at one time become one before the window sorts a device's.
    """
    counters = ("entries", "exits")
    part = lambda k: F.get(F.split("time", ":"), F.lit(k)).cast("long")
    timed = _regular(raw).where(F.try_to_timestamp("time", F.lit("HH:mm:ss")).isNotNull())
    at = F.unix_date("day").cast("long") * 86_400 + part(0) * 3600 + part(1) * 60 + part(2)
    readings = timed.groupBy(*DEVICE, "day", at.alias("at")).agg(*[F.max(c).alias(c) for c in counters])
    following = Window.partitionBy(*DEVICE).orderBy("at")
    near = F.lead("at").over(following) - F.col("at") <= hours * 3600
    change = lambda c: F.when(near, F.abs(F.lead(c).over(following) - F.col(c)))
    changes = readings.select("day", *[change(c).alias(c) for c in counters])
    daily = changes.groupBy(F.col("day").alias("date")).agg(*[F.sum(F.when(F.col(c) < cap, F.col(c))).alias(c) for c in counters])
    daily = daily.where(F.coalesce(*counters).isNotNull())
    return daily.join(turnstile_rides(raw, cap).withColumnRenamed("rides", "range_rides"), "date", "left")


def subway_entries_exits_query(spark: SparkSession, folder: str) -> DataFrame:
    return subway_entries_exits(read_table(spark, folder, "turnstile_readings"))


def write_turnstile_rides(series: DataFrame, path: str) -> None:
    """``date, rides`` text lines, one per date, in date order."""
    sink_text(series, path, series_line("date", "rides"))


def series_text_export(raw: DataFrame) -> DataFrame:
    """The daily subway series rendered as ``yyyy-MM-dd, value`` lines."""
    series = turnstile_rides(raw)
    return series.select(series_line("date", "rides").alias("line"))


def series_text_export_query(spark: SparkSession, folder: str) -> DataFrame:
    return series_text_export(read_table(spark, folder, "turnstile_readings"))


def turnstile_counter_anomalies(raw: DataFrame) -> DataFrame:
    """Device-days whose entries counter goes down at least once during the day.

    Readings are ordered by time text, then entries.  Readings sharing a time
    are in ascending entries order, so a drop can only occur where the time
    changes: the first (smallest) reading of a time is below the last
    (largest) reading of the previous time.  The readings are therefore first
    reduced to the smallest and largest entries per device, day and time
    (a map-side combined aggregation, so a device with a huge share of rows
    cannot skew it), and the window runs over distinct times, which a day's
    clock bounds.  Exact repeated rows share time and entries, so they change
    neither the drops nor the day's smallest and largest entries.
    """
    rows = _regular(raw)
    per_time = rows.groupBy(*DEVICE, "day", "time").agg(F.min("entries").alias("lo"), F.max("entries").alias("hi"))
    w = Window.partitionBy(*DEVICE, "day").orderBy("time")
    stepped = per_time.select(*DEVICE, "day", "lo", "hi", F.lag("hi").over(w).alias("prev_hi"))
    per = stepped.groupBy(*DEVICE, F.col("day").alias("date")).agg(
        F.count(F.when(F.col("lo") < F.col("prev_hi"), True)).alias("drops"),
        F.min("lo").alias("min_entries"), F.max("hi").alias("max_entries"))
    return per.where(F.col("drops") >= 1)


def turnstile_counter_anomalies_query(spark: SparkSession, folder: str) -> DataFrame:
    return turnstile_counter_anomalies(read_table(spark, folder, "turnstile_readings"))


def turnstile_station_daily(raw: DataFrame, cap: int = COUNTER_CAP) -> DataFrame:
    """Daily entries and device count per station (trimmed station text)."""
    per = counter_daily_range(_regular(raw), DEVICE, "day", "entries",
                              extra=[F.min(F.trim(F.col("station"))).alias("station")])
    kept = counter_drop_outliers(per, cap)
    return kept.groupBy("station", "date").agg(F.sum("rides").alias("rides"),
                                               F.count(F.lit(1)).alias("devices"))


def turnstile_station_daily_query(spark: SparkSession, folder: str) -> DataFrame:
    return turnstile_station_daily(read_table(spark, folder, "turnstile_readings"))


def turnstile_busiest_stations(raw: DataFrame, k: int = 10) -> DataFrame:
    monthly = turnstile_station_daily(raw).groupBy("station", month_start("date").alias("month_start")).agg(
        F.sum("rides").alias("rides"))
    w = Window.partitionBy("month_start").orderBy(F.col("rides").desc(), "station")
    top = monthly.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("month_start", "rank", "station", "rides")


def turnstile_busiest_stations_query(spark: SparkSession, folder: str) -> DataFrame:
    return turnstile_busiest_stations(read_table(spark, folder, "turnstile_readings"))


def subway_month_of_year(raw: DataFrame) -> DataFrame:
    """Daily rides summed by month number, all years together."""
    return month_of_year_sum(turnstile_rides(raw), ["rides"])


def subway_month_of_year_query(spark: SparkSession, folder: str) -> DataFrame:
    return subway_month_of_year(read_table(spark, folder, "turnstile_readings"))


def subway_rolling_mean(raw: DataFrame, n: int = 7) -> DataFrame:
    series = turnstile_rides(raw)
    return series.select("date", "rides", trailing_mean("rides", n).alias(f"rides_mean_{n}"))


def subway_rolling_mean_query(spark: SparkSession, folder: str) -> DataFrame:
    return subway_rolling_mean(read_table(spark, folder, "turnstile_readings"))


def subway_yoy_positional(raw: DataFrame, prior_year: int = 2019, current_year: int = 2020) -> DataFrame:
    """2019 and 2020 daily rides paired row by row."""
    return yoy_positional(turnstile_rides(raw), "rides", prior_year, current_year)


def subway_yoy_positional_query(spark: SparkSession, folder: str) -> DataFrame:
    return subway_yoy_positional(read_table(spark, folder, "turnstile_readings"))





def subway_month_year_pivot(raw: DataFrame, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Subway rides per month number, one column per year, for the seasonal view."""
    series = turnstile_rides(raw)
    monthly = year_month_sum(series, ["rides"])
    return pivot_years(monthly, "rides", list(years), "rides_")


def subway_month_year_pivot_query(spark: SparkSession, folder: str) -> DataFrame:
    return subway_month_year_pivot(read_table(spark, folder, "turnstile_readings"))


def subway_smoothed_yoy(raw: DataFrame, n: int = 7, prior_year: int = 2019, current_year: int = 2020) -> DataFrame:
    """Seven-row means of each year's daily rides, paired row by row.

    Each year is smoothed within itself (its first six rows have no mean),
    then the two smoothed series are numbered and paired by position.
    """
    series = turnstile_rides(raw).withColumn("year", F.year("date"))
    smooth = series.select("date", trailing_mean("rides", n, keys=["year"]).alias("rides_mean"))
    return yoy_positional(smooth, "rides_mean", prior_year, current_year)


def subway_smoothed_yoy_query(spark: SparkSession, folder: str) -> DataFrame:
    return subway_smoothed_yoy(read_table(spark, folder, "turnstile_readings"))

# Equivalent DuckDB SQL over the raw tables; the tests compare each job with it.
TURNSTILE_DEVICE_DAILY_SQL = """
SELECT unit, scp, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, count(*) AS readings,
       max(entries) - min(entries) AS rides, max(entries) - min(entries) >= 1000000 AS over_cap
FROM turnstile_readings WHERE description = 'REGULAR' AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
GROUP BY 1, 2, 3
"""

TURNSTILE_RIDES_SQL = """
SELECT date, CAST(sum(rides) AS BIGINT) AS rides FROM (
  SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, max(entries) - min(entries) AS rides
  FROM turnstile_readings WHERE description = 'REGULAR' AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
  GROUP BY unit, scp, 1)
WHERE rides < 1000000 GROUP BY date
"""

TURNSTILE_STATION_DAILY_SQL = """
SELECT station, date, CAST(sum(rides) AS BIGINT) AS rides, count(*) AS devices FROM (
  SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, max(entries) - min(entries) AS rides,
         min(trim(station)) AS station
  FROM turnstile_readings WHERE description = 'REGULAR' AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
  GROUP BY unit, scp, 1)
WHERE rides < 1000000 GROUP BY station, date
"""

TURNSTILE_COUNTER_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM turnstile_readings WHERE description = 'REGULAR'),
s AS (SELECT unit, scp, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, entries,
             lag(entries) OVER (PARTITION BY unit, scp, date ORDER BY time, entries) AS prev FROM r)
SELECT unit, scp, date, count(*) FILTER (WHERE entries < prev) AS drops, min(entries) AS min_entries,
       max(entries) AS max_entries
FROM s GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE entries < prev) >= 1
"""

SUBWAY_MONTH_OF_YEAR_SQL = """
SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(rides) AS BIGINT) AS rides FROM (
  SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, max(entries) - min(entries) AS rides
  FROM turnstile_readings WHERE description = 'REGULAR' AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
  GROUP BY unit, scp, 1)
WHERE rides < 1000000 GROUP BY 1
"""

_DAILY_RIDES_CTE = """
daily AS (
  SELECT date, CAST(sum(rides) AS BIGINT) AS rides FROM (
    SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, max(entries) - min(entries) AS rides
    FROM turnstile_readings WHERE description = 'REGULAR' AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
    GROUP BY unit, scp, 1)
  WHERE rides < 1000000 GROUP BY date)
"""

SUBWAY_ROLLING_MEAN_SQL = "WITH " + _DAILY_RIDES_CTE + """
SELECT date, rides,
       CASE WHEN count(*) OVER w = 7 THEN avg(rides) OVER w END AS rides_mean_7
FROM daily WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

SUBWAY_YOY_POSITIONAL_SQL = "WITH " + _DAILY_RIDES_CTE + """,
p AS (SELECT row_number() OVER (ORDER BY date) - 1 AS ordinal, date, rides FROM daily WHERE year(date) = 2019),
c AS (SELECT row_number() OVER (ORDER BY date) - 1 AS ordinal, date, rides FROM daily WHERE year(date) = 2020)
SELECT CAST(coalesce(p.ordinal, c.ordinal) AS BIGINT) AS ordinal, p.date AS prior_date, p.rides AS prior_rides,
       c.date AS current_date, c.rides AS current_rides,
       (c.rides - p.rides) * 100.0 / nullif(p.rides, 0) AS change_pct
FROM p FULL OUTER JOIN c ON p.ordinal = c.ordinal
"""

SUBWAY_MONTH_YEAR_PIVOT_SQL = "WITH " + _DAILY_RIDES_CTE + """
SELECT CAST(month(date) AS INTEGER) AS month,
       CAST(sum(rides) FILTER (WHERE year(date) = 2019) AS BIGINT) AS rides_2019,
       CAST(sum(rides) FILTER (WHERE year(date) = 2020) AS BIGINT) AS rides_2020
FROM daily WHERE year(date) IN (2019, 2020) GROUP BY 1
"""

SUBWAY_SMOOTHED_YOY_SQL = "WITH " + _DAILY_RIDES_CTE + """,
p AS (SELECT row_number() OVER (ORDER BY date) - 1 AS ordinal, date,
             CASE WHEN count(*) OVER w = 7 THEN avg(rides) OVER w END AS rides_mean
      FROM daily WHERE year(date) = 2019
      WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
c AS (SELECT row_number() OVER (ORDER BY date) - 1 AS ordinal, date,
             CASE WHEN count(*) OVER w = 7 THEN avg(rides) OVER w END AS rides_mean
      FROM daily WHERE year(date) = 2020
      WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW))
SELECT CAST(coalesce(p.ordinal, c.ordinal) AS BIGINT) AS ordinal, p.date AS prior_date,
       p.rides_mean AS prior_rides_mean, c.date AS current_date, c.rides_mean AS current_rides_mean,
       (c.rides_mean - p.rides_mean) * 100.0 / nullif(p.rides_mean, 0) AS change_pct
FROM p FULL OUTER JOIN c ON p.ordinal = c.ordinal
"""

SERIES_TEXT_EXPORT_SQL = "WITH " + _DAILY_RIDES_CTE + """
SELECT strftime(date, '%Y-%m-%d') || ', ' || CAST(rides AS VARCHAR) AS line FROM daily
"""

TURNSTILE_BUSIEST_STATIONS_SQL = """
WITH d AS (
  SELECT station, date, sum(rides) AS rides FROM (
    SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date, max(entries) - min(entries) AS rides,
           min(trim(station)) AS station
    FROM turnstile_readings WHERE description = 'REGULAR' AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
    GROUP BY unit, scp, 1)
  WHERE rides < 1000000 GROUP BY station, date),
m AS (SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, station, CAST(sum(rides) AS BIGINT) AS rides
      FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_start ORDER BY rides DESC, station) AS INTEGER) AS rank
      FROM m)
SELECT month_start, rank, station, rides FROM r WHERE rank <= 10
"""

SUBWAY_ENTRIES_EXITS_SQL = f"""
WITH readings AS (SELECT unit, scp, try_strptime(date || ' ' || time, '%m/%d/%Y %H:%M:%S') AS t, max(entries) AS e, max(exits) AS x
                  FROM turnstile_readings WHERE description = 'REGULAR' GROUP BY ALL HAVING t IS NOT NULL),
steps AS (SELECT t::DATE AS date, abs(lead(e) OVER d - e) AS e, abs(lead(x) OVER d - x) AS x, lead(t) OVER d - t AS gap
          FROM readings WINDOW d AS (PARTITION BY unit, scp ORDER BY t)),
days AS (SELECT date, sum(e) FILTER (e < 1000000)::BIGINT AS entries, sum(x) FILTER (x < 1000000)::BIGINT AS exits
         FROM steps WHERE gap <= INTERVAL 24 HOUR GROUP BY date)
SELECT days.*, r.rides AS range_rides FROM days LEFT JOIN ({TURNSTILE_RIDES_SQL}) r USING (date)
WHERE entries IS NOT NULL OR exits IS NOT NULL
"""
