"""How travel changed: by week against the year before, and by hour of day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.dates import (ISO_DATE_TIME, SHORT_DATE_TIME, date_prefix, month_start, short_date,
                                         strict_timestamp, us_date_loose)
from transitlens.functions.numeric import pct_change
from transitlens.operators.clean import dedup_rows
from transitlens.operators.compare import yoy_same_weekday
from transitlens.operators.weeks import whole_weeks
from transitlens.plans.checkpoint import CURRENT, PRIOR
from transitlens.plans.panel import FEATURES, Feeds, indicator_series, long_series
from transitlens.sources.tables import read_table


def same_weekday_pairs(feeds: Feeds) -> DataFrame:
    """``series, date, value, prior_value``: each day of each travel indicator and the day 364 days before.

    The checkpoint feed gives both counts itself, so its series has no part in this.
    """
    series = indicator_series(feeds)
    daily = long_series({name: series[name] for name in series if name not in ("checkpoint", "outcome")})
    pairs = yoy_same_weekday(daily, "value", keys=["series"]).select("series", "date", "value", "prior_value")
    given = feeds.checkpoint_throughput.groupBy(us_date_loose("date").alias("date")).agg(
        F.max(CURRENT).cast("double").alias("value"), F.max(PRIOR).cast("double").alias("prior_value"))
    return pairs.unionByName(given.select(F.lit("checkpoint").alias("series"), "date", "value", "prior_value"))


def travel_fall_and_recovery(pairs: DataFrame, year: int = 2020) -> DataFrame:
    """For each indicator the fall over all whole weeks of ``year``, the lowest week and the latest one."""
    weeks = whole_weeks(pairs, ["value", "prior_value"], date(year, 1, 1), date(year, 12, 31), ["series"])
    weeks = weeks.where("prior_value <> 0").withColumn("change", pct_change("value", "prior_value"))
    found = weeks.groupBy(F.col("series").alias("indicator")).agg(
        F.count("*").alias("weeks"), F.sum("value").alias("value"), F.sum("prior_value").alias("prior"),
        F.min(F.struct("change", "week")).alias("trough"), F.max(F.struct("week", "change")).alias("last"))
    return found.select("indicator", "weeks", pct_change("value", "prior").alias("total_change_pct"),
                        F.col("trough.week").alias("trough_week"), F.col("trough.change").alias("trough_change_pct"),
                        F.col("last.week").alias("last_week"), F.col("last.change").alias("last_change_pct"))


def travel_fall_and_recovery_query(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Feeds.from_folder(spark, folder)
    return travel_fall_and_recovery(same_weekday_pairs(feeds)).where(F.col("indicator").isin(*FEATURES))


def trip_starts(bike: DataFrame, fhv: DataFrame) -> dict[str, DataFrame]:
    """``start``, the wall-clock time at which each trip starts, by feed.

    Bike trips that are loaded twice count once.  For-hire trips without a
    readable pickup time are left out.
    """
    return {"bike": dedup_rows(bike).select(F.col("starttime").alias("start")),
            "taxi": fhv.select(strict_timestamp("pickup_datetime", ISO_DATE_TIME).alias("start")).where("start IS NOT NULL")}


def hourly_travel_shift(bike: DataFrame, fhv: DataFrame, years: tuple[int, int] = (2019, 2020)) -> DataFrame:
    """Trips by feed, month number, kind of day and hour, side by side for two years, with shares of the day.

    Trips are counted by hour first.  Each count then fills its place in a row of
    24 hours, so that hours without trips are there too.
    """
    counts = None
    for feed, trips in trip_starts(bike, fhv).items():
        year = F.year("start")
        one = (trips.where(year.isin(*years)).groupBy(year.alias("year"), F.month("start").alias("month"),
                                                     F.dayofweek("start").isin(1, 7).alias("weekend"), F.hour("start").alias("at"))
               .agg(F.count("*").alias("trips")).withColumn("feed", F.lit(feed)))
        counts = one if counts is None else counts.unionByName(one)
    group = ["feed", "month", "weekend"]
    count = lambda y: F.sum(F.when((F.col("year") == y) & (F.col("hour") == F.col("at")), F.col("trips")).otherwise(0))
    hours = (counts.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).groupBy(*group, "hour")
             .agg(*[count(y).alias(f"trips_{y}") for y in years]))
    share = lambda y: F.try_divide(F.col(f"trips_{y}"), F.sum(f"trips_{y}").over(Window.partitionBy(*group)))
    return hours.select(*group, "hour", *[f"trips_{y}" for y in years], *[share(y).alias(f"share_{y}") for y in years])


def hourly_travel_shift_query(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_travel_shift(read_table(spark, folder, "bike_trips"), read_table(spark, folder, "fhv_trips"))


def weather_hours(pedestrian_counts: DataFrame) -> DataFrame:
    """``day, hour, wet`` of each clock hour with a reading of the rain: wet if it rained at any counter."""
    text = F.col("hour_beginning")
    valid = F.try_to_timestamp(text, F.lit(SHORT_DATE_TIME)).isNotNull() & F.col("precipitation").isNotNull()
    return (pedestrian_counts.where(valid)
            .groupBy(short_date(date_prefix(text)).alias("day"), F.regexp_extract(text, r" (\d+):", 1).cast("int").alias("hour"))
            .agg((F.max("precipitation") > 0).alias("wet")))


def rain_and_travel(bike: DataFrame, fhv: DataFrame, pedestrian_counts: DataFrame,
                    years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """Trips in wet and in dry hours of each month, by feed.

    Trips are counted by hour before they meet the weather.
    """
    hours = weather_hours(pedestrian_counts).where(F.year("day").isin(*years))
    counts = None
    for feed, trips in trip_starts(bike, fhv).items():
        one = trips.groupBy(F.to_date("start").alias("day"), F.hour("start").alias("hour")).agg(F.count("*").alias("trips"))
        one = hours.join(one, ["day", "hour"], "left").withColumn("feed", F.lit(feed))
        counts = one if counts is None else counts.unionByName(one)
    trips = F.coalesce("trips", F.lit(0))
    when = lambda wet, value: F.when(F.col("wet") == wet, value)
    months = counts.groupBy("feed", month_start("day").alias("month_start")).agg(
        F.count(when(False, F.lit(1))).alias("dry_hours"), F.count(when(True, F.lit(1))).alias("wet_hours"),
        F.avg(when(False, trips)).alias("dry_mean"), F.avg(when(True, trips)).alias("wet_mean"))
    return months.withColumn("change_pct", pct_change("wet_mean", "dry_mean"))


def rain_and_travel_query(spark: SparkSession, folder: str) -> DataFrame:
    return rain_and_travel(*[read_table(spark, folder, t) for t in ("bike_trips", "fhv_trips", "pedestrian_counts")])


# Equivalent DuckDB SQL over the raw tables; the tests compare each job with it.
TRIP_STARTS_SQL = """
SELECT 'bike' AS feed, starttime AS t FROM (SELECT DISTINCT * FROM bike_trips)
UNION ALL
SELECT 'taxi', try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') FROM fhv_trips
"""
HOURLY_TRAVEL_SHIFT_SQL = f"""
WITH trips AS (SELECT feed, year(t) AS y, month(t)::INT AS month, dayofweek(t) IN (0, 6) AS weekend, hour(t)::INT AS hour
               FROM ({TRIP_STARTS_SQL}) WHERE year(t) IN (2019, 2020)),
grid AS (SELECT * FROM (SELECT DISTINCT feed, month, weekend FROM trips), (SELECT range::INT AS hour FROM range(24))),
counts AS (SELECT feed, month, weekend, hour, count(*) FILTER (y = 2019) AS trips_2019, count(*) FILTER (y = 2020) AS trips_2020
           FROM grid LEFT JOIN trips USING (feed, month, weekend, hour) GROUP BY ALL)
SELECT *, trips_2019 / nullif(sum(trips_2019) OVER g, 0) AS share_2019, trips_2020 / nullif(sum(trips_2020) OVER g, 0) AS share_2020
FROM counts WINDOW g AS (PARTITION BY feed, month, weekend)
"""
RAIN_AND_TRAVEL_SQL = f"""
WITH weather AS (SELECT date_trunc('hour', try_strptime(hour_beginning, '%m/%d/%y %H:%M')) AS h, max(precipitation) > 0 AS wet
                 FROM pedestrian_counts WHERE precipitation IS NOT NULL GROUP BY 1),
trips AS (SELECT feed, date_trunc('hour', t) AS h, count(*) AS n FROM ({TRIP_STARTS_SQL}) GROUP BY ALL),
hours AS (SELECT f.feed, w.h, w.wet, coalesce(n, 0) AS n
          FROM (SELECT unnest(['bike', 'taxi']) AS feed) f CROSS JOIN weather w LEFT JOIN trips t ON t.feed = f.feed AND t.h = w.h
          WHERE year(w.h) IN (2019, 2020)),
months AS (SELECT feed, date_trunc('month', h)::DATE AS month_start, count(*) FILTER (NOT wet) AS dry_hours, count(*) FILTER (wet) AS wet_hours,
                  avg(n) FILTER (NOT wet) AS dry_mean, avg(n) FILTER (wet) AS wet_mean FROM hours GROUP BY ALL)
SELECT *, (wet_mean - dry_mean) / nullif(dry_mean, 0) * 100 AS change_pct FROM months
"""
