"""Bike-share trips: daily and monthly activity, stations, routes, riders.

Every bike job first removes rows equal in every column (the feed reloads
whole days), then counts distinct trips.  The de-duplication shuffle is
keyed on the whole row, so the busiest station cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start
from transitlens.functions.numeric import pct_change, safe_ratio, seconds_to_hours
from transitlens.operators.aggregate import daily_trips, roll_up_months
from transitlens.operators.clean import dedup_rows
from transitlens.operators.compare import yoy_calendar
from transitlens.operators.joins import lookup
from transitlens.operators.windows import trailing_mean
from transitlens.sources.sinks import sink_series
from transitlens.sources.tables import read_table


def bike_daily(trips: DataFrame) -> DataFrame:
    """``(date, trips, seconds)`` per start day over distinct trips."""
    return daily_trips(dedup_rows(trips), "starttime", "tripduration")


def activity_from_daily(daily: DataFrame) -> DataFrame:
    """Daily rows plus monthly rows rolled up from them, in the long layout.

    Months are sums of the daily integer seconds, so every monthly value
    equals the sum of its days.
    """
    monthly = roll_up_months(daily, ["trips", "seconds"])
    day_rows = daily.select(F.lit("day").alias("grain"), F.col("date").alias("period_start"),
                            "trips", "seconds")
    month_rows = monthly.select(F.lit("month").alias("grain"), F.col("month_start").alias("period_start"),
                                "trips", "seconds")
    both = day_rows.unionByName(month_rows)
    return both.select("grain", "period_start", F.col("trips").cast("long").alias("trips"),
                       seconds_to_hours("seconds").alias("hours"))


def bike_activity(trips: DataFrame) -> DataFrame:
    """Daily and monthly trip counts and trip hours after removing repeated rows."""
    return activity_from_daily(bike_daily(trips))


def bike_activity_query(spark: SparkSession, folder: str) -> DataFrame:
    return bike_activity(read_table(spark, folder, "bike_trips"))


def write_bike_activity(activity: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the four series as single date-ordered headerless files."""
    activity = activity.persist()
    paths = {}
    for grain, label in (("day", "daily"), ("month", "monthly")):
        part = activity.where(F.col("grain") == grain).withColumnRenamed("period_start", "date")
        for value in ("trips", "hours"):
            path = f"{out_dir.rstrip('/')}/bike_{label}_{value}"
            sink_series(part, path, value)
            paths[f"bike_{label}_{value}"] = path
    activity.unpersist()
    return paths


def bike_monthly_yoy(trips: DataFrame) -> DataFrame:
    """Monthly trips and hours against the same month a year earlier."""
    monthly = (bike_activity(trips).where(F.col("grain") == "month")
               .select(F.col("period_start").alias("month_start"), "trips", "hours"))
    out = yoy_calendar(monthly, ["trips", "hours"], "month_start")
    return out.select("month_start", "trips", "prior_trips",
                      pct_change("trips", "prior_trips").alias("trips_change_pct"),
                      "hours", "prior_hours",
                      pct_change("hours", "prior_hours").alias("hours_change_pct"))


def bike_monthly_yoy_query(spark: SparkSession, folder: str) -> DataFrame:
    return bike_monthly_yoy(read_table(spark, folder, "bike_trips"))


def bike_repeated_rows(trips: DataFrame) -> DataFrame:
    """Per start day with any repeated trip: rows, distinct, repeated and extra rows."""
    copies = trips.groupBy(*trips.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_day = copies.groupBy(F.to_date("starttime").alias("date")).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_trips"),
        F.count(F.when(F.col("copies") >= 2, True)).alias("repeated_trips"))
    return (per_day.where(F.col("repeated_trips") > 0)
            .select("date", F.col("rows").cast("long").alias("rows"), "distinct_trips", "repeated_trips",
                    (F.col("rows") - F.col("distinct_trips")).cast("long").alias("extra_rows")))


def bike_repeated_rows_query(spark: SparkSession, folder: str) -> DataFrame:
    return bike_repeated_rows(read_table(spark, folder, "bike_trips"))


def bike_daily_active_bikes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct trips and approximate distinct bikes per day.

    ``approx_count_distinct`` is a HyperLogLog++ sketch merged across
    partitions, so the bike count never needs the set of bike ids in one
    place.
    """
    distinct = dedup_rows(trips)
    return distinct.groupBy(F.to_date("starttime").alias("date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("bikeid", rsd).alias("active_bikes"))


def bike_daily_active_bikes_query(spark: SparkSession, folder: str) -> DataFrame:
    return bike_daily_active_bikes(read_table(spark, folder, "bike_trips"))


def bike_usertype_mix(trips: DataFrame) -> DataFrame:
    """Monthly trips by rider type and the share of casual riders."""
    t = F.col("usertype")
    monthly = dedup_rows(trips).groupBy(month_start("starttime").alias("month_start")).agg(
        F.count(F.when(t == "Subscriber", True)).alias("subscriber_trips"),
        F.count(F.when(t == "Customer", True)).alias("customer_trips"),
        F.count(F.when(t.isNull() | ~t.isin("Subscriber", "Customer"), True)).alias("other_trips"))
    return monthly.withColumn(
        "customer_share",
        safe_ratio("customer_trips", F.col("subscriber_trips") + F.col("customer_trips")))


def bike_usertype_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return bike_usertype_mix(read_table(spark, folder, "bike_trips"))


def station_daily_activity(trips: DataFrame) -> DataFrame:
    """Distinct trips and trip hours per start station and day."""
    with_station = trips.where(F.col("start_station_id").isNotNull())
    daily = daily_trips(dedup_rows(with_station), "starttime", "tripduration", keys=["start_station_id"])
    return daily.select("start_station_id", "date", "trips", seconds_to_hours("seconds").alias("hours"))


def station_daily_activity_query(spark: SparkSession, folder: str) -> DataFrame:
    return station_daily_activity(read_table(spark, folder, "bike_trips"))


def station_rolling_week(trips: DataFrame) -> DataFrame:
    """Seven-row trailing mean of daily trips, per start station."""
    daily = station_daily_activity(trips)
    return daily.select("start_station_id", "date", "trips",
                        trailing_mean("trips", 7, ["start_station_id"]).alias("trips_mean_7"))


def station_rolling_week_query(spark: SparkSession, folder: str) -> DataFrame:
    return station_rolling_week(read_table(spark, folder, "bike_trips"))


def station_monthly_yoy(trips: DataFrame) -> DataFrame:
    monthly = roll_up_months(station_daily_activity(trips), ["trips"], keys=["start_station_id"])
    out = yoy_calendar(monthly, ["trips"], "month_start", keys=["start_station_id"])
    return out.select("start_station_id", "month_start", "trips", "prior_trips",
                      pct_change("trips", "prior_trips").alias("change_pct"))


def station_monthly_yoy_query(spark: SparkSession, folder: str) -> DataFrame:
    return station_monthly_yoy(read_table(spark, folder, "bike_trips"))


def top_routes_monthly(trips: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent start-to-end pairs per month, with names.

    Ranking is a per-month window with a row limit, which Spark evaluates
    as a group limit: each map task keeps only its local top ``k`` per month
    before the shuffle.
    """
    usable = trips.where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
    pairs = dedup_rows(usable).groupBy(month_start("starttime").alias("month_start"),
                                       "start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("month_start").orderBy(F.col("trips").desc(), "start_station_id", "end_station_id")
    top = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    names = stations.select("station_id", "station_name")
    top = lookup(top, names, "start_station_id", "station_id", {"station_name": "start_name"})
    top = lookup(top, names, "end_station_id", "station_id", {"station_name": "end_name"})
    return top.select("month_start", F.col("rank").cast("int").alias("rank"), "start_station_id",
                      "end_station_id", "trips", "start_name", "end_name")


def top_routes_monthly_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_routes_monthly(read_table(spark, folder, "bike_trips"),
                              read_table(spark, folder, "bike_stations"))


def busiest_start_stations(trips: DataFrame, stations: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` start stations by distinct trips, with share, name and capacity."""
    usable = dedup_rows(trips.where(F.col("start_station_id").isNotNull()))
    counts = usable.groupBy("start_station_id").agg(F.count(F.lit(1)).alias("trips"))
    total = counts.select(F.sum("trips")).scalar()
    top = counts.orderBy(F.col("trips").desc(), "start_station_id").limit(k)
    w = Window.partitionBy().orderBy(F.col("trips").desc(), "start_station_id")
    ranked = top.withColumn("rank", F.row_number().over(w).cast("int"))
    ranked = lookup(ranked, stations, "start_station_id", "station_id",
                    {"station_name": "station_name", "capacity": "capacity"})
    return ranked.select("rank", "start_station_id", "trips",
                         (F.col("trips") / total).alias("share"), "station_name", "capacity")


def busiest_start_stations_query(spark: SparkSession, folder: str) -> DataFrame:
    return busiest_start_stations(read_table(spark, folder, "bike_trips"),
                                  read_table(spark, folder, "bike_stations"))



LONG_TRIP_SECONDS = 86_400  # a trip of a day or more


def bike_long_trips(trips: DataFrame, threshold: int = LONG_TRIP_SECONDS) -> DataFrame:
    """Per month: distinct trips lasting ``threshold`` seconds or more and their share of trip hours.

    A few multi-day trips carry a large share of the hours series, so this is
    read beside the monthly hours before comparing years.
    """
    long_trip = F.col("tripduration") >= F.lit(threshold)
    monthly = dedup_rows(trips).groupBy(month_start("starttime").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(long_trip, True)).alias("long_trips"),
        F.sum("tripduration").alias("seconds"),
        F.sum(F.when(long_trip, F.col("tripduration")).otherwise(F.lit(0))).alias("long_seconds"))
    return monthly.select("month_start", "trips", "long_trips", seconds_to_hours("seconds").alias("hours"),
                          seconds_to_hours("long_seconds").alias("long_hours"),
                          safe_ratio("long_seconds", "seconds").alias("long_hours_share"))


def bike_long_trips_query(spark: SparkSession, folder: str) -> DataFrame:
    return bike_long_trips(read_table(spark, folder, "bike_trips"))


def station_name_variants(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station names in trips (start or end) that differ from the station list's name.

    One row per listed station id and trip spelling that is not exactly the
    listed name, with the number of distinct trip ends using it.  Station
    jobs key on ids, so these spellings do not change them; the table shows
    where name-based joins would go wrong.
    """
    ends = dedup_rows(trips).select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_name").alias("trip_name")),
        F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_name").alias("trip_name")))))
    per_name = (ends.where(F.col("station_id").isNotNull())
                .groupBy("station_id", "trip_name").agg(F.count(F.lit(1)).alias("trip_ends")))
    named = lookup(per_name, stations, "station_id", "station_id", {"station_name": "listed_name"})
    return (named.where(F.col("listed_name").isNotNull() & ~F.col("trip_name").eqNullSafe(F.col("listed_name")))
            .select("station_id", "trip_name", "listed_name", "trip_ends"))


def station_name_variants_query(spark: SparkSession, folder: str) -> DataFrame:
    return station_name_variants(read_table(spark, folder, "bike_trips"), read_table(spark, folder, "bike_stations"))

# Equivalent DuckDB SQL for the deterministic bike jobs over the raw tables; the tests
# compare each job with it.
BIKE_ACTIVITY_SQL = """
WITH trips AS (SELECT DISTINCT * FROM bike_trips),
daily AS (SELECT CAST(starttime AS DATE) AS d, count(*) AS trips, sum(tripduration) AS secs
          FROM trips GROUP BY 1)
SELECT 'day' AS grain, d AS period_start, CAST(trips AS BIGINT) AS trips, secs / 3600.0 AS hours FROM daily
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), CAST(sum(trips) AS BIGINT), sum(secs) / 3600.0
FROM daily GROUP BY 2
"""

STATION_DAILY_ACTIVITY_SQL = """
SELECT start_station_id, CAST(starttime AS DATE) AS date, count(*) AS trips, sum(tripduration) / 3600.0 AS hours
FROM (SELECT DISTINCT * FROM bike_trips) WHERE start_station_id IS NOT NULL GROUP BY 1, 2
"""

BIKE_USERTYPE_MIX_SQL = """
SELECT CAST(date_trunc('month', starttime) AS DATE) AS month_start,
       count(*) FILTER (WHERE usertype = 'Subscriber') AS subscriber_trips,
       count(*) FILTER (WHERE usertype = 'Customer') AS customer_trips,
       count(*) FILTER (WHERE usertype IS NULL OR usertype NOT IN ('Subscriber', 'Customer')) AS other_trips,
       CAST(count(*) FILTER (WHERE usertype = 'Customer') AS DOUBLE)
         / nullif(count(*) FILTER (WHERE usertype IN ('Subscriber', 'Customer')), 0) AS customer_share
FROM (SELECT DISTINCT * FROM bike_trips) GROUP BY 1
"""

BIKE_REPEATED_ROWS_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM bike_trips GROUP BY ALL)
SELECT CAST(starttime AS DATE) AS date, CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_trips,
       count(*) FILTER (WHERE copies >= 2) AS repeated_trips, CAST(sum(copies) - count(*) AS BIGINT) AS extra_rows
FROM c GROUP BY 1 HAVING count(*) FILTER (WHERE copies >= 2) > 0
"""

BUSIEST_START_STATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL),
c AS (SELECT start_station_id, count(*) AS trips FROM t GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY trips DESC, start_station_id) AS INTEGER) AS rank,
             trips / (SELECT CAST(sum(trips) AS DOUBLE) FROM c) AS share FROM c)
SELECT rank, start_station_id, trips, share, s.station_name, s.capacity
FROM r LEFT JOIN bike_stations s ON s.station_id = r.start_station_id WHERE rank <= 20
"""

TOP_ROUTES_MONTHLY_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL),
p AS (SELECT CAST(date_trunc('month', starttime) AS DATE) AS month_start, start_station_id, end_station_id,
             count(*) AS trips FROM t GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month_start
              ORDER BY trips DESC, start_station_id, end_station_id) AS INTEGER) AS rank FROM p)
SELECT month_start, rank, start_station_id, end_station_id, trips, a.station_name AS start_name,
       b.station_name AS end_name
FROM r LEFT JOIN bike_stations a ON a.station_id = r.start_station_id
LEFT JOIN bike_stations b ON b.station_id = r.end_station_id WHERE rank <= 10
"""

BIKE_MONTHLY_YOY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', starttime) AS DATE) AS month_start, count(*) AS trips,
                  sum(tripduration) / 3600.0 AS hours FROM (SELECT DISTINCT * FROM bike_trips) GROUP BY 1)
SELECT c.month_start, c.trips, p.trips AS prior_trips,
       (c.trips - p.trips) * 100.0 / nullif(p.trips, 0) AS trips_change_pct,
       c.hours, p.hours AS prior_hours, (c.hours - p.hours) * 100.0 / nullif(p.hours, 0) AS hours_change_pct
FROM m c LEFT JOIN m p ON p.month_start = CAST(c.month_start - INTERVAL 12 MONTH AS DATE)
"""

STATION_ROLLING_WEEK_SQL = """
WITH d AS (SELECT start_station_id, CAST(starttime AS DATE) AS date, count(*) AS trips
           FROM (SELECT DISTINCT * FROM bike_trips) WHERE start_station_id IS NOT NULL GROUP BY 1, 2)
SELECT start_station_id, date, trips,
       CASE WHEN count(*) OVER w = 7 THEN avg(trips) OVER w END AS trips_mean_7
FROM d WINDOW w AS (PARTITION BY start_station_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

STATION_MONTHLY_YOY_SQL = """
WITH m AS (SELECT start_station_id, CAST(date_trunc('month', starttime) AS DATE) AS month_start, count(*) AS trips
           FROM (SELECT DISTINCT * FROM bike_trips) WHERE start_station_id IS NOT NULL GROUP BY 1, 2)
SELECT c.start_station_id, c.month_start, c.trips, p.trips AS prior_trips,
       (c.trips - p.trips) * 100.0 / nullif(p.trips, 0) AS change_pct
FROM m c LEFT JOIN m p ON p.start_station_id = c.start_station_id
  AND p.month_start = CAST(c.month_start - INTERVAL 12 MONTH AS DATE)
"""

BIKE_LONG_TRIPS_SQL = """
SELECT CAST(date_trunc('month', starttime) AS DATE) AS month_start, count(*) AS trips,
       count(*) FILTER (WHERE tripduration >= 86400) AS long_trips, sum(tripduration) / 3600.0 AS hours,
       coalesce(sum(tripduration) FILTER (WHERE tripduration >= 86400), 0) / 3600.0 AS long_hours,
       CAST(coalesce(sum(tripduration) FILTER (WHERE tripduration >= 86400), 0) AS DOUBLE)
         / nullif(sum(tripduration), 0) AS long_hours_share
FROM (SELECT DISTINCT * FROM bike_trips) GROUP BY 1
"""

STATION_NAME_VARIANTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bike_trips),
e AS (SELECT start_station_id AS station_id, start_station_name AS trip_name FROM t
      UNION ALL SELECT end_station_id, end_station_name FROM t),
n AS (SELECT station_id, trip_name, count(*) AS trip_ends FROM e WHERE station_id IS NOT NULL GROUP BY 1, 2)
SELECT n.station_id, n.trip_name, s.station_name AS listed_name, n.trip_ends
FROM n JOIN bike_stations s ON s.station_id = n.station_id
WHERE n.trip_name IS DISTINCT FROM s.station_name
"""
