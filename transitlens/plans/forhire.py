"""For-hire vehicle trips: daily rides, bases, zones, trip lengths, validation.

The pickup day is the text of ``pickup_datetime`` before its first space.
Counts keep repeated rows: the feed has no trip id, so identical rows
cannot be told apart from genuine repeats.  One base holds about a tenth of
all rows; every grouping here is an aggregation with map-side partial
aggregation, which collapses a hot key before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import ISO_DATE_TIME, date_prefix, iso_date, month_start, strict_timestamp
from transitlens.functions.numeric import pct_change
from transitlens.operators.aggregate import daily_text_count, pivot_years
from transitlens.operators.clean import drop_incomplete
from transitlens.operators.compare import yoy_calendar, yoy_positional
from transitlens.operators.joins import lookup
from transitlens.sources.sinks import sink_text
from transitlens.sources.tables import read_table

CORE_FIELDS = ("dispatching_base_num", "pickup_datetime", "dropoff_datetime",
               "pu_location_id", "do_location_id")
SPAN_START = "2019-01-01 00:00:00"
SPAN_END = "2020-12-31 23:59:59"


def for_hire_rides(trips: DataFrame) -> DataFrame:
    """Rows per pickup-day text, exactly as the feed gives them (NULL day included)."""
    return daily_text_count(trips, date_prefix("pickup_datetime"))


def for_hire_rides_query(spark: SparkSession, folder: str) -> DataFrame:
    return for_hire_rides(read_table(spark, folder, "fhv_trips"))


def write_for_hire_rides(rides: DataFrame, path: str) -> None:
    """``day, rides`` text lines in day order."""
    sink_text(rides, path, F.format_string("%s, %d", F.col("day"), F.col("rides")), order="day")


def daily_rides(trips: DataFrame) -> DataFrame:
    """``(date, rides)`` over rows whose pickup day parses as ``yyyy-MM-dd``."""
    rides = for_hire_rides(trips)
    return (rides.select(iso_date("day").alias("date"), "rides").where(F.col("date").isNotNull())
            .groupBy("date").agg(F.sum("rides").alias("rides")))


def fhv_complete_rides(trips: DataFrame) -> DataFrame:
    """Daily rides counting only rows with all five core fields present."""
    return for_hire_rides(drop_incomplete(trips.select(*CORE_FIELDS), CORE_FIELDS))


def fhv_complete_rides_query(spark: SparkSession, folder: str) -> DataFrame:
    return fhv_complete_rides(read_table(spark, folder, "fhv_trips"))


def clean_base(c: str = "dispatching_base_num") -> F.Column:
    """Base code without surrounding spaces or tabs, upper-cased."""
    return F.upper(F.btrim(F.col(c), F.lit(" \t")))


def _dated(trips: DataFrame) -> DataFrame:
    return trips.withColumn("date", iso_date(date_prefix("pickup_datetime"))).where(F.col("date").isNotNull())


def base_daily_rides(trips: DataFrame) -> DataFrame:
    return _dated(trips).groupBy(clean_base().alias("base"), "date").agg(F.count(F.lit(1)).alias("rides"))


def base_daily_rides_query(spark: SparkSession, folder: str) -> DataFrame:
    return base_daily_rides(read_table(spark, folder, "fhv_trips"))


def zone_daily_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Pickups per borough and day.

    Trips are first counted per (zone, day), so the zone lookup joins a
    table whose size the zone list and calendar bound, not the trip table.
    """
    per_zone = _dated(trips).groupBy("pu_location_id", "date").agg(F.count(F.lit(1)).alias("pickups"))
    named = lookup(per_zone, zones, "pu_location_id", "location_id", {"borough": "borough"})
    return named.groupBy("borough", "date").agg(F.sum("pickups").alias("pickups"))


def zone_daily_pickups_query(spark: SparkSession, folder: str) -> DataFrame:
    return zone_daily_pickups(read_table(spark, folder, "fhv_trips"), read_table(spark, folder, "taxi_zones"))


def borough_monthly_yoy(trips: DataFrame, zones: DataFrame, year: int = 2020) -> DataFrame:
    """Pickups per borough for each month of ``year`` against the year before.

    The NULL borough is a group of its own.
    """
    monthly = zone_daily_pickups(trips, zones).groupBy("borough", month_start("date").alias("month_start")).agg(
        F.sum("pickups").alias("pickups"))
    out = yoy_calendar(monthly, ["pickups"], "month_start", ["borough"]).where(F.year("month_start") == year)
    return out.select("borough", "month_start", "pickups", "prior_pickups",
                      pct_change("pickups", "prior_pickups").alias("change_pct"))


def borough_monthly_yoy_query(spark: SparkSession, folder: str) -> DataFrame:
    return borough_monthly_yoy(read_table(spark, folder, "fhv_trips"), read_table(spark, folder, "taxi_zones"))


def fhv_monthly_by_year(trips: DataFrame) -> DataFrame:
    rides = daily_rides(trips)
    return (rides.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("rides").alias("rides")))


def fhv_monthly_by_year_query(spark: SparkSession, folder: str) -> DataFrame:
    return fhv_monthly_by_year(read_table(spark, folder, "fhv_trips"))


def fhv_month_year_pivot(trips: DataFrame, years: tuple[int, ...] = (2019, 2020)) -> DataFrame:
    """One row per month number 1 to 12, one rides column per year."""
    monthly = fhv_monthly_by_year(trips)
    pivot = pivot_years(monthly, "rides", list(years), "rides_")
    months = trips.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    out = months.join(pivot, "month", "left")
    return out.select("month", *[F.col(f"rides_{y}").cast("long").alias(f"rides_{y}") for y in years])


def fhv_month_year_pivot_query(spark: SparkSession, folder: str) -> DataFrame:
    return fhv_month_year_pivot(read_table(spark, folder, "fhv_trips"))


def fhv_trip_minutes_quantiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of trip minutes per month.

    ``percentile_approx`` keeps a mergeable quantile summary per partition;
    its rank error is at most ``1 / accuracy`` of the month's trips.
    """
    t = trips.select(strict_timestamp("pickup_datetime", ISO_DATE_TIME).alias("pu"),
                     strict_timestamp("dropoff_datetime", ISO_DATE_TIME).alias("do"))
    t = t.where(F.col("pu").isNotNull() & F.col("do").isNotNull() & (F.col("do") >= F.col("pu")))
    t = t.select(month_start("pu").alias("month_start"),
                 (F.timestamp_diff("SECOND", F.col("pu"), F.col("do")) / F.lit(60.0)).alias("minutes"))
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    per = t.groupBy("month_start").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return per.select("month_start", "trips", F.col("q")[0].alias("p50_minutes"),
                      F.col("q")[1].alias("p90_minutes"))


def fhv_trip_minutes_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    return fhv_trip_minutes_quantiles(read_table(spark, folder, "fhv_trips"))


def trip_reason(span_start: str = SPAN_START, span_end: str = SPAN_END) -> F.Column:
    """The first validation rule a trip row breaks, or ``ok``."""
    pu = strict_timestamp("pickup_datetime", ISO_DATE_TIME)
    do = strict_timestamp("dropoff_datetime", ISO_DATE_TIME)
    return (F.when(F.col("pickup_datetime").isNull(), "null_pickup")
            .when(pu.isNull(), "bad_pickup")
            .when((pu < F.lit(span_start).cast("timestamp_ntz")) | (pu > F.lit(span_end).cast("timestamp_ntz")),
                  "out_of_span")
            .when(do.isNotNull() & (do < pu), "dropoff_before_pickup")
            .otherwise("ok"))


def fhv_trip_validation(trips: DataFrame) -> DataFrame:
    """Rows per validation reason."""
    return trips.groupBy(trip_reason().alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


def fhv_trip_validation_query(spark: SparkSession, folder: str) -> DataFrame:
    return fhv_trip_validation(read_table(spark, folder, "fhv_trips"))


def write_trip_validation(trips: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write ``ok`` rows to the clean table and the rest, with reason, to quarantine.

    The reason is computed once and the rows are split by it; both tables are
    Parquet and overwrite earlier output.
    """
    tagged = trips.withColumn("reason", trip_reason())
    tagged.where(F.col("reason") != "ok").write.mode("overwrite").parquet(quarantine_path)
    tagged.where(F.col("reason") == "ok").drop("reason").write.mode("overwrite").parquet(clean_path)


def fhv_yoy_positional(trips: DataFrame) -> DataFrame:
    """February to June daily rides of 2019 and 2020 paired row by row."""
    rides = daily_rides(trips).where(F.month("date").between(2, 6))
    return yoy_positional(rides, "rides", 2019, 2020)


def fhv_yoy_positional_query(spark: SparkSession, folder: str) -> DataFrame:
    return fhv_yoy_positional(read_table(spark, folder, "fhv_trips"))




# Equivalent DuckDB SQL over the raw tables; the tests compare each job with it.
# split_part(text, ' ', 1) is the text before the first space, the whole text
# without one, and NULL for NULL.
FOR_HIRE_RIDES_SQL = """
SELECT split_part(pickup_datetime, ' ', 1) AS day, count(*) AS rides FROM fhv_trips GROUP BY 1
"""

FHV_COMPLETE_RIDES_SQL = """
SELECT split_part(pickup_datetime, ' ', 1) AS day, count(*) AS rides FROM fhv_trips
WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
  AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1
"""

BASE_DAILY_RIDES_SQL = """
SELECT upper(trim(dispatching_base_num, ' ' || chr(9))) AS base,
       CAST(try_strptime(split_part(pickup_datetime, ' ', 1), '%Y-%m-%d') AS DATE) AS date, count(*) AS rides
FROM fhv_trips WHERE try_strptime(split_part(pickup_datetime, ' ', 1), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

ZONE_DAILY_PICKUPS_SQL = """
SELECT z.borough, CAST(try_strptime(split_part(t.pickup_datetime, ' ', 1), '%Y-%m-%d') AS DATE) AS date,
       count(*) AS pickups
FROM fhv_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
WHERE try_strptime(split_part(t.pickup_datetime, ' ', 1), '%Y-%m-%d') IS NOT NULL
GROUP BY 1, 2
"""

BOROUGH_MONTHLY_YOY_SQL = """
WITH m AS (
  SELECT z.borough,
         CAST(date_trunc('month', try_strptime(split_part(t.pickup_datetime, ' ', 1), '%Y-%m-%d')) AS DATE)
           AS month_start, count(*) AS pickups
  FROM fhv_trips t LEFT JOIN taxi_zones z ON z.location_id = t.pu_location_id
  WHERE try_strptime(split_part(t.pickup_datetime, ' ', 1), '%Y-%m-%d') IS NOT NULL GROUP BY 1, 2)
SELECT c.borough, c.month_start, c.pickups, p.pickups AS prior_pickups,
       (c.pickups - p.pickups) * 100.0 / nullif(p.pickups, 0) AS change_pct
FROM m c LEFT JOIN m p ON p.borough IS NOT DISTINCT FROM c.borough
  AND p.month_start = CAST(c.month_start - INTERVAL 12 MONTH AS DATE)
WHERE year(c.month_start) = 2020
"""

FHV_MONTHLY_BY_YEAR_SQL = """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, count(*) AS rides
FROM (SELECT try_strptime(split_part(pickup_datetime, ' ', 1), '%Y-%m-%d') AS d FROM fhv_trips)
WHERE d IS NOT NULL GROUP BY 1, 2
"""

FHV_MONTH_YEAR_PIVOT_SQL = """
WITH d AS (SELECT try_strptime(split_part(pickup_datetime, ' ', 1), '%Y-%m-%d') AS d FROM fhv_trips),
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13))
SELECT m.month,
       (SELECT nullif(count(*), 0) FROM d WHERE year(d) = 2019 AND month(d) = m.month) AS rides_2019,
       (SELECT nullif(count(*), 0) FROM d WHERE year(d) = 2020 AND month(d) = m.month) AS rides_2020
FROM m
"""

FHV_TRIP_VALIDATION_SQL = """
WITH t AS (SELECT pickup_datetime AS raw, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pu,
                  try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff FROM fhv_trips)
SELECT CASE WHEN raw IS NULL THEN 'null_pickup'
            WHEN pu IS NULL THEN 'bad_pickup'
            WHEN pu < TIMESTAMP '2019-01-01 00:00:00' OR pu > TIMESTAMP '2020-12-31 23:59:59' THEN 'out_of_span'
            WHEN dropoff IS NOT NULL AND dropoff < pu THEN 'dropoff_before_pickup'
            ELSE 'ok' END AS reason, count(*) AS rows
FROM t GROUP BY 1
"""

FHV_YOY_POSITIONAL_SQL = """
WITH r AS (SELECT CAST(try_strptime(split_part(pickup_datetime, ' ', 1), '%Y-%m-%d') AS DATE) AS date,
                  count(*) AS rides FROM fhv_trips GROUP BY 1),
p AS (SELECT row_number() OVER (ORDER BY date) - 1 AS ordinal, date, rides FROM r
      WHERE date BETWEEN DATE '2019-02-01' AND DATE '2019-06-30'),
c AS (SELECT row_number() OVER (ORDER BY date) - 1 AS ordinal, date, rides FROM r
      WHERE date BETWEEN DATE '2020-02-01' AND DATE '2020-06-30')
SELECT CAST(coalesce(p.ordinal, c.ordinal) AS BIGINT) AS ordinal, p.date AS prior_date, p.rides AS prior_rides,
       c.date AS current_date, c.rides AS current_rides,
       (c.rides - p.rides) * 100.0 / nullif(p.rides, 0) AS change_pct
FROM p FULL OUTER JOIN c ON p.ordinal = c.ordinal
"""
