"""Bridge-walkway pedestrian counters: daily and monthly totals and profiles.

``hour_beginning`` is ``M/d/yy H:mm`` text; two-digit years read as 20yy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import SHORT_DATE_TIME, date_prefix, month_start, short_date
from transitlens.functions.numeric import pct_change
from transitlens.operators.clean import dedup_rows, filter_years
from transitlens.operators.compare import yoy_calendar
from transitlens.sources.sinks import sink_text
from transitlens.sources.tables import read_table

YEARS = (2017, 2018, 2019, 2020)


def pedestrian_totals(raw: DataFrame, years=YEARS) -> DataFrame:
    """Daily and monthly pedestrians over all counters, long layout.

    Months roll up the daily sums; a NULL daily sum (all readings NULL) is
    skipped, which equals summing the month's rows directly.
    """
    rows = raw.select(short_date(date_prefix("hour_beginning")).alias("day"), "pedestrians")
    rows = filter_years(rows.where(F.col("day").isNotNull()), "day", years)
    daily = rows.groupBy(F.col("day").alias("period_start")).agg(F.sum("pedestrians").alias("pedestrians"))
    monthly = daily.groupBy(month_start("period_start").alias("period_start")).agg(
        F.sum("pedestrians").alias("pedestrians"))
    return (daily.select(F.lit("day").alias("grain"), "period_start", "pedestrians")
            .unionByName(monthly.select(F.lit("month").alias("grain"), "period_start", "pedestrians")))


def pedestrian_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    return pedestrian_totals(read_table(spark, folder, "pedestrian_counts"))


def write_pedestrian_totals(totals: DataFrame, daily_path: str, monthly_path: str) -> None:
    """Daily ``date, count`` lines and monthly ``yyyy-M: count`` lines."""
    daily = totals.where(F.col("grain") == "day")
    sink_text(daily, daily_path, F.format_string("%s, %s", F.date_format("period_start", "yyyy-MM-dd"),
                                                 F.coalesce(F.col("pedestrians").cast("string"), F.lit("null"))),
              order="period_start")
    monthly = totals.where(F.col("grain") == "month")
    sink_text(monthly, monthly_path, F.format_string("%d-%d: %s", F.year("period_start"), F.month("period_start"),
                                                     F.coalesce(F.col("pedestrians").cast("string"), F.lit("null"))),
              order="period_start")


def _hours(raw: DataFrame) -> DataFrame:
    """Distinct rows whose ``hour_beginning`` parses, with its year and hour.

    Validity is the strict ``M/d/yy H:mm`` parse; year and hour come from the
    text itself (the date part and the ``H`` field), so a session time zone
    with daylight saving cannot move an hour.
    """
    rows = dedup_rows(raw)
    text = F.col("hour_beginning")
    valid = F.try_to_timestamp(text, F.lit(SHORT_DATE_TIME)).isNotNull()
    return (rows.where(valid)
            .withColumn("year", F.year(short_date(date_prefix(text))))
            .withColumn("hour", F.regexp_extract(text, r" (\d{1,2}):", 1).try_cast("int")))


def pedestrian_hourly_profile(raw: DataFrame) -> DataFrame:
    """Mean pedestrians per hour of day, per counter location and year."""
    per = _hours(raw).groupBy("location", "year", "hour").agg(
        F.count("pedestrians").alias("readings"), F.avg("pedestrians").alias("mean_pedestrians"))
    return per.where(F.col("readings") > 0)


def pedestrian_hourly_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return pedestrian_hourly_profile(read_table(spark, folder, "pedestrian_counts"))


def pedestrian_weather_profile(raw: DataFrame) -> DataFrame:
    """Pedestrian volume and temperature by year and weather condition."""
    return _hours(raw).groupBy("year", "weather_summary").agg(
        F.count("pedestrians").alias("hours"), F.avg("pedestrians").alias("mean_pedestrians"),
        F.avg("temperature").alias("mean_temperature"))


def pedestrian_weather_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    return pedestrian_weather_profile(read_table(spark, folder, "pedestrian_counts"))


def pedestrian_monthly_yoy(raw: DataFrame) -> DataFrame:
    monthly = (pedestrian_totals(raw).where(F.col("grain") == "month")
               .select(F.col("period_start").alias("month_start"), "pedestrians"))
    out = yoy_calendar(monthly, ["pedestrians"], "month_start")
    return out.select("month_start", "pedestrians", "prior_pedestrians",
                      pct_change("pedestrians", "prior_pedestrians").alias("change_pct"))


def pedestrian_monthly_yoy_query(spark: SparkSession, folder: str) -> DataFrame:
    return pedestrian_monthly_yoy(read_table(spark, folder, "pedestrian_counts"))


# Equivalent DuckDB SQL over the raw tables, compared with each job in the tests;
# %y reads two-digit years 17 to 20 as 2017 to 2020.
PEDESTRIAN_TOTALS_SQL = """
WITH r AS (SELECT CAST(try_strptime(split_part(hour_beginning, ' ', 1), '%m/%d/%y') AS DATE) AS d, pedestrians
           FROM pedestrian_counts),
k AS (SELECT * FROM r WHERE d IS NOT NULL AND year(d) BETWEEN 2017 AND 2020)
SELECT 'day' AS grain, d AS period_start, CAST(sum(pedestrians) AS BIGINT) AS pedestrians FROM k GROUP BY d
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), CAST(sum(pedestrians) AS BIGINT) FROM k GROUP BY 2
"""

PEDESTRIAN_HOURLY_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM pedestrian_counts),
t AS (SELECT location, try_strptime(hour_beginning, '%m/%d/%y %H:%M') AS ts, pedestrians FROM r)
SELECT location, CAST(year(ts) AS INTEGER) AS year, CAST(hour(ts) AS INTEGER) AS hour,
       count(pedestrians) AS readings, avg(pedestrians) AS mean_pedestrians
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2, 3 HAVING count(pedestrians) > 0
"""

PEDESTRIAN_WEATHER_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT * FROM pedestrian_counts),
t AS (SELECT try_strptime(hour_beginning, '%m/%d/%y %H:%M') AS ts, weather_summary, pedestrians, temperature
      FROM r)
SELECT CAST(year(ts) AS INTEGER) AS year, weather_summary, count(pedestrians) AS hours,
       avg(pedestrians) AS mean_pedestrians, avg(temperature) AS mean_temperature
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""

PEDESTRIAN_MONTHLY_YOY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(sum(pedestrians) AS BIGINT) AS pedestrians
           FROM (SELECT CAST(try_strptime(split_part(hour_beginning, ' ', 1), '%m/%d/%y') AS DATE) AS d, pedestrians
                 FROM pedestrian_counts)
           WHERE d IS NOT NULL AND year(d) BETWEEN 2017 AND 2020 GROUP BY 1)
SELECT c.month_start, c.pedestrians, p.pedestrians AS prior_pedestrians,
       (c.pedestrians - p.pedestrians) * 100.0 / nullif(p.pedestrians, 0) AS change_pct
FROM m c LEFT JOIN m p ON p.month_start = CAST(c.month_start - INTERVAL 12 MONTH AS DATE)
"""
