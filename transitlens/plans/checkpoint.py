"""Airport checkpoint throughput: a paired-year table made into a series.

Each row holds this year's travellers and the travellers on the same
weekday a year earlier.  The table is small and fixed (one row per day), so
these jobs are single-stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import us_date_loose
from transitlens.functions.numeric import pct_change
from transitlens.operators.clean import dedup_rows
from transitlens.operators.sets import stack_years
from transitlens.sources.sinks import sink_series
from transitlens.sources.tables import read_table

CURRENT = "total_traveler_throughput"
PRIOR = "total_traveler_throughput_prior_year_same_weekday"


def _parsed(raw: DataFrame) -> DataFrame:
    rows = dedup_rows(raw.select("date", CURRENT, PRIOR))
    return rows.withColumn("day", us_date_loose("date")).where(F.col("day").isNotNull())


def checkpoint_travelers(raw: DataFrame) -> DataFrame:
    """One daily traveller series covering both years of the table.

    The prior-year value is stamped with the earlier year's same month and
    day, as the feed labels it; where both years land on one date the
    current-year value wins.
    """
    return stack_years(_parsed(raw), "day", CURRENT, PRIOR, "travelers", dates="relabel")


def checkpoint_travelers_query(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint_travelers(read_table(spark, folder, "checkpoint_throughput"))


def write_checkpoint_travelers(series: DataFrame, path: str) -> None:
    """One calendar-ordered headerless file with padded ISO dates."""
    sink_series(series, path, "travelers")


def checkpoint_yoy_weekday(raw: DataFrame) -> DataFrame:
    """Each date against the same weekday a year earlier (date - 364)."""
    per_day = _parsed(raw).groupBy("day").agg(F.min(F.struct(
        F.col(CURRENT).isNull().alias("t_missing"), F.col(PRIOR).isNull().alias("p_missing"),
        F.col(CURRENT).alias("t"), F.col(PRIOR).alias("p"))).alias("v"))
    return per_day.select(
        F.col("day").alias("date"), F.date_sub("day", 364).alias("prior_date"),
        F.col("v.t").cast("long").alias("travelers"), F.col("v.p").cast("long").alias("prior_travelers"),
        pct_change("v.t", "v.p").alias("change_pct"))


def checkpoint_yoy_weekday_query(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint_yoy_weekday(read_table(spark, folder, "checkpoint_throughput"))


# Equivalent DuckDB SQL over the raw tables; the tests compare each job with it.
# DuckDB's %m and %d accept padded and unpadded text.
CHECKPOINT_TRAVELERS_SQL = """
WITH rows AS (SELECT DISTINCT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS d,
                     total_traveler_throughput AS cur,
                     total_traveler_throughput_prior_year_same_weekday AS pri
              FROM checkpoint_throughput),
pairs AS (SELECT d AS date, 0 AS priority, cur AS v FROM rows WHERE d IS NOT NULL
          UNION ALL
          SELECT CAST(d - INTERVAL 12 MONTH AS DATE), 1, pri FROM rows
          WHERE d IS NOT NULL AND NOT (month(d) = 2 AND day(d) = 29))
SELECT date, first(v ORDER BY priority, v IS NULL, v) AS travelers FROM pairs GROUP BY date
"""

CHECKPOINT_YOY_WEEKDAY_SQL = """
WITH rows AS (SELECT DISTINCT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS d,
                     total_traveler_throughput AS t, total_traveler_throughput_prior_year_same_weekday AS p
              FROM checkpoint_throughput)
SELECT d AS date, CAST(d - INTERVAL 364 DAY AS DATE) AS prior_date,
       first(t ORDER BY t IS NULL, p IS NULL, t, p) AS travelers,
       first(p ORDER BY t IS NULL, p IS NULL, t, p) AS prior_travelers,
       (first(t ORDER BY t IS NULL, p IS NULL, t, p) - first(p ORDER BY t IS NULL, p IS NULL, t, p)) * 100.0
         / nullif(first(p ORDER BY t IS NULL, p IS NULL, t, p), 0) AS change_pct
FROM rows WHERE d IS NOT NULL GROUP BY d
"""
