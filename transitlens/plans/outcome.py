"""Daily outcome counts (cases, hospitalisations, deaths) from dated extracts.

Each extract restates earlier dates; the latest extract of each date wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import us_date
from transitlens.operators.aggregate import month_of_year_sum
from transitlens.operators.windows import strict_mean
from transitlens.sources.sinks import sink_csv_header
from transitlens.sources.tables import read_table

MEASURES = ("case_count", "hospitalized_count", "death_count")


def outcome_latest(raw: DataFrame) -> DataFrame:
    """One row per date from its latest extract, with that ``extract_date``.

    The maximum of a struct led by ``extract_date`` picks the whole latest
    row in one aggregation.
    """
    rows = raw.withColumn("date", us_date("date_of_interest")).where(F.col("date").isNotNull())
    best = rows.groupBy("date").agg(F.max(F.struct("extract_date", *MEASURES)).alias("r"))
    return best.select("date", *[F.col(f"r.{m}").alias(m) for m in MEASURES],
                       F.col("r.extract_date").alias("extract_date"))


def outcome_series(raw: DataFrame) -> DataFrame:
    return outcome_latest(raw).drop("extract_date")


def outcome_series_query(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_series(read_table(spark, folder, "case_counts"))


def write_outcome_series(series: DataFrame, path: str) -> None:
    """A headed CSV, replacing any earlier output."""
    sink_csv_header(series, path, order="date")


def outcome_month_of_year(raw: DataFrame) -> DataFrame:
    return month_of_year_sum(outcome_series(raw), list(MEASURES))


def outcome_month_of_year_query(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_month_of_year(read_table(spark, folder, "case_counts"))


def outcome_rolling_week(raw: DataFrame, n: int = 7) -> DataFrame:
    """Strict seven-row trailing means of the three counts."""
    s = outcome_series(raw)
    return s.select("date", strict_mean("case_count", n).alias("cases_mean_7"),
                    strict_mean("hospitalized_count", n).alias("hospitalized_mean_7"),
                    strict_mean("death_count", n).alias("deaths_mean_7"))


def outcome_rolling_week_query(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_rolling_week(read_table(spark, folder, "case_counts"))


# Equivalent DuckDB SQL over the raw tables; the tests compare each job with it.
OUTCOME_SERIES_SQL = """
SELECT CAST(try_strptime(date_of_interest, '%m/%d/%Y') AS DATE) AS date,
       arg_max_null(case_count, extract_date) AS case_count,
       arg_max_null(hospitalized_count, extract_date) AS hospitalized_count,
       arg_max_null(death_count, extract_date) AS death_count
FROM case_counts WHERE try_strptime(date_of_interest, '%m/%d/%Y') IS NOT NULL GROUP BY 1
"""

OUTCOME_MONTH_OF_YEAR_SQL = """
WITH s AS (SELECT CAST(try_strptime(date_of_interest, '%m/%d/%Y') AS DATE) AS date,
                  arg_max_null(case_count, extract_date) AS c, arg_max_null(hospitalized_count, extract_date) AS h,
                  arg_max_null(death_count, extract_date) AS d
           FROM case_counts WHERE try_strptime(date_of_interest, '%m/%d/%Y') IS NOT NULL GROUP BY 1)
SELECT CAST(month(date) AS INTEGER) AS month, CAST(sum(c) AS BIGINT) AS case_count,
       CAST(sum(h) AS BIGINT) AS hospitalized_count, CAST(sum(d) AS BIGINT) AS death_count
FROM s GROUP BY 1
"""

OUTCOME_ROLLING_WEEK_SQL = """
WITH s AS (SELECT CAST(try_strptime(date_of_interest, '%m/%d/%Y') AS DATE) AS date,
                  arg_max_null(case_count, extract_date) AS c, arg_max_null(hospitalized_count, extract_date) AS h,
                  arg_max_null(death_count, extract_date) AS d
           FROM case_counts WHERE try_strptime(date_of_interest, '%m/%d/%Y') IS NOT NULL GROUP BY 1)
SELECT date,
  CASE WHEN count(c) OVER w = 7 THEN avg(c) OVER w END AS cases_mean_7,
  CASE WHEN count(h) OVER w = 7 THEN avg(h) OVER w END AS hospitalized_mean_7,
  CASE WHEN count(d) OVER w = 7 THEN avg(d) OVER w END AS deaths_mean_7
FROM s WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""
