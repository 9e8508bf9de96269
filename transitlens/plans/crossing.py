"""Toll plaza traffic: vehicles per day and month, payment mix, repeated loads.

Vehicles are electronic plus cash counts.  The two parts are summed
separately and then added, so a row with one missing part still counts its
other part, and a period where a part has no value at all is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start, us_date
from transitlens.functions.numeric import pct_change, safe_ratio
from transitlens.operators.aggregate import added_parts, part_sums
from transitlens.operators.clean import dedup_rows, filter_date_interior
from transitlens.operators.compare import yoy_calendar
from transitlens.sources.sinks import sink_series
from transitlens.sources.tables import read_table

PARTS = ("ezpass_amounts", "toll_amounts")
FIRST_DAY = "2019-01-01"


def _dated(raw: DataFrame) -> DataFrame:
    return raw.withColumn("day", us_date("date")).where(F.col("day").isNotNull())


def _vehicles() -> F.Column:
    """Electronic plus cash vehicles from the two part sums (NULL if either is NULL)."""
    return added_parts(PARTS).cast("long")


def crossing_traffic(raw: DataFrame, first_day: str | None = FIRST_DAY) -> DataFrame:
    """Daily and monthly vehicles, long layout ``(grain, period_start, vehicles)``.

    Monthly values are rolled up from the daily *part* sums (never from daily
    totals), which equals summing the month's rows directly.
    """
    rows = _dated(raw.select("date", *PARTS))
    if first_day:
        rows = rows.where(F.col("day") >= F.lit(first_day).cast("date"))
    daily = part_sums(rows, [F.col("day").alias("period_start")], PARTS)
    monthly = part_sums(daily, [month_start("period_start").alias("period_start")], PARTS)
    day_rows = daily.select(F.lit("day").alias("grain"), "period_start", _vehicles().alias("vehicles"))
    month_rows = monthly.select(F.lit("month").alias("grain"), "period_start",
                                _vehicles().alias("vehicles"))
    return day_rows.unionByName(month_rows)


def crossing_traffic_query(spark: SparkSession, folder: str) -> DataFrame:
    return crossing_traffic(read_table(spark, folder, "toll_traffic"))


def write_crossing_traffic(series: DataFrame, out_dir: str) -> dict[str, str]:
    paths = {}
    for grain, label in (("day", "crossing_daily"), ("month", "crossing_monthly")):
        path = f"{out_dir.rstrip('/')}/{label}"
        sink_series(series.where(F.col("grain") == grain).withColumnRenamed("period_start", "date"),
                    path, "vehicles")
        paths[label] = path
    return paths


def crossing_monthly_yoy(raw: DataFrame) -> DataFrame:
    """Monthly vehicles (no 2019 cut-off) against the same month a year earlier."""
    monthly = (crossing_traffic(raw, first_day=None).where(F.col("grain") == "month")
               .select(F.col("period_start").alias("month_start"), "vehicles"))
    out = yoy_calendar(monthly, ["vehicles"], "month_start")
    return out.select("month_start", "vehicles", "prior_vehicles",
                      pct_change("vehicles", "prior_vehicles").alias("change_pct"))


def crossing_monthly_yoy_query(spark: SparkSession, folder: str) -> DataFrame:
    return crossing_monthly_yoy(read_table(spark, folder, "toll_traffic"))


def _copies(rows: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies (one shuffle keyed on the row)."""
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))


def toll_duplicate_loads(raw: DataFrame) -> DataFrame:
    """Plaza, direction and day combinations reported more than once."""
    copies = _dated(_copies(raw))
    per_key = copies.groupBy("plaza_id", "direction", F.col("day").alias("date")).agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.where(F.col("rows") >= 2)
            .withColumn("identical", F.col("distinct_rows") == 1))


def toll_duplicate_loads_query(spark: SparkSession, folder: str) -> DataFrame:
    return toll_duplicate_loads(read_table(spark, folder, "toll_traffic"))


def toll_payment_mix(raw: DataFrame) -> DataFrame:
    """Monthly electronic share per direction over distinct, complete rows."""
    rows = _dated(dedup_rows(raw)).where(F.col(PARTS[0]).isNotNull() & F.col(PARTS[1]).isNotNull())
    monthly = rows.groupBy(month_start("day").alias("month_start"), "direction").agg(
        F.sum(PARTS[0]).alias("ezpass"), F.sum(PARTS[1]).alias("cash"))
    return monthly.withColumn("electronic_share",
                              safe_ratio("ezpass", F.col("ezpass") + F.col("cash")))


def toll_payment_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return toll_payment_mix(read_table(spark, folder, "toll_traffic"))


def toll_spike_window(raw: DataFrame, after: str = "2020-09-10", before: str = "2020-09-23",
                      first_day: str = FIRST_DAY) -> DataFrame:
    """Daily vehicles strictly between two dates, with row and distinct-row counts.

    The days are those of ``crossing_traffic`` (from ``first_day`` on).  One
    pass: distinct rows carry their copy count, and each part's daily sum is
    the copy-weighted sum over distinct rows.
    """
    rows = filter_date_interior(_dated(raw), "day", after, before)
    rows = rows.where(F.col("day") >= F.lit(first_day).cast("date"))
    copies = _copies(rows)
    per_day = copies.groupBy(F.col("day").alias("date")).agg(
        *[F.sum(F.col(p) * F.col("copies")).alias(p) for p in PARTS],
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_day.select("date", _vehicles().alias("vehicles"), "rows", "distinct_rows")


def toll_spike_window_query(spark: SparkSession, folder: str) -> DataFrame:
    return toll_spike_window(read_table(spark, folder, "toll_traffic"))


# Equivalent DuckDB SQL over the raw tables; the tests compare each job with it.
CROSSING_TRAFFIC_SQL = """
WITH r AS (SELECT CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS d, ezpass_amounts, toll_amounts
           FROM toll_traffic)
SELECT 'day' AS grain, d AS period_start, CAST(sum(ezpass_amounts) + sum(toll_amounts) AS BIGINT) AS vehicles
FROM r WHERE d >= DATE '2019-01-01' GROUP BY d
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), CAST(sum(ezpass_amounts) + sum(toll_amounts) AS BIGINT)
FROM r WHERE d >= DATE '2019-01-01' GROUP BY 2
"""

CROSSING_MONTHLY_YOY_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', CAST(try_strptime(date, '%m/%d/%Y') AS DATE)) AS DATE) AS month_start,
                  CAST(sum(ezpass_amounts) + sum(toll_amounts) AS BIGINT) AS vehicles
           FROM toll_traffic WHERE try_strptime(date, '%m/%d/%Y') IS NOT NULL GROUP BY 1)
SELECT c.month_start, c.vehicles, p.vehicles AS prior_vehicles,
       (c.vehicles - p.vehicles) * 100.0 / nullif(p.vehicles, 0) AS change_pct
FROM m c LEFT JOIN m p ON p.month_start = CAST(c.month_start - INTERVAL 12 MONTH AS DATE)
"""

TOLL_DUPLICATE_LOADS_SQL = """
WITH c AS (SELECT *, count(*) AS copies FROM toll_traffic GROUP BY ALL)
SELECT plaza_id, direction, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS date,
       CAST(sum(copies) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) = 1 AS identical
FROM c WHERE try_strptime(date, '%m/%d/%Y') IS NOT NULL GROUP BY 1, 2, 3 HAVING sum(copies) >= 2
"""

TOLL_PAYMENT_MIX_SQL = """
SELECT CAST(date_trunc('month', CAST(try_strptime(date, '%m/%d/%Y') AS DATE)) AS DATE) AS month_start, direction,
       CAST(sum(ezpass_amounts) AS BIGINT) AS ezpass, CAST(sum(toll_amounts) AS BIGINT) AS cash,
       CAST(sum(ezpass_amounts) AS DOUBLE) / nullif(sum(ezpass_amounts) + sum(toll_amounts), 0) AS electronic_share
FROM (SELECT DISTINCT * FROM toll_traffic)
WHERE ezpass_amounts IS NOT NULL AND toll_amounts IS NOT NULL AND try_strptime(date, '%m/%d/%Y') IS NOT NULL
GROUP BY 1, 2
"""

TOLL_SPIKE_WINDOW_SQL = """
WITH r AS (SELECT *, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS d FROM toll_traffic)
SELECT d AS date, CAST(sum(ezpass_amounts) + sum(toll_amounts) AS BIGINT) AS vehicles, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (d) FROM r r2 WHERE r2.d = r.d)) AS distinct_rows
FROM r WHERE d > DATE '2020-09-10' AND d < DATE '2020-09-23' GROUP BY d
"""
