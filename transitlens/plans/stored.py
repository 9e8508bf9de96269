"""Series files between the feed jobs and the analysis: written once, read by everything after.

The feeds are large and their series are not.  The jobs here write the series of
all feeds as small text files and then build the panel, the forecast and the
monthly report from these files alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start, parse_date
from transitlens.operators.align import align_series
from transitlens.plans.bike import activity_from_daily, bike_daily
from transitlens.plans.crossing import crossing_traffic
from transitlens.plans.forecast import forecast_all_rows, prepare_from_panel
from transitlens.plans.outcome import MEASURES, outcome_series
from transitlens.plans.panel import FEATURES, PANEL_COLUMNS, Feeds, indicator_series
from transitlens.plans.pedestrian import pedestrian_totals, write_pedestrian_totals
from transitlens.session import fresh_dir, materialize, staged
from transitlens.sources.csv import scan_csv, scan_series_csv, scan_series_text
from transitlens.sources.sinks import sink_csv_header, sink_series, sink_text
from transitlens.sources.tables import read_table

OUTCOME_TYPES = {"date": "date"} | dict.fromkeys(MEASURES, "bigint")
MONTHLY_FILES = ("bike_trips", "bike_hours", "vehicles")


def write_series_files(feeds: Feeds, folder: str) -> None:
    """A headerless ``date,value`` file for each travel indicator, and a headed one with the outcome counts."""
    for frame in indicator_series(feeds).values():
        measures = [c for c in frame.columns if c != "date"]
        if "case_count" in measures:
            sink_csv_header(frame.select("date", *MEASURES), f"{folder}/outcome", order="date")
            continue
        with staged(frame) as series:  # a feed with two measures is read once
            for measure in measures:
                sink_series(series, f"{folder}/{measure}", measure)


def panel_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The indicator panel from the files of ``write_series_files``: one row for each date in any of them."""
    kinds = {m: "double" if m == "bike_hours" else "bigint" for m in FEATURES}
    series = [scan_series_csv(spark, f"{folder}/{m}", ["date", m], ["date", kind]) for m, kind in kinds.items()]
    return align_series([*series, scan_csv(spark, f"{folder}/outcome", OUTCOME_TYPES)]).select("date", *PANEL_COLUMNS)


def stored_series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The panel from stored series, and the cases forecast for a week after each date with all feature means."""
    panel = materialize(panel_from_files(spark, folder))
    forecast = forecast_all_rows(prepare_from_panel(panel)).select("date", "predicted_cases")
    return panel.join(forecast, "date", "left")


def stored_series_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    files = fresh_dir(spark, "series")
    write_series_files(Feeds.from_folder(spark, folder), files)
    return stored_series_forecast(spark, files)


def write_monthly_files(bike: DataFrame, tolls: DataFrame, pedestrians: DataFrame, cases: DataFrame, folder: str) -> None:
    """Monthly series as text: ``yyyy-MM,value`` lines ending in CRLF, pedestrians as ``yyyy-M: value``; outcomes by day."""
    with staged(bike_daily(bike)) as daily:
        activity = activity_from_daily(daily).withColumnsRenamed({"trips": "bike_trips", "hours": "bike_hours"})
        for name, series in zip(MONTHLY_FILES, (activity, activity, crossing_traffic(tolls)), strict=True):
            line = F.concat(F.date_format("period_start", "yyyy-MM"), F.lit(","), F.coalesce(F.col(name).cast("string"), F.lit("")))
            sink_text(series.where("grain = 'month'"), f"{folder}/{name}", line, order="period_start", line_sep="\r\n")
    write_pedestrian_totals(pedestrian_totals(pedestrians), f"{folder}/pedestrians_daily", f"{folder}/pedestrians")
    sink_csv_header(outcome_series(cases), f"{folder}/outcome", order="date")


def monthly_report_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Travel and case totals by month, from the files of ``write_monthly_files``."""
    month = parse_date(F.concat("month", F.lit("-1")), "yyyy-M-d").alias("month_start")
    kinds = {m: "double" if m == "bike_hours" else "bigint" for m in (*MONTHLY_FILES, "pedestrians")}
    series = [scan_series_text(spark, f"{folder}/{m}", ["month", m], ["string", kind], ": " if m == "pedestrians" else ",")
              .select(month, m) for m, kind in kinds.items()]
    cases = scan_csv(spark, f"{folder}/outcome", OUTCOME_TYPES).groupBy(month_start("date").alias("month_start")).agg(
        *[F.sum(m).alias(m) for m in MEASURES])
    return align_series([*series, cases], "month_start")


def monthly_report_from_files_query(spark: SparkSession, folder: str) -> DataFrame:
    files = fresh_dir(spark, "monthly")
    write_monthly_files(*[read_table(spark, folder, t) for t in ("bike_trips", "toll_traffic", "pedestrian_counts", "case_counts")], files)
    return monthly_report_from_files(spark, files)
