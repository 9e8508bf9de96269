"""The indicator panel: every daily series aligned by date, and what it feeds.

Each feed is first aggregated to one row per day (the calendar bounds its
size), and only then aligned, smoothed and compared.  The alignment is one
union and one aggregation; the row windows over the panel have no key and
run in one task, which the calendar length makes cheap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start
from transitlens.functions.numeric import pct_change
from transitlens.operators.align import align_series
from transitlens.operators.compare import yoy_calendar
from transitlens.operators.stats import coverage_gaps, long_form, pearson
from transitlens.operators.windows import lead_value, rolling_features, rolling_mean_warmup, strict_mean
from transitlens.plans.bike import bike_activity
from transitlens.plans.checkpoint import checkpoint_travelers
from transitlens.plans.crossing import crossing_traffic
from transitlens.plans.forhire import daily_rides
from transitlens.plans.outcome import MEASURES, outcome_series
from transitlens.plans.pedestrian import pedestrian_totals
from transitlens.plans.subway import turnstile_rides
from transitlens.sources.tables import read_table

FEATURES = ("taxi", "pedestrians", "turnstile", "checkpoint", "bridges", "bike_hours", "bike_count")
PANEL_COLUMNS = FEATURES + MEASURES
WINDOW = 4
HORIZON = 7


@dataclass(frozen=True)
class Feeds:
    """The raw feed tables the panel is built from."""

    fhv_trips: DataFrame
    bike_trips: DataFrame
    turnstile_readings: DataFrame
    toll_traffic: DataFrame
    pedestrian_counts: DataFrame
    checkpoint_throughput: DataFrame
    case_counts: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(**{name: read_table(spark, folder, name) for name in cls.__dataclass_fields__})


def indicator_series(feeds: Feeds) -> dict[str, DataFrame]:
    """Each indicator as its own ``(date, measure...)`` daily series."""
    bike = bike_activity(feeds.bike_trips).where(F.col("grain") == "day")
    return {
        "taxi": daily_rides(feeds.fhv_trips).select("date", F.col("rides").alias("taxi")),
        "pedestrians": pedestrian_totals(feeds.pedestrian_counts).where(F.col("grain") == "day")
        .select(F.col("period_start").alias("date"), "pedestrians"),
        "turnstile": turnstile_rides(feeds.turnstile_readings).select("date", F.col("rides").alias("turnstile")),
        "checkpoint": checkpoint_travelers(feeds.checkpoint_throughput)
        .select("date", F.col("travelers").alias("checkpoint")),
        "bridges": crossing_traffic(feeds.toll_traffic).where(F.col("grain") == "day")
        .select(F.col("period_start").alias("date"), F.col("vehicles").alias("bridges")),
        "bike": bike.select(F.col("period_start").alias("date"), F.col("hours").alias("bike_hours"),
                            F.col("trips").alias("bike_count")),
        "outcome": outcome_series(feeds.case_counts),
    }


def long_series(series: dict[str, DataFrame]) -> DataFrame:
    """``series, date, value`` of all measures, one row for each date that a series has."""
    parts = []
    for frame in series.values():
        measures = [c for c in frame.columns if c != "date"]
        parts.append(frame.select("date", F.inline(F.array(*[
            F.struct(F.lit(m).alias("series"), F.col(m).cast("double").alias("value")) for m in measures]))))
    return reduce(DataFrame.unionByName, parts).select("series", "date", "value")


def indicator_panel(feeds: Feeds) -> DataFrame:
    """All indicator series and outcome counts, one row per date in any series."""
    panel = align_series(list(indicator_series(feeds).values()))
    return panel.select("date", *PANEL_COLUMNS)


def indicator_panel_query(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_panel(Feeds.from_folder(spark, folder))


def smoothed_with_label(panel: DataFrame, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Strict trailing means of the features, the raw target ``horizon`` rows
    later as ``label`` and that row's date as ``target_date``.  No rows dropped."""
    with_label = panel.select("date", *FEATURES,
                              lead_value("case_count", horizon).cast("double").alias("label"),
                              lead_value("date", horizon).alias("target_date"))
    return rolling_features(with_label, FEATURES, window)


def forecast_dataset(panel: DataFrame, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Complete rows of smoothed features and the case count ``horizon`` rows later.

    Nulls are dropped only after both windows, so a missing day inside a
    window removes the rows it touches, exactly as the row windows dictate.
    """
    rows = smoothed_with_label(panel, window, horizon).drop("target_date")
    return rows.dropna(how="any", subset=[*FEATURES, "label"])


def forecast_dataset_query(spark: SparkSession, folder: str) -> DataFrame:
    return forecast_dataset(indicator_panel(Feeds.from_folder(spark, folder)))


def panel_rolling_warmup(panel: DataFrame, warm_from: str = "2020-02-22", start: str = "2020-03-01",
                         end: str = "2020-06-30", n: int = 7) -> DataFrame:
    """Seven-row smoothed panel for a period, warmed up from an earlier date."""
    return rolling_mean_warmup(panel, PANEL_COLUMNS, warm_from, start, end, n)


def panel_rolling_warmup_query(spark: SparkSession, folder: str) -> DataFrame:
    return panel_rolling_warmup(indicator_panel(Feeds.from_folder(spark, folder)))


def indicator_lag_correlation(panel: DataFrame, max_lag: int = 14, window: int = WINDOW) -> DataFrame:
    """Pearson correlation of each smoothed indicator with cases 0..max_lag rows later.

    One window pass computes all lags as columns; an unpivot then feeds a
    single grouped aggregation over (indicator, lag).
    """
    lags = list(range(max_lag + 1))
    wide = panel.select(*[strict_mean(c, window).alias(c) for c in FEATURES],
                        *[lead_value("case_count", lag).cast("double").alias(f"lead_{lag}") for lag in lags])
    pairs = wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.lit(lag).alias("lag"), F.col(c).alias("x"),
                 F.col(f"lead_{lag}").alias("y"))
        for c in FEATURES for lag in lags])))
    stats = pairs.groupBy("indicator", "lag").agg(
        F.count(F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), True)).alias("n"),
        pearson("x", "y").alias("pearson"))
    return stats.select("indicator", F.col("lag").cast("int").alias("lag"), "n",
                        F.when(F.col("n") >= 3, F.col("pearson")).alias("pearson"))


def indicator_lag_correlation_query(spark: SparkSession, folder: str) -> DataFrame:
    return indicator_lag_correlation(indicator_panel(Feeds.from_folder(spark, folder)))


def feature_label_correlation(dataset: DataFrame) -> DataFrame:
    """Rows and Pearson correlation of each feature with the label."""
    long = long_form(dataset, ["date", "label"], FEATURES, "feature", "value")
    return long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), pearson("value", "label").alias("pearson"))


def feature_label_correlation_query(spark: SparkSession, folder: str) -> DataFrame:
    return feature_label_correlation(forecast_dataset_query(spark, folder))


GAP_SERIES = {"taxi": "taxi", "pedestrians": "pedestrians", "turnstile": "turnstile",
              "checkpoint": "checkpoint", "bridges": "bridges", "bike": "bike_count", "outcome": "case_count"}


def feed_coverage_gaps(feeds: Feeds) -> DataFrame:
    """Runs of missing dates inside each daily series' span.

    Presence is judged by the series' own rows, so a day whose value is
    NULL (but has a row) is not a gap.
    """
    series = indicator_series(feeds)
    dates = None
    for key, name in GAP_SERIES.items():
        d = series[key].select(F.lit(name).alias("series"), "date")
        dates = d if dates is None else dates.unionByName(d)
    return coverage_gaps(dates, "series", "date")


def feed_coverage_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed_coverage_gaps(Feeds.from_folder(spark, folder))


def travel_decline_summary(panel: DataFrame, year: int = 2020) -> DataFrame:
    """Each indicator's monthly total in ``year`` against the same month a year earlier."""
    long = long_form(panel, ["date"], FEATURES, "indicator", "value")
    monthly = long.groupBy("indicator", month_start("date").alias("month_start")).agg(
        F.sum("value").alias("value"), F.count("value").alias("days"))
    out = yoy_calendar(monthly, ["value", "days"], "month_start", ["indicator"])
    out = out.where((F.year("month_start") == year) & F.col("value").isNotNull())
    return out.select("indicator", "month_start", "value", "days", "prior_value",
                      F.coalesce("prior_days", F.lit(0)).alias("prior_days"),
                      pct_change("value", "prior_value").alias("change_pct"))


def travel_decline_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    return travel_decline_summary(indicator_panel(Feeds.from_folder(spark, folder)))


def daily_monthly_reconciliation(bike: DataFrame, crossing: DataFrame, pedestrians: DataFrame) -> DataFrame:
    """Daily values summed per month beside the monthly value, per series.

    Inputs are the long ``(grain, period_start, value...)`` outputs of the
    bike, crossing and pedestrian jobs.  Hours are added up as whole seconds,
    so that rounding can't make a difference.
    """
    parts = []
    for frame, value, name in ((bike, "trips", "bike_trips"), (bike, "hours", "bike_hours"),
                               (crossing, "vehicles", "vehicles"), (pedestrians, "pedestrians", "pedestrians")):
        parts.append(frame.select(F.lit(name).alias("series"), "grain", "period_start",
                                  F.round(F.col(value) * (3600 if value == "hours" else 1)).cast("long").alias("value")))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per = stacked.groupBy("series", month_start("period_start").alias("month_start")).agg(
        F.sum(F.when(F.col("grain") == "day", F.col("value"))).alias("daily_sum"),
        F.max(F.when(F.col("grain") == "month", F.col("value"))).alias("monthly"),
        F.count(F.when(F.col("grain") == "month", True)).alias("_has_month"))
    unit = F.when(F.col("series") == "bike_hours", 3600.0).otherwise(1.0)
    per = per.withColumns({"daily_sum": F.col("daily_sum") / unit, "monthly": F.col("monthly") / unit})
    return per.where(F.col("_has_month") > 0).select(
        "series", "month_start", "daily_sum", "monthly", (F.col("monthly") - F.col("daily_sum")).alias("difference"))


def daily_monthly_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    return daily_monthly_reconciliation(bike_activity(read_table(spark, folder, "bike_trips")),
                                        crossing_traffic(read_table(spark, folder, "toll_traffic")),
                                        pedestrian_totals(read_table(spark, folder, "pedestrian_counts")))
