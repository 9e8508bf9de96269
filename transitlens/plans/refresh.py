"""Multi-feed rebuild from an input folder, and file round trips.

These jobs write files: the series that later stages read, and headed CSV
copies of raw feeds as they arrive from upstream.  Output goes to a folder
passed in, or to a fresh folder under the cluster's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.plans.bike import activity_from_daily, bike_daily
from transitlens.plans.checkpoint import checkpoint_travelers
from transitlens.plans.crossing import crossing_traffic
from transitlens.plans.forhire import daily_rides
from transitlens.plans.panel import Feeds, indicator_series, long_series
from transitlens.session import fresh_dir, staged
from transitlens.sources.csv import scan_series_csv
from transitlens.sources.raw import FEED_TYPES, read_raw_feed, write_raw_feed
from transitlens.sources.sinks import sink_series, sink_text
from transitlens.sources.tables import read_table

SERIES = ("bike_daily_trips", "bike_daily_hours", "bike_monthly_trips", "bike_monthly_hours",
          "checkpoint_daily", "crossing_daily", "crossing_monthly")


def multi_feed_refresh(spark: SparkSession, input_folder: str | None, output_folder: str) -> DataFrame:
    """Rebuild the bike, checkpoint and crossing series from one input folder.

    Every bike file in the folder (``bike_trips*.parquet``, one per month or
    one for all) is read as one table.  Repeated bike rows are removed once:
    the daily aggregate is materialised and all four bike series derive from
    it.  Each series is written as one date-ordered headerless file; the
    result counts the rows written, read back from the files.
    """
    if not input_folder:
        raise ValueError("multi_feed_refresh needs an input folder")
    src = input_folder.rstrip("/")
    out = output_folder.rstrip("/")
    bike = spark.read.parquet(f"{src}/bike_trips*.parquet")
    with staged(bike_daily(bike)) as daily:
        activity = activity_from_daily(daily)
        day = activity.where(F.col("grain") == "day").withColumnRenamed("period_start", "date")
        month = activity.where(F.col("grain") == "month").withColumnRenamed("period_start", "date")
        writes = {
            "bike_daily_trips": (day, "trips"), "bike_daily_hours": (day, "hours"),
            "bike_monthly_trips": (month, "trips"), "bike_monthly_hours": (month, "hours"),
            "checkpoint_daily": (checkpoint_travelers(spark.read.parquet(f"{src}/checkpoint_throughput.parquet")),
                                 "travelers"),
        }
        crossing = crossing_traffic(spark.read.parquet(f"{src}/toll_traffic.parquet"))
        writes["crossing_daily"] = (crossing.where(F.col("grain") == "day")
                                    .withColumnRenamed("period_start", "date"), "vehicles")
        writes["crossing_monthly"] = (crossing.where(F.col("grain") == "month")
                                      .withColumnRenamed("period_start", "date"), "vehicles")
        for name in SERIES:
            frame, value = writes[name]
            sink_series(frame, f"{out}/{name}", value)
    return reduce(DataFrame.unionByName, [
        spark.read.text(f"{out}/{name}").agg(F.lit(name).alias("series"), F.count("*").alias("rows")) for name in SERIES])


def multi_feed_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    return multi_feed_refresh(spark, folder, fresh_dir(spark, "multi-feed-refresh"))


def feed_csv_roundtrip(spark: SparkSession, folder: str, out_dir: str,
                       feeds: tuple[str, ...] = ("bike_trips", "turnstile_readings", "toll_traffic")) -> DataFrame:
    """Write feeds as headed CSV, read them back by header, and compare all rows.

    Equal rows are counted on both sides in one grouping; ``mismatched`` counts
    those that were written more often than they were read.
    """
    results = []
    for name in feeds:
        source = read_table(spark, folder, name)
        write_raw_feed(source, name, out_dir)
        columns = list(FEED_TYPES[name])
        sides = [rows.select(*[F.col(c).cast(t).alias(c) for c, t in FEED_TYPES[name].items()], F.lit(n).alias("written"))
                 for rows, n in ((source, 1), (read_raw_feed(spark, out_dir, name), 0))]
        rows = sides[0].unionByName(sides[1]).groupBy(*columns).agg(
            F.sum("written").alias("written"), F.sum(1 - F.col("written")).alias("read"))
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        results.append(rows.agg(F.lit(name).alias("table_name"), total("written").alias("rows_written"), total("read").alias("rows_read"),
                                total(F.greatest(F.col("written") - F.col("read"), F.lit(0))).alias("mismatched")))
    return reduce(DataFrame.unionByName, results)


def feed_csv_roundtrip_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed_csv_roundtrip(spark, folder, fresh_dir(spark, "feed-csv"))


def series_file_roundtrip(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the daily for-hire series as two headerless text files and read both back.

    One file has ``date, value`` lines with CRLF endings, the other
    ``date,value`` with LF; both must give the same typed series.
    """
    series = daily_rides(read_table(spark, folder, "fhv_trips"))
    out = out_dir.rstrip("/")
    variants = {"comma_space_crlf": (", ", "\r\n"), "comma_lf": (",", "\n")}
    frames = []
    for label, (sep, eol) in variants.items():
        path = f"{out}/{label}"
        line = F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(sep), F.col("rides").cast("string"))
        sink_text(series, path, line, line_sep=eol)
        back = scan_series_csv(spark, path, ["date", "rides"], ["date", "bigint"])
        frames.append(back.select(F.lit(label).alias("file"), "date", "rides"))
    return frames[0].unionByName(frames[1])


def series_file_roundtrip_query(spark: SparkSession, folder: str) -> DataFrame:
    return series_file_roundtrip(spark, folder, fresh_dir(spark, "series-files"))


def raw_csv_refresh(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Every daily indicator series from a folder of raw CSV files, as ``series, date, value``.

    The folder has one folder of headed files for each of the seven feeds, as
    ``write_raw_feed`` makes them.  A series has a row for each of its dates,
    with a null value where that is what the series says.
    """
    feeds = Feeds(**{name: read_raw_feed(spark, raw_folder, name) for name in FEED_TYPES})
    return long_series(indicator_series(feeds))


def raw_csv_refresh_query(spark: SparkSession, folder: str) -> DataFrame:
    """The series of all feeds, after a trip through CSV files."""
    raw_folder = fresh_dir(spark, "raw-csv")
    for name in FEED_TYPES:
        write_raw_feed(read_table(spark, folder, name), name, raw_folder)
    return raw_csv_refresh(spark, raw_folder)
