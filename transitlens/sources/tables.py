"""Reading the raw feeds stored as one Parquet table per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("fhv_trips", "bike_trips", "turnstile_readings", "toll_traffic",
         "pedestrian_counts", "checkpoint_throughput", "case_counts",
         "bike_stations", "taxi_zones")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``.

    Later projections and filters are pushed into the scan by Catalyst, so
    callers select only the columns they use.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
