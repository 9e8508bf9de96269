"""The raw feeds as headed CSV files, the way their sources publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.functions.dates import month_start
from transitlens.sources.csv import scan_csv, write_csv

FEED_TYPES = {
    "bike_trips": {"tripduration": "bigint", "starttime": "timestamp_ntz", "stoptime": "timestamp_ntz",
                   "start_station_id": "bigint", "start_station_name": "string",
                   "start_station_latitude": "double", "start_station_longitude": "double",
                   "end_station_id": "bigint", "end_station_name": "string",
                   "end_station_latitude": "double", "end_station_longitude": "double",
                   "bikeid": "bigint", "usertype": "string", "birth_year": "bigint", "gender": "int"},
    "fhv_trips": {"dispatching_base_num": "string", "pickup_datetime": "string", "dropoff_datetime": "string",
                  "pu_location_id": "bigint", "do_location_id": "bigint", "sr_flag": "int", "affiliated_base_num": "string"},
    "turnstile_readings": {"booth": "string", "unit": "string", "scp": "string", "station": "string",
                           "linename": "string", "division": "string", "date": "string", "time": "string",
                           "description": "string", "entries": "bigint", "exits": "bigint"},
    "toll_traffic": {"plaza_id": "bigint", "date": "string", "direction": "string",
                     "ezpass_amounts": "bigint", "toll_amounts": "bigint"},
    "pedestrian_counts": {"hour_beginning": "string", "location": "string", "pedestrians": "bigint",
                          "towards_city": "bigint", "towards_borough": "bigint", "weather_summary": "string",
                          "temperature": "bigint", "precipitation": "double"},
    "checkpoint_throughput": {"date": "string", "total_traveler_throughput": "bigint",
                              "total_traveler_throughput_prior_year_same_weekday": "bigint"},
    "case_counts": {"date_of_interest": "string", "extract_date": "date", "case_count": "bigint",
                    "hospitalized_count": "bigint", "death_count": "bigint"},
}

# Headers that differ from the column's name.
HEADERS = {
    "checkpoint_throughput": {
        "date": "Date", "total_traveler_throughput": "Total Traveler Throughput",
        "total_traveler_throughput_prior_year_same_weekday": "Total Traveler Throughput (1 Year Ago - Same Weekday)"},
    "fhv_trips": {"pu_location_id": "PULocationID", "do_location_id": "DOLocationID"},
}


def write_raw_feed(feed: DataFrame, name: str, folder: str, files_per_month: int = 1) -> None:
    """``feed`` as CSV files in ``{folder}/{name}``.

    Bike trips come by start month, each a folder with ``files_per_month`` files;
    more than one lets several tasks write a month.
    """
    columns = feed.select(*[F.col(c).cast(t).alias(c) for c, t in FEED_TYPES[name].items()])
    if name != "bike_trips":
        write_csv(columns, f"{folder.rstrip('/')}/{name}", HEADERS.get(name))
        return
    part = F.pmod(F.xxhash64(*columns.columns), F.lit(files_per_month))
    months = columns.withColumn("start_month", F.date_format(month_start("starttime"), "yyyy-MM"))
    write_csv(months.repartition("start_month", part), f"{folder.rstrip('/')}/{name}", partition="start_month")


def read_raw_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All CSV files of ``{folder}/{name}``, in folders or not, with the table's columns and types."""
    path = f"{folder.rstrip('/')}/{name}"
    return scan_csv(spark, path, FEED_TYPES[name], HEADERS.get(name))
