"""Each deterministic job against its equivalent SQL, on clean and on odd data."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from transitlens.plans import bike, checkpoint, crossing, forhire, outcome, pedestrian, subway

CASES = [
    ("bike_activity", bike.bike_activity_query, bike.BIKE_ACTIVITY_SQL, ["grain", "period_start"]),
    ("station_daily_activity", bike.station_daily_activity_query, bike.STATION_DAILY_ACTIVITY_SQL,
     ["start_station_id", "date"]),
    ("bike_usertype_mix", bike.bike_usertype_mix_query, bike.BIKE_USERTYPE_MIX_SQL, ["month_start"]),
    ("bike_repeated_rows", bike.bike_repeated_rows_query, bike.BIKE_REPEATED_ROWS_SQL, ["date"]),
    ("busiest_start_stations", bike.busiest_start_stations_query, bike.BUSIEST_START_STATIONS_SQL, ["rank"]),
    ("top_routes_monthly", bike.top_routes_monthly_query, bike.TOP_ROUTES_MONTHLY_SQL, ["month_start", "rank"]),
    ("bike_monthly_yoy", bike.bike_monthly_yoy_query, bike.BIKE_MONTHLY_YOY_SQL, ["month_start"]),
    ("bike_long_trips", bike.bike_long_trips_query, bike.BIKE_LONG_TRIPS_SQL, ["month_start"]),
    ("station_name_variants", bike.station_name_variants_query, bike.STATION_NAME_VARIANTS_SQL,
     ["station_id", "trip_name"]),
    ("checkpoint_travelers", checkpoint.checkpoint_travelers_query, checkpoint.CHECKPOINT_TRAVELERS_SQL, ["date"]),
    ("checkpoint_yoy_weekday", checkpoint.checkpoint_yoy_weekday_query, checkpoint.CHECKPOINT_YOY_WEEKDAY_SQL,
     ["date"]),
    ("crossing_traffic", crossing.crossing_traffic_query, crossing.CROSSING_TRAFFIC_SQL, ["grain", "period_start"]),
    ("crossing_monthly_yoy", crossing.crossing_monthly_yoy_query, crossing.CROSSING_MONTHLY_YOY_SQL,
     ["month_start"]),
    ("toll_duplicate_loads", crossing.toll_duplicate_loads_query, crossing.TOLL_DUPLICATE_LOADS_SQL,
     ["plaza_id", "direction", "date"]),
    ("toll_payment_mix", crossing.toll_payment_mix_query, crossing.TOLL_PAYMENT_MIX_SQL, ["month_start", "direction"]),
    ("toll_spike_window", crossing.toll_spike_window_query, crossing.TOLL_SPIKE_WINDOW_SQL, ["date"]),
    ("turnstile_device_daily", subway.turnstile_device_daily_query, subway.TURNSTILE_DEVICE_DAILY_SQL,
     ["unit", "scp", "date"]),
    ("turnstile_rides", subway.turnstile_rides_query, subway.TURNSTILE_RIDES_SQL, ["date"]),
    ("turnstile_station_daily", subway.turnstile_station_daily_query, subway.TURNSTILE_STATION_DAILY_SQL,
     ["station", "date"]),
    ("turnstile_counter_anomalies", subway.turnstile_counter_anomalies_query,
     subway.TURNSTILE_COUNTER_ANOMALIES_SQL, ["unit", "scp", "date"]),
    ("subway_month_of_year", subway.subway_month_of_year_query, subway.SUBWAY_MONTH_OF_YEAR_SQL, ["month"]),
    ("subway_rolling_mean", subway.subway_rolling_mean_query, subway.SUBWAY_ROLLING_MEAN_SQL, ["date"]),
    ("subway_yoy_positional", subway.subway_yoy_positional_query, subway.SUBWAY_YOY_POSITIONAL_SQL, ["ordinal"]),
    ("subway_month_year_pivot", subway.subway_month_year_pivot_query, subway.SUBWAY_MONTH_YEAR_PIVOT_SQL,
     ["month"]),
    ("subway_smoothed_yoy", subway.subway_smoothed_yoy_query, subway.SUBWAY_SMOOTHED_YOY_SQL, ["ordinal"]),
    ("series_text_export", subway.series_text_export_query, subway.SERIES_TEXT_EXPORT_SQL, ["line"]),
    ("turnstile_busiest_stations", subway.turnstile_busiest_stations_query, subway.TURNSTILE_BUSIEST_STATIONS_SQL,
     ["month_start", "rank"]),
    ("station_rolling_week", bike.station_rolling_week_query, bike.STATION_ROLLING_WEEK_SQL,
     ["start_station_id", "date"]),
    ("station_monthly_yoy", bike.station_monthly_yoy_query, bike.STATION_MONTHLY_YOY_SQL,
     ["start_station_id", "month_start"]),
    ("for_hire_rides", forhire.for_hire_rides_query, forhire.FOR_HIRE_RIDES_SQL, ["day"]),
    ("fhv_complete_rides", forhire.fhv_complete_rides_query, forhire.FHV_COMPLETE_RIDES_SQL, ["day"]),
    ("base_daily_rides", forhire.base_daily_rides_query, forhire.BASE_DAILY_RIDES_SQL, ["base", "date"]),
    ("zone_daily_pickups", forhire.zone_daily_pickups_query, forhire.ZONE_DAILY_PICKUPS_SQL, ["borough", "date"]),
    ("borough_monthly_yoy", forhire.borough_monthly_yoy_query, forhire.BOROUGH_MONTHLY_YOY_SQL,
     ["borough", "month_start"]),
    ("fhv_monthly_by_year", forhire.fhv_monthly_by_year_query, forhire.FHV_MONTHLY_BY_YEAR_SQL, ["year", "month"]),
    ("fhv_month_year_pivot", forhire.fhv_month_year_pivot_query, forhire.FHV_MONTH_YEAR_PIVOT_SQL, ["month"]),
    ("fhv_trip_validation", forhire.fhv_trip_validation_query, forhire.FHV_TRIP_VALIDATION_SQL, ["reason"]),
    ("fhv_yoy_positional", forhire.fhv_yoy_positional_query, forhire.FHV_YOY_POSITIONAL_SQL, ["ordinal"]),
    ("pedestrian_totals", pedestrian.pedestrian_totals_query, pedestrian.PEDESTRIAN_TOTALS_SQL,
     ["grain", "period_start"]),
    ("pedestrian_hourly_profile", pedestrian.pedestrian_hourly_profile_query,
     pedestrian.PEDESTRIAN_HOURLY_PROFILE_SQL, ["location", "year", "hour"]),
    ("pedestrian_weather_profile", pedestrian.pedestrian_weather_profile_query,
     pedestrian.PEDESTRIAN_WEATHER_PROFILE_SQL, ["year", "weather_summary"]),
    ("pedestrian_monthly_yoy", pedestrian.pedestrian_monthly_yoy_query, pedestrian.PEDESTRIAN_MONTHLY_YOY_SQL,
     ["month_start"]),
    ("outcome_series", outcome.outcome_series_query, outcome.OUTCOME_SERIES_SQL, ["date"]),
    ("outcome_month_of_year", outcome.outcome_month_of_year_query, outcome.OUTCOME_MONTH_OF_YEAR_SQL, ["month"]),
    ("outcome_rolling_week", outcome.outcome_rolling_week_query, outcome.OUTCOME_ROLLING_WEEK_SQL, ["date"]),
]


@pytest.mark.parametrize("name,query,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql(spark, sf001, name, query, sql, keys):
    assert_same(query(spark, sf001), duck(sf001, sql), keys)


@pytest.mark.parametrize("name,query,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_equivalent_sql_on_odd_rows(spark, odd, name, query, sql, keys):
    assert_same(query(spark, odd), duck(odd, sql), keys)


def test_counter_anomalies_at_larger_scale(spark):
    """The smaller tables hold no counter drops; this scale does."""
    import os
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    got = subway.turnstile_counter_anomalies_query(spark, folder)
    want = duck(folder, subway.TURNSTILE_COUNTER_ANOMALIES_SQL)
    assert len(want) > 0
    assert_same(got, want, ["unit", "scp", "date"])
