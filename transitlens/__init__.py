"""transitlens: city-mobility indicators and case-count forecasting on Spark.

Raw activity feeds (bike and for-hire trips, cumulative turnstile counters,
toll and pedestrian counts, airport checkpoint throughput, case counts) become
daily and monthly indicator series, year-over-year comparisons, one aligned
panel and a week-ahead forecast.  Every step is a Spark DataFrame or Spark ML
job; functions take DataFrames (or a folder of tables) and return DataFrames.
"""

__version__ = "0.1.0"
