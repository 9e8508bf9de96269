"""End-to-end jobs, one module per feed plus the panel and forecast stages.

Each job has a DataFrame form (``name(df, ...)``) and a folder form
(``name_query(spark, folder)``) that reads the raw tables from ``folder``.
"""
