"""Feature scaling, splitting, regressors and their evaluation on Spark ML.

Fitting reads the training rows through Spark ML estimators or Spark
aggregations; only fitted parameters (coefficients, bounds, trees) reach
the driver.
"""
