"""kestrel: Spark-native forecasting, trading, biosignal and banking analytics.

Every job is a function from DataFrames (or a table root and a SparkSession)
to a DataFrame, so Catalyst plans the whole chain and rows never pass
through the Spark driver.

Sub-packages:

* ``sources``   - declared schemas and readers for the raw tables
* ``functions`` - column expressions (time parsing, rounding, money, bids)
* ``operators`` - reusable DataFrame operators (dedup, windows, histograms,
  splits, scaling, Gram matrices, integrity checks)
* ``models``    - distributed estimators built from aggregates
  (least squares, lasso, ridge, logistic, SVM, PCA, ICA, NMF, archetypes)
* ``plans``     - the end-to-end jobs per domain (wind, market, forecasting,
  grid, biosignals, banking)
* ``streaming`` - Structured Streaming ingest jobs
"""

__all__ = ["session"]
