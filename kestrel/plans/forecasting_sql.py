"""Plain SQL (DuckDB dialect) stating the results of the time-ordered split and the expanding folds."""

from kestrel.plans.wind_sql import WIND_FEATURES_SQL

_MODEL_ROWS = f"""
  SELECT * FROM ({WIND_FEATURES_SQL})
  WHERE actual IS NOT NULL AND q05 IS NOT NULL AND q50 IS NOT NULL AND q95 IS NOT NULL
    AND wind_speed IS NOT NULL AND wind_gust IS NOT NULL AND pressure IS NOT NULL
"""

#: last quarter of each site's model rows in time order is the test set
CHRONOLOGICAL_SPLIT_SQL = f"""
WITH m AS (SELECT site_id, hour_utc, row_number() OVER (PARTITION BY site_id ORDER BY hour_utc) - 1 AS pos,
                  count(*) OVER (PARTITION BY site_id) AS n FROM ({_MODEL_ROWS}))
SELECT site_id, hour_utc, pos >= n - ceil(n * 0.25) AS is_test FROM m
"""

#: five expanding folds over each site's training rows
TIME_SERIES_FOLDS_SQL = f"""
WITH t AS (SELECT site_id, hour_utc FROM ({CHRONOLOGICAL_SPLIT_SQL}) WHERE NOT is_test),
p AS (SELECT site_id, hour_utc, row_number() OVER (PARTITION BY site_id ORDER BY hour_utc) - 1 AS position,
             count(*) OVER (PARTITION BY site_id) AS n FROM t),
f AS (SELECT *, n // 6 AS m FROM p)
SELECT site_id, hour_utc, position,
       CASE WHEN m > 0 AND position >= n - 5 * m THEN CAST((position - (n - 5 * m)) // m AS INTEGER) END AS test_fold
FROM f
"""
