"""The classifiers' input against a pandas computation, and the forests' forecasts on the stored tables."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

from kestrel import jobs
from kestrel.plans import grid as G
from kestrel.sources.tables import LOAD_COLUMNS, Tables


def plain_dataset(path):
    grid = pd.read_parquet(path).drop_duplicates(["scenario_id", "step"]).sort_values(["scenario_id", "step"], ignore_index=True)
    loads = grid[LOAD_COLUMNS].fillna(0.0)
    by = grid["scenario_id"]
    x = np.hstack([loads, loads.groupby(by).shift(-1).fillna(0.0), loads.groupby(by).shift(1).fillna(0.0)])
    n_train = len(grid) - math.ceil(0.2 * len(grid))
    sd = x[:n_train].std(axis=0)
    return grid, (x - x[:n_train].mean(axis=0)) / np.where(sd == 0, 1, sd), n_train


def test_dataset_equals_pandas(spark, odd):
    grid, x, n_train = plain_dataset(os.path.join(odd, "grid_scenarios.parquet"))
    found = jobs.multilabel_dataset(spark, odd).orderBy("scenario_id", "step").toPandas()
    assert (found[["scenario_id", "step"]].to_numpy() == grid[["scenario_id", "step"]].to_numpy()).all()
    assert found["is_test"].tolist() == [i >= n_train for i in range(len(grid))]
    np.testing.assert_allclose(np.stack(found["features"]), x, atol=1e-7)
    kept = [r.label for r in G.kept_labels(Tables(spark, odd).grid_scenarios).orderBy("label").collect()]
    np.testing.assert_array_equal(np.stack(found["labels"]), (grid[kept] >= 0.98).astype(int))


def test_clustered_forests_forecast_every_test_hour(spark, small):
    found = jobs.clustered_forest_forecast(spark, small).toPandas()
    split = jobs.chronological_split(spark, small).filter("is_test").toPandas()
    assert set(zip(found.site_id, found.hour_utc)) == set(zip(split.site_id, split.hour_utc)) and len(found) == len(split)
    assert found["trees"].isin([10, 20, 40]).all() and found["depth"].isin([3, 5, 8, 10]).all()
    # Better than always forecasting the mean output.
    assert ((found.prediction - found.actual) ** 2).mean() < found.actual.var()
