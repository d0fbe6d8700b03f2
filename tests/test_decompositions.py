"""Planted structure: FastICA, non-negative factors and archetypes recover what was mixed in."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kestrel.models import archetypes


def test_archetypes_find_triangle_corners(spark):
    rng = np.random.default_rng(5)
    corners = np.array([[0.0, 0.0], [10.0, 0.0], [0.0, 10.0]])
    mix = rng.dirichlet([1, 1, 1], size=400)
    pts = np.vstack([mix @ corners, corners])
    df = spark.createDataFrame([("g", [float(v) for v in p]) for p in pts], "g string, v array<double>")
    z = archetypes.fit(df, "g", "v", k=3, max_iter=60)["g"]
    for c in corners:
        assert np.min(np.linalg.norm(z - c, axis=1)) < 1.5
    assert df.select(F.col("g")).distinct().count() == 1
