"""Order-aware operators: trailing quantiles, lags and positions, including across chunk edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kestrel.operators import series


def test_trailing_median_small_example(spark):
    vals = [0.2, 0.4, 0.1, 0.9, 0.5]
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(vals)], "s long, t long, v double")
    df = df.withColumn("ts", F.timestamp_seconds(F.col("t") * 3600))
    out = series.trailing_quantiles(df, "v", "ts", ["s"], n=3).orderBy("t").collect()
    assert [round(r.q50, 12) for r in out] == [0.2, 0.2, 0.3, 0.2, 0.4]


def test_halo_windows_match_numpy_across_chunks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = []
    for s in range(3):
        for i in range(700 + 50 * s):
            v = None if rng.random() < 0.05 else float(rng.random())
            rows.append((s, i, v))
    df = spark.createDataFrame(rows, "s long, t long, v double").withColumn(
        "ts", F.timestamp_seconds(F.col("t") * 3600 * 24 * 7))
    monkeypatch.setattr(series, "CHUNK_ROWS", 64)
    monkeypatch.setattr(series, "BLOCK_SECONDS", 86400 * 40)
    n = 20
    got = {(r.s, r.t): r for r in series.trailing_quantiles(df, "v", "ts", ["s"], n=n).collect()}
    lagged = {(r.s, r.t): r for r in series.lag_features(df, ["v"], "ts", ["s"]).collect()}
    for s in range(3):
        seq = [v for (ss, _, v) in rows if ss == s]
        for i, v in enumerate(seq):
            r = got[(s, i)]
            if i == 0:
                assert r.q50 == v
                continue
            window = [x for x in seq[max(0, i - n):i] if x is not None]
            if not window:
                assert r.q50 is None
            else:
                want = np.quantile(window, [0.05, 0.5, 0.95])
                assert np.allclose([r.q05, r.q50, r.q95], want, atol=1e-12)
            lag1 = seq[i - 1] if seq[i - 1] is not None else 0.0
            assert lagged[(s, i)].v_lag1 == lag1


def test_positions_are_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("s"), F.timestamp_seconds(F.col("id") * 977).alias("ts"))
    out = series.series_positions(df, ["s"], "ts", size="n").groupBy("s").agg(
        F.min("position").alias("lo"), F.max("position").alias("hi"), F.count("*").alias("c"),
        F.countDistinct("position").alias("d"), F.max("n").alias("n")).collect()
    for r in out:
        assert r.lo == 0 and r.hi == r.c - 1 and r.d == r.c == r.n
