"""Archetypal analysis for many groups of equal-length vectors (Cutler and Breiman 1994).

Archetypes ``Z`` are convex mixtures of the group's rows, and each row ``x`` is
approximated by a convex mixture ``a Z`` of archetypes. Following Bauckhage
et al. (2015), the archetypes move by Frank-Wolfe steps whose vertices are
data rows, so they stay convex mixtures of rows without per-row mixing
weights being stored. One iteration is two passes over the rows:

1. per row, its simplex weights ``a`` (projected gradient in numpy) and the
   per-group sums ``G = sum a' (x - a Z)`` (``k x T``);
2. per group and archetype ``j``, the row maximising ``x . G_j`` (a
   distributed arg-max), and the step ``z_j <- (1 - g) z_j + g x``.

Only ``Z`` (groups x k x T) and ``G`` reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import ship_package


def simplex_projection(v: np.ndarray) -> np.ndarray:
    """Euclidean projection of each row of ``v`` onto the probability simplex."""
    u = -np.sort(-v, axis=1)
    css = np.cumsum(u, axis=1) - 1
    idx = np.arange(1, v.shape[1] + 1)
    cond = u - css / idx > 0
    rho = cond.shape[1] - 1 - np.argmax(cond[:, ::-1], axis=1)
    theta = css[np.arange(len(v)), rho] / (rho + 1)
    return np.maximum(v - theta[:, None], 0.0)


def simplex_weights(x: np.ndarray, z: np.ndarray, iters: int = 200) -> np.ndarray:
    """Rows' convex weights on archetypes ``z`` minimising ``|x - a z|^2`` (projected gradient)."""
    zz = z @ z.T
    step = 1.0 / max(np.linalg.eigvalsh(zz).max(), 1e-12)
    a = np.full((len(x), len(z)), 1.0 / len(z))
    xz = x @ z.T
    for _ in range(iters):
        a = simplex_projection(a - step * (a @ zz - xz))
    return a


def fit(df: DataFrame, by: str, vec: str, k: int = 5, max_iter: int = 40, seed_order: str | None = None) -> dict:
    """Fit ``k`` archetypes per value of ``by`` over array column ``vec``; returns ``{group: Z}``.

    A group with fewer than ``k`` rows gets one archetype per row.
    """
    ship_package(df.sparkSession)
    key = F.md5(F.to_json(F.col(seed_order))) if seed_order else F.md5(F.to_json(F.col(vec)))
    rows = df.select(by, vec, key.alias("_h")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        from kestrel.operators.series import series_positions

        pos = series_positions(rows, [by], "_h", block=F.substring("_h", 1, 3), position="_p", size="_n")
        j = F.ceil(F.col("_p") * k / F.col("_n"))
        init = (pos.withColumn("_j", j)
                .filter((F.col("_j") < k) & (F.floor(F.col("_j") * F.col("_n") / k) == F.col("_p")))
                .select(by, "_j", vec).collect())
        zs: dict = {}
        for r in init:
            zs.setdefault(r[by], {})[int(r["_j"])] = np.asarray(r[vec], dtype=float)
        z = {g: np.stack([m[i] for i in sorted(m)]) for g, m in zs.items()}
        schema = T.StructType([T.StructField(by, df.schema[by].dataType), T.StructField("_grad", T.ArrayType(T.DoubleType())),
                               T.StructField("_loss", T.DoubleType())])
        for t in range(max_iter):
            current = {g: v.copy() for g, v in z.items()}

            def grads(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
                acc: dict = {}
                for pdf in batches:
                    for g, part in pdf.groupby(by):
                        zg = current[g]
                        x = np.stack(part[vec].map(lambda v: np.asarray(v, dtype=float)).to_list())
                        a = simplex_weights(x, zg)
                        res = x - a @ zg
                        gsum, loss = acc.get(g, (np.zeros_like(zg), 0.0))
                        acc[g] = (gsum + a.T @ res, loss + float((res * res).sum()))
                yield pd.DataFrame([(g, v[0].ravel().tolist(), v[1]) for g, v in acc.items()], columns=[by, "_grad", "_loss"])

            parts = rows.select(by, vec).mapInPandas(grads, schema).collect()
            gsum: dict = {}
            for r in parts:
                g = r[by]
                shape = z[g].shape
                prev = gsum.get(g, np.zeros(shape))
                gsum[g] = prev + np.asarray(r["_grad"]).reshape(shape)
            directions = df.sparkSession.createDataFrame(
                [(g, jx, gsum[g][jx].tolist()) for g in gsum for jx in range(len(z[g]))],
                T.StructType([T.StructField(by, df.schema[by].dataType), T.StructField("_j", T.IntegerType()),
                              T.StructField("_d", T.ArrayType(T.DoubleType()))]))
            dot = F.aggregate(F.zip_with(vec, "_d", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
            best = (rows.join(F.broadcast(directions), by).groupBy(by, "_j")
                    .agg(F.max_by(vec, dot).alias("_x")).collect())
            gamma = 2.0 / (t + 3)
            for r in best:
                g, jx = r[by], int(r["_j"])
                z[g][jx] = (1 - gamma) * z[g][jx] + gamma * np.asarray(r["_x"], dtype=float)
        return z
    finally:
        rows.unpersist()
