"""Principal components and the PCA regression against numpy on the same rows."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd

from kestrel import jobs
from kestrel.sources.tables import LOAD_COLUMNS

from compare import duck


def _signed(vecs):
    out = []
    for v in vecs:
        j = int(np.argmax(np.abs(v)))
        out.append(v if v[j] >= 0 else -v)
    return np.array(out)


def _pca(x):
    xc = x - x.mean(0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / len(x))
    order = np.argsort(-vals)
    return vals[order], _signed(vecs[:, order].T)


def test_demand_pca_matches_numpy(spark, odd):
    rows = duck(odd, "SELECT DISTINCT ON (scenario_id, step) * FROM grid_scenarios")
    x = rows[LOAD_COLUMNS].fillna(0.0).to_numpy(float)
    vals, vecs = _pca(x)
    got = sorted(jobs.demand_pca(spark, odd).collect(), key=lambda r: r.component)
    assert np.allclose([r.ratio for r in got], vals / vals.sum(), atol=1e-10)
    assert np.allclose([r.cumulative for r in got], np.cumsum(vals / vals.sum()), atol=1e-10)
    load = jobs.demand_pca_loadings(spark, odd).collect()
    for r in load:
        c = r.component - 1
        assert abs(vecs[c, LOAD_COLUMNS.index(r.feature)] - r.loading) < 1e-8
        rank = np.argsort(-np.abs(vecs[c]), kind="stable")
        assert LOAD_COLUMNS[rank[r.rank - 1]] == r.feature
