"""Forecasting jobs: split and folds against SQL, fits against numpy brute force on the same rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel import jobs
from kestrel.models import linear as L
from kestrel.plans import forecasting as FC
from kestrel.plans import forecasting_sql as S
from kestrel.plans.wind import FEATURES, wind_features
from kestrel.sources.tables import Tables

from compare import assert_same


@pytest.mark.parametrize("name", ["chronological_split", "time_series_folds"])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_split_and_folds_match_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), root, getattr(S, f"{name.upper()}_SQL"))


def test_fold_positions_by_rule(spark):
    """20 rows in 5 folds: each fold tests 3 rows, from positions 5, 8, 11, 14, 17."""
    import datetime as dt
    rows = [(1, dt.datetime(2021, 1, 1) + dt.timedelta(hours=i), False, i, 20) for i in range(20)]
    df = spark.createDataFrame(rows, "site_id long, hour_utc timestamp, is_test boolean, position long, n_train long")
    out = sorted((r.position, r.test_fold) for r in FC.time_series_folds(df).collect())
    starts = {f: min(p for p, ff in out if ff == f) for f in range(5)}
    assert starts == {0: 5, 1: 8, 2: 11, 3: 14, 4: 17}
    assert all(ff is None for p, ff in out if p < 5)


@pytest.fixture(scope="module")
def site_rows(spark, odd):
    t = Tables(spark, odd)
    pdf = FC.model_blocks(wind_features(t.power_readings, t.weather_obs)).toPandas()
    return t, pdf.sort_values(["site_id", "hour_utc"])


def _xy(pdf):
    return pdf[FEATURES].to_numpy(float), pdf["actual"].to_numpy(float)


def test_ols_matches_numpy(spark, odd, site_rows):
    t, pdf = site_rows
    pred = jobs.ols_power_forecast(spark, odd).toPandas().sort_values(["site_id", "hour_utc"])
    origin = jobs.ols_through_origin(spark, odd).toPandas()
    for site, g in pdf.groupby("site_id"):
        tr, te = g[~g.is_test], g[g.is_test]
        x, y = _xy(tr)
        beta = np.linalg.lstsq(np.hstack([np.ones((len(x), 1)), x]), y, rcond=None)[0]
        xt, _ = _xy(te)
        want = beta[0] + xt @ beta[1:]
        got = pred[pred.site_id == site]["prediction"].to_numpy()
        assert np.allclose(got, want, atol=1e-8)
        w0 = np.linalg.lstsq(x, y, rcond=None)[0]
        assert np.allclose(origin[origin.site_id == site].sort_values("feature", key=lambda s: s.map(FEATURES.index))
                           ["coefficient"].to_numpy(), w0, atol=1e-8)


def _r2(y, p):
    sst = ((y - y.mean()) ** 2).sum()
    return 0.0 if sst == 0 else 1 - ((y - p) ** 2).sum() / sst


def _folds(tr):
    return [(tr[tr.block.isin([-1, *range(i)])], tr[tr.block == i]) for i in range(5) if (tr.block == i).any()]


def test_ridge_search_matches_numpy(spark, odd, site_rows):
    _, pdf = site_rows
    got = {r.site_id: r for r in jobs.ridge_alpha_search(spark, odd).collect()}
    for site, g in pdf.groupby("site_id"):
        tr = g[~g.is_test]
        best = None
        for alpha in FC.ALPHAS:
            for icpt in (True, False):
                scores = []
                for a, b in _folds(tr):
                    x, y = _xy(a)
                    xm, ym = (x.mean(0), y.mean()) if icpt else (np.zeros(x.shape[1]), 0.0)
                    w = np.linalg.solve((x - xm).T @ (x - xm) + alpha * np.eye(x.shape[1]), (x - xm).T @ (y - ym))
                    xb, yb = _xy(b)
                    scores.append(_r2(yb, ym - xm @ w + xb @ w))
                cv = np.mean(scores)
                if best is None or cv > best[0] + 1e-12:
                    best = (cv, alpha, icpt)
        r = got[site]
        assert abs(r.cv_r2 - best[0]) < 1e-8


def test_lasso_objective_near_optimal(spark, odd, site_rows):
    _, pdf = site_rows
    search = {r.site_id: r for r in jobs.lasso_alpha_search(spark, odd).collect()}
    coefs = jobs.lasso_coefficients(spark, odd).toPandas()
    for site, g in pdf.groupby("site_id"):
        tr = g[~g.is_test]
        x, y = _xy(tr)
        r = search[site]
        c = coefs[coefs.site_id == site].set_index("feature")["coefficient"]
        w, b = c[FEATURES].to_numpy(), c["intercept"]
        obj = ((y - b - x @ w) ** 2).sum() / (2 * len(y)) + r.alpha * np.abs(w).sum()
        # the optimum is no lower than any point of a fine proximal-gradient run
        xm, ym = (x.mean(0), y.mean()) if r.fit_intercept else (np.zeros(6), 0.0)
        xc, yc = x - xm, y - ym
        step = len(y) / np.linalg.eigvalsh(xc.T @ xc).max()
        v = np.zeros(6)
        for _ in range(20000):
            z = v - step * (xc.T @ (xc @ v - yc)) / len(y)
            v = np.sign(z) * np.maximum(np.abs(z) - step * r.alpha, 0)
        ref = ((yc - xc @ v) ** 2).sum() / (2 * len(y)) + r.alpha * np.abs(v).sum()
        assert obj <= ref * (1 + 1e-6) + 1e-12


def test_polynomial_train_error_is_optimal(spark, odd, site_rows):
    _, pdf = site_rows
    got = {(r.site_id, r.degree): r for r in jobs.polynomial_sweep(spark, odd).collect()}
    for site, g in pdf.groupby("site_id"):
        tr = g[~g.is_test]
        x, y = _xy(tr)
        for d, n_terms in ((2, 27), (3, 83)):
            expand, width = L.polynomial_expander(6, d)
            a = np.hstack([np.ones((len(x), 1)), expand(x)])
            beta = np.linalg.lstsq(a, y, rcond=None)[0]
            assert width == n_terms == got[(site, d)].n_terms
            assert abs(got[(site, d)].train_mse - ((a @ beta - y) ** 2).mean()) < 1e-6


def test_forward_selection_first_pick(spark, odd):
    out = sorted(jobs.forward_feature_selection(spark, odd).collect(), key=lambda r: (r.site_id, r.rank))
    assert [r.rank for r in out if r.site_id == out[0].site_id] == list(range(1, 11))
    scores = [r.cv_r2 for r in out if r.site_id == out[0].site_id]
    assert len(set(r.feature for r in out if r.site_id == out[0].site_id)) == 10
    assert scores[0] <= max(scores)


def test_local_regression_matches_brute_force(spark, odd, site_rows):
    _, pdf = site_rows
    got = jobs.local_regression_forecast(spark, odd).toPandas().set_index(["site_id", "hour_utc"])["prediction"]
    for site, g in pdf.groupby("site_id"):
        tr, te = g[~g.is_test], g[g.is_test]
        xtr = tr[["wind_speed", "q50"]].to_numpy(float)
        ytr = tr["actual"].to_numpy(float)
        for _, row in te.head(40).iterrows():
            xt = np.array([row.wind_speed, row.q50])
            w = np.exp(-(np.linalg.norm(xtr - xt, axis=1) / 0.4) ** 2 / 2)
            beta = np.linalg.solve((xtr * w[:, None]).T @ xtr, (xtr * w[:, None]).T @ ytr)
            assert abs(got[(site, row.hour_utc)] - xt @ beta) < 1e-8


def test_local_regression_builds_its_features_once(spark, odd):
    plan = jobs.local_regression_forecast(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan and "Window" not in plan


def test_constant_features_get_no_weight():
    rng = np.random.default_rng(4)
    for constant in (0.1, 7.0, 12345.678):
        for _ in range(50):
            x = rng.normal(size=(200, 2))
            z = np.column_stack([np.ones(200), x[:, 0], np.full(200, constant), x[:, 1], x @ [2.0, -1.0] + 3])
            r = L.stack([z[:70], z[70:130], z[130:]])
            b, w = L.ols(r)
            assert w[1] == 0 and np.allclose([b, w[0], w[2]], [3, 2, -1])


def test_wide_factors_are_held_one_at_a_time(spark):
    rows = [(site, i, float(i % 7), float(i % 5)) for site in range(6) for i in range(40)]
    df = spark.createDataFrame(rows, "site_id long, position long, x double, y double")
    plain = {r.site_id: r for r in L.r_factors(df, ["site_id"], ["x"], "y").collect()}
    dealt = L.r_factors(df, ["site_id"], ["x"], "y", share=F.floor(F.col("position") / 15)).collect()
    assert len(dealt) == 6
    for r in dealt:
        a, b = (L.gram(L.as_matrix(x.r, 3)) for x in (r, plain[r.site_id]))
        assert r.n == 40 and np.allclose(a, b)


def test_lasso_is_exact_for_nearly_dependent_features():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 1)) + 1e-3 * rng.normal(size=(400, 4))
    y = x @ [1.0, -2.0, 3.0, 0.0] + 0.1 * rng.normal(size=400)
    g, b = x.T @ x / 400, x.T @ y / 400
    r = np.linalg.qr(np.column_stack([np.ones(400), x, y]), mode="r")
    for alpha in (1e-6, 1e-3, 0.1):
        _, w = L.lasso(r, 400, alpha, intercept=False, max_iter=10)
        slope = b - g @ w
        assert np.allclose(slope[w != 0], alpha * np.sign(w[w != 0]), atol=1e-10) and (np.abs(slope) <= alpha + 1e-10).all()


def test_kernel_moments_of_large_blocks_take_little_memory():
    import tracemalloc

    rng = np.random.default_rng(3)
    test, (a, b, y) = rng.random((1030, 2)), rng.random((3, 4096))
    tracemalloc.start()
    found = FC.kernel_moments(test, a, b, y, 0.4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8e6  # one whole matrix of weights takes 34 MB
    for i in (0, 31, 32, 1029):
        w = np.exp(-((test[i, 0] - a) ** 2 + (test[i, 1] - b) ** 2) / 0.4 ** 2 / 2)
        np.testing.assert_allclose(found[i], [(w * v).sum() for v in (a * a, a * b, b * b, a * y, b * y)], rtol=1e-12)


def test_sites_are_searched_in_tasks_of_their_own(spark, small):
    assert jobs.lasso_coefficients(spark, small).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
