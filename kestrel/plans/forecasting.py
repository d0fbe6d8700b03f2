"""Wind power forecasting: time-ordered splits, expanding folds and linear models per site.

Every fit is per site and uses only that site's earlier hours. Rows are
reduced to triangular factors per (site, block) in one distributed pass
(``kestrel.models.linear.r_factors``); blocks are the test rows, the rows no
fold tests, and the five fold test blocks. A fold's training set is a union
of blocks, so its factor is the stack of their factors, and every candidate
model of a search is solved from a handful of small matrices on an executor
(``applyInPandas`` over the factor table, one group per site).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.models import linear as L
from kestrel.operators.series import series_positions
from kestrel.plans.wind import FEATURES, model_rows, trailing_power_quantiles, wind_features, wind_lag_features
from kestrel.sources.files import stored

TEST_SHARE = 0.25
N_FOLDS = 5
#: block ids: the test rows and the training rows that no fold tests
TEST_BLOCK, PRE_BLOCK = -2, -1
#: rows of a site in one polynomial factor, so that a long series is spread over tasks
SHARE_ROWS = 1 << 16
#: penalties searched by the lasso and ridge searches
ALPHAS = [10.0 ** k for k in range(-6, 7)]
#: candidates of forward selection, in order
LAGGED = [f"{c}_lag{k}" for c in FEATURES for k in (1, 2, 3)]
CANDIDATES = FEATURES + LAGGED + ["hour", "month", "season"]


def chronological_split(features: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Model rows with ``is_test``: the last ``ceil(test_share * n)`` rows of each site in time order.

    Also keeps ``position`` (0-based rank in time among the site's model rows)
    and ``n_train``; training rows are exactly positions below ``n_train``.
    """
    rows = series_positions(model_rows(features), ["site_id"], "hour_utc", position="position", size="_n")
    n_train = F.col("_n") - F.ceil(F.col("_n") * F.lit(test_share))
    return (rows.withColumn("n_train", n_train.cast("long"))
            .withColumn("is_test", F.col("position") >= F.col("n_train")).drop("_n"))


def time_series_folds(split: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Training rows with their time position and the expanding fold that tests them (null if none).

    With ``n`` training rows and ``m = n // (k + 1)``, fold ``i`` tests positions
    ``n - (k - i) * m`` up to ``n - (k - i - 1) * m``; the first ``n - k*m`` rows
    are tested by no fold.
    """
    train = split.filter(~F.col("is_test"))
    n = F.col("n_train")
    m = F.floor(n / (k + 1))
    start = n - k * m
    fold = F.when((m > 0) & (F.col("position") >= start), F.floor((F.col("position") - start) / m).cast("int"))
    return train.withColumn("test_fold", fold)


def model_blocks(features: DataFrame) -> DataFrame:
    """Model rows with a ``block`` id: test, not tested by any fold, or the fold number."""
    split = chronological_split(features)
    n = F.col("n_train")
    m = F.floor(n / (N_FOLDS + 1))
    start = n - N_FOLDS * m
    fold = F.when((m > 0) & (F.col("position") >= start), F.floor((F.col("position") - start) / m))
    block = F.when(F.col("is_test"), F.lit(TEST_BLOCK)).otherwise(F.coalesce(fold, F.lit(PRE_BLOCK)))
    return split.withColumn("block", block.cast("int"))


def _site_factors(pdf: pd.DataFrame, p: int) -> dict[int, tuple[int, np.ndarray]]:
    return {int(b): (int(n), L.as_matrix(r, p)) for b, n, r in zip(pdf["block"], pdf["n"], pdf["r"])}


def _fold_sets(blocks: dict[int, tuple[int, np.ndarray]], k: int = N_FOLDS):
    """(train factor, train rows, test factor) for each fold present."""
    out = []
    for i in range(k):
        if i not in blocks:
            continue
        parts = [blocks[b] for b in [PRE_BLOCK, *range(i)] if b in blocks]
        if not parts:
            continue
        out.append((L.stack([r for _, r in parts]), sum(n for n, _ in parts), blocks[i][1]))
    return out


def _all_training(blocks: dict[int, tuple[int, np.ndarray]]):
    parts = [v for b, v in blocks.items() if b != TEST_BLOCK]
    return (L.stack([r for _, r in parts]), sum(n for n, _ in parts)) if parts else (None, 0)


def _predict(cols: list[str]) -> Column:
    """``intercept + sum_j w[j] * x_j`` as a column expression (stays in code generation)."""
    expr = F.col("intercept")
    for j, c in enumerate(cols):
        expr = expr + F.col("weights")[j] * F.col(c)
    return expr


_COEF_SCHEMA = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("intercept", T.DoubleType()),
                             T.StructField("weights", T.ArrayType(T.DoubleType()))])


def ols_coefficients(features: DataFrame, intercept: bool = True, cols: list[str] = FEATURES) -> DataFrame:
    """Per site: least-squares intercept and weights fitted on training rows only."""
    blocks = model_blocks(features)
    fac = L.r_factors(blocks.filter(~F.col("is_test")), ["site_id"], cols, "actual")
    p = len(cols) + 2

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        b, w = L.ols(L.as_matrix(pdf["r"].iloc[0], p), intercept)
        return pd.DataFrame({"site_id": [pdf["site_id"].iloc[0]], "intercept": [b], "weights": [w.tolist()]})

    return fac.groupBy("site_id").applyInPandas(solve, _COEF_SCHEMA)


def ols_power_forecast(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Test-hour forecasts of least squares with intercept, fitted per site on training hours."""
    return ols_forecast(wind_features(readings, obs))


def ols_forecast(features: DataFrame) -> DataFrame:
    coefs = ols_coefficients(features)
    test = model_blocks(features).filter(F.col("is_test"))
    return (test.join(coefs, "site_id")
            .select("site_id", "hour_utc", "actual", _predict(FEATURES).alias("prediction")))


def ols_through_origin(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Per site and feature: least-squares weight without intercept from the training hours."""
    coefs = ols_coefficients(wind_features(readings, obs), intercept=False)
    names = F.array(*[F.lit(c) for c in FEATURES])
    return coefs.select("site_id", F.posexplode("weights").alias("_i", "coefficient")) \
        .select("site_id", names[F.col("_i")].alias("feature"), "coefficient")


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """Per site: n, MSE, RMSE, MAE and R-squared (null for a constant target)."""
    err = F.col("actual") - F.col("prediction")
    g = predictions.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.var_pop("actual").alias("_var"))
    return g.select("site_id", F.col("n").cast("long"), "mse", F.sqrt("mse").alias("rmse"), "mae",
                    F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"))


def residual_summary(predictions: DataFrame) -> DataFrame:
    """Per site: counts and sums of negative and positive residuals ``actual - prediction``."""
    res = F.col("actual") - F.col("prediction")
    return predictions.groupBy("site_id").agg(
        F.count_if(res < 0).cast("long").alias("n_negative"),
        F.coalesce(F.sum(F.when(res < 0, res)), F.lit(0.0)).alias("sum_negative"),
        F.count_if(res > 0).cast("long").alias("n_positive"),
        F.coalesce(F.sum(F.when(res > 0, res)), F.lit(0.0)).alias("sum_positive"))


# --------------------------------------------------------------------------- penalised searches

def _block_factors(features: DataFrame, cols: list[str]) -> DataFrame:
    return L.r_factors(model_blocks(features), ["site_id", "block"], cols, "actual")


def _search(features: DataFrame, kind: str) -> DataFrame:
    p = len(FEATURES) + 2
    fac = _block_factors(features, FEATURES)

    def fit(r, n, alpha, icpt):
        if kind == "ridge":
            return L.ridge(r, alpha, icpt)
        return L.lasso(r, n, alpha, icpt)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks = _site_factors(pdf, p)
        folds = _fold_sets(blocks)
        best = None
        for alpha in ALPHAS:
            for icpt in (True, False):
                scores = [L.r2(te, *fit(tr, ntr, alpha, icpt)) for tr, ntr, te in folds]
                scores = [0.0 if s is None else s for s in scores]
                cv = float(np.mean(scores)) if scores else None
                if cv is not None and (best is None or cv > best[0]):
                    best = (cv, alpha, icpt)
        site = pdf["site_id"].iloc[0]
        if best is None:
            return pd.DataFrame(columns=["site_id", "alpha", "fit_intercept", "cv_r2", "test_r2", "nonzero",
                                         "intercept", "weights"])
        cv, alpha, icpt = best
        r_all, n_all = _all_training(blocks)
        b, w = fit(r_all, n_all, alpha, icpt)
        test_r2 = L.r2(blocks[TEST_BLOCK][1], b, w, constant=None) if TEST_BLOCK in blocks else None
        return pd.DataFrame({"site_id": [site], "alpha": [alpha], "fit_intercept": [icpt], "cv_r2": [cv],
                             "test_r2": [test_r2], "nonzero": [int(np.count_nonzero(w))],
                             "intercept": [b], "weights": [w.tolist()]})

    schema = T.StructType([
        T.StructField("site_id", T.LongType()), T.StructField("alpha", T.DoubleType()),
        T.StructField("fit_intercept", T.BooleanType()), T.StructField("cv_r2", T.DoubleType()),
        T.StructField("test_r2", T.DoubleType()), T.StructField("nonzero", T.IntegerType()),
        T.StructField("intercept", T.DoubleType()), T.StructField("weights", T.ArrayType(T.DoubleType()))])
    # The factors are few bytes but much work, so the sites' tasks must not be joined by size.
    session = features.sparkSession
    tasks = max(int(session.conf.get("spark.sql.shuffle.partitions")), 4 * session.sparkContext.defaultParallelism)
    return fac.repartition(tasks, "site_id").groupBy("site_id").applyInPandas(run, schema)


def ridge_alpha_search(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Per site: ridge penalty and intercept choice by expanding-window CV, refit and test R-squared."""
    return _search(wind_features(readings, obs), "ridge").select(
        "site_id", "alpha", "fit_intercept", "cv_r2", "test_r2")


def lasso_search(readings: DataFrame, obs: DataFrame) -> DataFrame:
    return _search(wind_features(readings, obs), "lasso")


def lasso_alpha_search(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Per site: lasso penalty and intercept choice by expanding-window CV, refit and test R-squared."""
    return lasso_search(readings, obs).select("site_id", "alpha", "fit_intercept", "cv_r2", "test_r2", "nonzero")


def lasso_coefficients(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """Coefficient table of each site's chosen lasso model, with an intercept row."""
    s = lasso_search(readings, obs)
    names = F.array(*[F.lit(c) for c in FEATURES], F.lit("intercept"))
    vals = F.concat("weights", F.array(F.when(F.col("fit_intercept"), F.col("intercept")).otherwise(F.lit(0.0))))
    return (s.select("site_id", F.posexplode(vals).alias("_i", "coefficient"))
            .select("site_id", names[F.col("_i")].alias("feature"), "coefficient",
                    (F.col("coefficient") == 0).alias("is_zero")))


# --------------------------------------------------------------------------- polynomial sweep

def polynomial_sweep(readings: DataFrame, obs: DataFrame, degrees: tuple[int, ...] = (2, 3, 4, 5)) -> DataFrame:
    """Per site and degree: least squares on all monomials up to that degree, train and test error.

    One pass builds the factors of the highest-degree design for the
    training and the test rows; the monomials of a lower degree are a subset
    of its columns, and a column subset of a factor (keeping the ones column)
    is a factor of that sub-design, so every degree is solved from the same
    two matrices.
    """
    blocks = model_blocks(wind_features(readings, obs))
    keyed = blocks.withColumn("block", F.when(F.col("is_test"), F.lit(1)).otherwise(F.lit(0)))
    top = max(degrees)
    terms = L.polynomial_terms(len(FEATURES), top)
    expand, width = L.polynomial_expander(len(FEATURES), top)
    fac = L.r_factors(keyed, ["site_id", "block"], FEATURES, "actual", expand=expand, width=width, share=F.floor(F.col("position") / SHARE_ROWS))
    p = width + 2
    selections = {d: [0, *[1 + i for i, t in enumerate(terms) if len(t) <= d], p - 1] for d in degrees}
    schema = T.StructType([
        T.StructField("site_id", T.LongType()), T.StructField("degree", T.IntegerType()),
        T.StructField("n_terms", T.IntegerType()), T.StructField("train_mse", T.DoubleType()),
        T.StructField("test_mse", T.DoubleType()), T.StructField("test_r2", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        f = {int(b): (int(n), L.as_matrix(r, p)) for b, n, r in zip(pdf["block"], pdf["n"], pdf["r"])}
        rows = []
        if 0 not in f:
            return pd.DataFrame(rows, columns=[x.name for x in schema])
        n_tr, r_tr = f[0]
        for d, cols in selections.items():
            b, w = L.ols(r_tr[:, cols])
            train_mse = L.sse(r_tr[:, cols], b, w) / n_tr
            test_mse = test_r2 = None
            if 1 in f:
                n_te, r_te = f[1]
                test_mse = L.sse(r_te[:, cols], b, w) / n_te
                _, sst = L.target_ss(r_te)
                test_r2 = 1 - test_mse / (sst / n_te) if sst > 0 else None
            rows.append((pdf["site_id"].iloc[0], d, len(cols) - 2, train_mse, test_mse, test_r2))
        return pd.DataFrame(rows, columns=[x.name for x in schema])

    return fac.groupBy("site_id").applyInPandas(run, schema)


# --------------------------------------------------------------------------- forward selection

def forward_feature_selection(readings: DataFrame, obs: DataFrame, k: int = 10) -> DataFrame:
    """Per site, greedily add the candidate with the best mean fold R-squared, ``k`` times."""
    features = wind_features(readings, obs)
    lags = wind_lag_features(readings, obs)
    blocks = model_blocks(features).join(lags, ["site_id", "hour_utc"])
    cond = F.lit(True)
    for c in CANDIDATES:
        cond = cond & F.col(c).isNotNull()
    train = blocks.filter(~F.col("is_test") & cond)
    for c in ("hour", "month", "season"):
        train = train.withColumn(c, F.col(c).cast("double"))
    fac = L.r_factors(train, ["site_id", "block"], CANDIDATES, "actual")
    p = len(CANDIDATES) + 2
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("rank", T.IntegerType()),
                           T.StructField("feature", T.StringType()), T.StructField("cv_r2", T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        folds = _fold_sets(_site_factors(pdf, p))
        chosen: list[int] = []
        rows = []
        for rank in range(1, k + 1):
            best = None
            for j in range(len(CANDIDATES)):
                if j in chosen:
                    continue
                cols = [0, *[c + 1 for c in chosen + [j]], p - 1]
                scores = []
                for tr, _, te in folds:
                    b, w = L.ols(tr[:, cols])
                    s = L.r2(te[:, cols], b, w)
                    scores.append(0.0 if s is None else s)
                score = float(np.mean(scores)) if scores else None
                if score is not None and (best is None or score > best[0]):
                    best = (score, j)
            if best is None:
                break
            chosen.append(best[1])
            rows.append((pdf["site_id"].iloc[0], rank, CANDIDATES[best[1]], best[0]))
        return pd.DataFrame(rows, columns=["site_id", "rank", "feature", "cv_r2"])

    return fac.groupBy("site_id").applyInPandas(run, schema)


# --------------------------------------------------------------------------- local regression

def local_regression_forecast(readings: DataFrame, obs: DataFrame, radius: float = 0.4,
                              chunk_rows: int = 4096, test_block_rows: int = 1024) -> DataFrame:
    """Kernel-weighted least squares (no intercept) on (wind_speed, q50) over all training hours of a site.

    Training rows are packed into chunks of ``chunk_rows`` and test rows into
    blocks of ``test_block_rows`` per site (exact positions, arrays of bounded
    size). Each (test block, training chunk) pair of a site is one row, and the
    pairs are dealt out by site and chunk, so that a long series is spread over
    tasks. A task turns a pair into the weighted moments of the block's hours,
    one row per hour. No (test, train) pair row exists, and
    data moved grows with (test + train) x blocks, not test x train. Moments
    are summed per test hour and the 2x2 system is solved in closed form.
    The features are stored, as the split and the forecasts read them several times.
    """
    features = wind_features(readings, obs).select("site_id", "hour_utc", "actual", *FEATURES)
    return local_forecast(stored(features, "wind-features"), radius, chunk_rows, test_block_rows)


def kernel_moments(test: np.ndarray, a: np.ndarray, b: np.ndarray, y: np.ndarray, radius: float, at_once: int = 32) -> np.ndarray:
    """For every test point ``(a, b)``: the sums of aa, ab, bb, ay and by over the training points, weighted by nearness.

    Few test points are taken at once, so that their weights stay in the processor's cache.
    """
    values = np.column_stack([a * a, a * b, b * b, a * y, b * y])
    out = np.empty((len(test), 5))
    weight, other = np.empty((2, at_once, len(a)))
    for start in range(0, len(test), at_once):
        part = test[start:start + at_once]
        w, o = weight[:len(part)], other[:len(part)]
        np.subtract(part[:, :1], a, out=w)
        np.subtract(part[:, 1:], b, out=o)
        w *= w
        o *= o
        w += o
        w *= -0.5 / (radius * radius)
        out[start:start + at_once] = np.exp(w, out=w) @ values
    return out


def local_forecast(features: DataFrame, radius: float = 0.4, chunk_rows: int = 4096, test_block_rows: int = 1024) -> DataFrame:
    """The kernel-weighted forecasts from a feature table."""
    from kestrel.session import ship_package

    ship_package(features.sparkSession)
    blocks = stored(model_blocks(features).select("site_id", "hour_utc", "position", "n_train", "is_test", "wind_speed", "q50", "actual"), "local-regression-rows")
    train = blocks.filter(~F.col("is_test")).withColumn("_pos", F.col("position"))
    pts = F.array_sort(F.collect_list(F.struct("_pos", F.col("wind_speed").alias("a"), F.col("q50").alias("b"),
                                               F.col("actual").alias("y"))))
    chunks = (train.groupBy("site_id", F.floor(F.col("_pos") / chunk_rows).alias("_chunk")).agg(pts.alias("p"))
              .select("site_id", "_chunk", F.transform("p", lambda e: e["a"]).alias("a"),
                      F.transform("p", lambda e: e["b"]).alias("b"), F.transform("p", lambda e: e["y"]).alias("y")))
    test = blocks.filter(F.col("is_test")).withColumn("_pos", F.col("position") - F.col("n_train"))  # training hours come first
    tpts = F.array_sort(F.collect_list(F.struct("_pos", F.col("wind_speed").alias("t1"), F.col("q50").alias("t2"))))
    n_chunks = F.ceil(F.max("n_train") / chunk_rows)
    # A fixed number of tasks: the rows are few bytes, but much work.
    tasks = int(features.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tblocks = (test.groupBy("site_id", F.floor(F.col("_pos") / test_block_rows).alias("_tb")).agg(tpts.alias("q"), n_chunks.alias("_n"))
               .withColumn("_chunk", F.explode(F.when(F.col("_n") > 0, F.sequence(F.lit(0), F.col("_n") - 1))))
               .select("site_id", "_chunk", F.transform("q", lambda e: e["_pos"]).alias("pos"), F.transform("q", lambda e: e["t1"]).alias("t1"),
                       F.transform("q", lambda e: e["t2"]).alias("t2")).repartition(tasks, "site_id", "_chunk"))
    names = ["s11", "s12", "s22", "s1y", "s2y"]
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("_pos", T.LongType()),
                           *[T.StructField(nm, T.DoubleType()) for nm in names]])

    def moments(batches):
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                a, b, y = np.asarray(row.a, float), np.asarray(row.b, float), np.asarray(row.y, float)
                part = pd.DataFrame(kernel_moments(np.column_stack([row.t1, row.t2]), a, b, y, radius), columns=names)
                yield part.assign(site_id=row.site_id, _pos=row.pos)

    pairs = tblocks.join(chunks, ["site_id", "_chunk"])
    summed = (pairs.mapInPandas(moments, schema).groupBy("site_id", "_pos")
              .agg(*[F.sum(nm).alias(nm) for nm in names]))
    point = test.select("site_id", "_pos", "hour_utc", F.col("wind_speed").alias("tx1"), F.col("q50").alias("tx2"))
    m = point.join(summed, ["site_id", "_pos"], "left")
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    b1 = F.try_divide(F.col("s22") * F.col("s1y") - F.col("s12") * F.col("s2y"), det)
    b2 = F.try_divide(F.col("s11") * F.col("s2y") - F.col("s12") * F.col("s1y"), det)
    pred = F.col("tx1") * b1 + F.col("tx2") * b2
    finite = pred.isNotNull() & ~F.isnan(pred) & (F.abs(pred) < F.lit(float("inf")))
    return m.select("site_id", "hour_utc", F.when((det != 0) & finite, pred).alias("prediction"))


# --------------------------------------------------------------------------- clustered least squares

def clustered_ols_forecast(readings: DataFrame, obs: DataFrame, k: int = 4) -> DataFrame:
    """Cluster each site's training hours on the six features, fit least squares per cluster,
    route each test hour to its nearest centre and forecast with that cluster's model.

    Clustering, fitting and routing are all keyed by (site, cluster), so many
    sites run in the same jobs; the output keeps each row's own key.
    """
    return clustered_forecast(wind_features(readings, obs), k)


def clustered_forecast(features: DataFrame, k: int = 4) -> DataFrame:
    """The forecasts by cluster from a feature table."""
    from kestrel.models import kmeans

    blocks = model_blocks(features)
    train = blocks.filter(~F.col("is_test"))
    centers = kmeans.fit(train, ["site_id"], FEATURES, k)
    labelled = kmeans.assign(train, centers, ["site_id"], FEATURES)
    fac = L.r_factors(labelled, ["site_id", "cluster"], FEATURES, "actual")
    p = len(FEATURES) + 2
    schema = T.StructType([T.StructField("site_id", T.LongType()), T.StructField("cluster", T.IntegerType()),
                           T.StructField("intercept", T.DoubleType()),
                           T.StructField("weights", T.ArrayType(T.DoubleType()))])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        b, w = L.ols(L.as_matrix(pdf["r"].iloc[0], p))
        return pd.DataFrame({"site_id": [pdf["site_id"].iloc[0]], "cluster": [int(pdf["cluster"].iloc[0])],
                             "intercept": [b], "weights": [w.tolist()]})

    coefs = fac.groupBy("site_id", "cluster").applyInPandas(solve, schema)
    test = kmeans.assign(blocks.filter(F.col("is_test")), centers, ["site_id"], FEATURES)
    return (test.join(coefs, ["site_id", "cluster"], "left")
            .select("site_id", "hour_utc", "cluster", "actual", _predict(FEATURES).alias("prediction")))


def clustered_forest_forecast(readings: DataFrame, obs: DataFrame, k: int = 4, sizes: tuple[int, ...] = (10, 20, 40),
                              depths: tuple[int, ...] = (3, 5, 8, 10)) -> DataFrame:
    """Cluster each site's training hours, tune a random forest per cluster and forecast the test hours by cluster.

    The number of trees and the depth are chosen by the mean squared error over the
    expanding folds, ties to fewer trees, then to less depth; a cluster that no
    fold can judge takes the largest forest. Small forests are the first trees of large
    ones, and shallow trees the tops of deep ones. So all candidates of all sites, clusters
    and folds come from one pass. Returns each test hour's cluster, chosen size and depth, and forecast.
    """
    from kestrel.models import forest, kmeans
    from kestrel.session import checkpoint_dir

    checkpoint_dir(readings.sparkSession)
    blocks = model_blocks(wind_features(readings, obs)).select("site_id", "hour_utc", "position", "block", "actual", *FEATURES).checkpoint()
    centers = kmeans.fit(blocks.filter(F.col("block") != TEST_BLOCK), ["site_id"], FEATURES, k)
    rows = kmeans.assign(blocks, centers, ["site_id"], FEATURES)
    block, final = F.col("block"), F.lit(N_FOLDS)
    later = F.filter(F.sequence(F.lit(0), final), lambda f: f > block)

    def part(fits: Column, is_test: bool) -> Column:
        return F.transform(fits, lambda f: F.struct(f.alias("fit"), F.lit(is_test).alias("is_test")))

    uses = (F.when(block == TEST_BLOCK, part(F.array(final), True)).when(block == PRE_BLOCK, part(later, False))
            .otherwise(F.concat(part(later, False), part(F.array(block), True))))
    found = forest.fit_predict(rows.withColumn("u", F.explode(uses)).select("*", "u.fit", "u.is_test"), ["site_id", "cluster", "fit"], ["position"],
                               FEATURES, ["actual"], forest.Forest(sizes, depths), trees_at_once=max(sizes))
    found = found.join(blocks.select("site_id", "position", "hour_utc", "actual"), ["site_id", "position"])
    candidates = [(s, d) for s in sizes for d in depths]
    errors = [F.avg((F.col("scores")[i] - F.col("actual")) ** 2).alias(f"e{i}") for i in range(len(candidates))]
    judged = (found.filter(F.col("fit") < final).groupBy("site_id", "cluster", "fit").agg(*errors)
              .groupBy("site_id", "cluster").agg(F.array(*[F.avg(f"e{i}") for i in range(len(candidates))]).alias("e"))
              .select("site_id", "cluster", F.array_position("e", F.array_min("e")).alias("best")))
    best = F.coalesce(F.col("best"), F.lit(len(candidates))).cast("int")
    choice = [F.element_at(F.array(*[F.lit(c[i]) for c in candidates]), best).alias(name) for i, name in enumerate(("trees", "depth"))]
    return (found.filter(F.col("fit") == final).join(judged, ["site_id", "cluster"], "left")
            .select("site_id", "hour_utc", F.col("cluster").cast("int").alias("cluster"), *choice, "actual", F.element_at("scores", best).alias("prediction")))


def penalised_forecast(features: DataFrame, kind: str) -> DataFrame:
    """Test-hour forecasts of each site's chosen ridge or lasso model."""
    test = model_blocks(features).filter(F.col("is_test"))
    return test.join(_search(features, kind), "site_id").select("site_id", "hour_utc", _predict(FEATURES).alias("prediction"))


def model_forecasts(readings: DataFrame, obs: DataFrame) -> DataFrame:
    """The test-hour forecasts of six models in one long table: site_id, hour_utc, model and prediction.

    Hours without a forecast of a model have no row for it.
    """
    from kestrel.session import checkpoint_dir

    checkpoint_dir(readings.sparkSession)
    features = wind_features(readings, obs).checkpoint()  # shared by all models
    parts = {"median": trailing_power_quantiles(readings).select("site_id", "hour_utc", F.col("q50").alias("prediction"))
             .join(model_blocks(features).filter(F.col("is_test")).select("site_id", "hour_utc"), ["site_id", "hour_utc"]),
             "ols": ols_forecast(features), "ridge": penalised_forecast(features, "ridge"), "lasso": penalised_forecast(features, "lasso"),
             "local": local_forecast(features), "clustered": clustered_forecast(features)}
    out = None
    for model, found in parts.items():
        part = found.select("site_id", "hour_utc", F.lit(model).alias("model"), F.nanvl("prediction", F.lit(None)).alias("prediction"))
        out = part if out is None else out.unionByName(part)
    return out.filter(F.col("prediction").isNotNull())


def ols_forecast_job(readings: DataFrame, obs: DataFrame, predictions_path: str, coefficients_path: str) -> None:
    """Write the test-hour predictions and the fitted coefficients per site as two tables."""
    from kestrel.sources.files import write_table

    features = wind_features(readings, obs)
    write_table(ols_coefficients(features), coefficients_path)
    saved = readings.sparkSession.read.parquet(coefficients_path)
    test = model_blocks(features).filter(F.col("is_test"))
    write_table(test.join(saved, "site_id").select("site_id", "hour_utc", "actual", _predict(FEATURES).alias("prediction")),
                predictions_path, partition_by=["site_id"])
