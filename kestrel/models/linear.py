"""Distributed least squares from triangular factors (TSQR).

A block of rows ``Z = [1, X, y]`` is summarised by the upper-triangular ``R``
of its QR decomposition: ``Z'Z = R'R``, so ``R`` carries every least-squares
fact about the block (sums, cross products, the optimal residual) in a
``p x p`` matrix, with half the condition number of the Gram matrix.

:func:`r_factors` computes ``R`` per group in one pass: each partition
folds its rows into one factor per group (``mapInPandas``); partial factors
are combined by stacking and re-factoring, first within salted buckets of
partitions and then per group, so no task ever holds more than a bounded
number of ``p x p`` matrices, however large a group is.

Solvers (:func:`ols`, :func:`ridge`, :func:`lasso`, :func:`subset_scores`)
take such factors and run in numpy on executors, inside ``applyInPandas``
over the small factor table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.session import ship_package

#: number of partition buckets in the first combine level
SALT_BUCKETS = 512


def _fold_rows(current: np.ndarray | None, block: np.ndarray) -> np.ndarray:
    stacked = block if current is None else np.vstack([current, block])
    r = np.linalg.qr(stacked, mode="r")
    p = stacked.shape[1]
    if r.shape[0] < p:
        r = np.vstack([r, np.zeros((p - r.shape[0], p))])
    return r


def design(pdf: pd.DataFrame, cols: list[str], y: str,
           expand: Callable[[np.ndarray], np.ndarray] | None = None) -> np.ndarray:
    """Design matrix ``[1, features, y]`` of a pandas block."""
    x = pdf[cols].to_numpy(dtype=float)
    if expand is not None:
        x = expand(x)
    parts = [np.ones((len(pdf), 1)), x, pdf[[y]].to_numpy(dtype=float)]
    return np.hstack(parts)


def r_factors(df: DataFrame, by: list[str], cols: list[str], y: str,
              expand: Callable[[np.ndarray], np.ndarray] | None = None, width: int | None = None,
              share: Column | None = None) -> DataFrame:
    """Per group: row count ``n`` and the flattened ``R`` factor of ``[1, features, y]``.

    ``expand`` maps the raw feature block to derived terms (``width`` of them).
    Wide factors are large, so a task should not hold one for each of many groups.
    With ``share``, which numbers parts of a group, the rows are dealt out by
    group and part, and a task holds one factor at a time.
    """
    p = 2 + (width if width is not None else len(cols))
    ship_package(df.sparkSession)
    key_fields = [df.schema[c] for c in by]
    partial_schema = T.StructType(key_fields + [T.StructField("_salt", T.IntegerType()),
                                                T.StructField("n", T.LongType()),
                                                T.StructField("r", T.ArrayType(T.DoubleType()))])
    out_schema = T.StructType(key_fields + [T.StructField("n", T.LongType()),
                                            T.StructField("r", T.ArrayType(T.DoubleType()))])
    in_turn = share is not None
    src = df.select(*by, *cols, y, (share.cast("int") if in_turn else F.spark_partition_id() % SALT_BUCKETS).alias("_salt"))
    if in_turn:
        # A fixed number of tasks: the rows are few bytes, but much work.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        src = src.repartition(tasks, *by, "_salt").sortWithinPartitions(*by, "_salt")

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, list] = {}

        def factors() -> pd.DataFrame:
            return pd.DataFrame([(*k, n, r.ravel()) for k, (r, n) in acc.items()], columns=[*by, "_salt", "n", "r"])

        for pdf in batches:
            if pdf.empty:
                continue
            for key, g in pdf.groupby(by + ["_salt"], sort=False, dropna=False):
                key = key if isinstance(key, tuple) else (key,)
                if in_turn and acc and key not in acc:
                    yield factors()
                    acc.clear()
                z = design(g, cols, y, expand)
                cur = acc.get(key)
                acc[key] = [_fold_rows(None if cur is None else cur[0], z), (0 if cur is None else cur[1]) + len(g)]
        yield factors()

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        r = None
        for flat in pdf["r"]:
            r = _fold_rows(r, np.asarray(flat, dtype=float).reshape(p, p))
        out = {c: [pdf[c].iloc[0]] for c in by}
        out["n"] = [int(pdf["n"].sum())]
        out["r"] = [r.ravel()]
        return pd.DataFrame(out)

    def combine_salted(pdf: pd.DataFrame) -> pd.DataFrame:
        res = combine(pdf)
        res["_salt"] = pdf["_salt"].iloc[0]
        return res[[*by, "_salt", "n", "r"]]

    partial = src.mapInPandas(per_partition, partial_schema)
    level1 = partial if in_turn else partial.groupBy(*by, "_salt").applyInPandas(combine_salted, partial_schema)
    return level1.groupBy(*by).applyInPandas(combine, out_schema)


# --------------------------------------------------------------------------- solvers on factors

def as_matrix(flat, p: int) -> np.ndarray:
    return np.asarray(flat, dtype=float).reshape(p, p)


def stack(rs: list[np.ndarray]) -> np.ndarray:
    """Factor of the union of blocks, from their factors."""
    r = None
    for x in rs:
        r = _fold_rows(r, x)
    return r


def gram(r: np.ndarray) -> np.ndarray:
    return r.T @ r


def centred(r: np.ndarray, intercept: bool = True) -> tuple[np.ndarray, np.ndarray, float]:
    """Split a factor into (factor of the centred ``[X, y]``, feature means, target mean).

    With a leading column of ones, ``R = [[sqrt(n), s'], [0, R22]]`` where
    ``s / sqrt(n)`` are the column means and ``R22`` is the factor of the
    centred columns. Columns that do not vary leave only rounding residue there,
    which is set to zero. Without an intercept, ``R[:, 1:]`` is a factor of the
    uncentred ``[X, y]`` (it reproduces their Gram matrix).
    """
    if not intercept:
        return r[:, 1:], np.zeros(r.shape[1] - 2), 0.0
    r11 = r[0, 0]
    means = r[0, 1:] / r11 if r11 != 0 else np.zeros(r.shape[1] - 1)
    rc = r[1:, 1:].copy()
    constant = np.linalg.norm(rc[:, :-1], axis=0) <= 1e-12 * np.linalg.norm(r[:, 1:-1], axis=0)
    rc[:, :-1][:, constant] = 0.0
    return rc, means[:-1], float(means[-1])


def minimum_norm(a: np.ndarray, b: np.ndarray, tol: float = 1e-13) -> np.ndarray:
    """The smallest weights that minimise ``|a w - b|``.

    The rank is judged on columns of equal length. Otherwise the rounding left of a
    long dependent column would pass for a direction of its own and get a huge weight.
    """
    length = np.linalg.norm(a, axis=0)
    if not length.all():  # columns of zeros get no weight
        w = np.zeros(len(length))
        if length.any():
            w[length > 0] = minimum_norm(a[:, length > 0], b, tol)
        return w
    u, s, vt = np.linalg.svd(a / length, full_matrices=False)
    used = s > max(tol, np.finfo(float).eps * max(a.shape)) * s.max(initial=0.0)
    w = (vt[used].T @ ((u[:, used].T @ b) / s[used])) / length
    if used.all():
        return w
    free, _ = np.linalg.qr((vt[~used] / length).T)  # changes of the weights that change no fitted value
    return w - free @ (free.T @ w)


def ols(r: np.ndarray, intercept: bool = True) -> tuple[float, np.ndarray]:
    """Least squares from the factor of ``[1, X, y]``; minimum-norm weights when singular.

    With an intercept the minimum norm applies to the weights, as after centring.
    """
    rc, xm, ym = centred(r, intercept)
    w = minimum_norm(rc[:, :-1], rc[:, -1])
    return (float(ym - xm @ w) if intercept else 0.0), w


def ridge(r: np.ndarray, alpha: float, intercept: bool = True) -> tuple[float, np.ndarray]:
    """Minimise ``RSS + alpha*|w|^2`` (intercept unpenalised): least squares on the factor
    augmented with ``sqrt(alpha) * I``."""
    rc, xm, ym = centred(r, intercept)
    d = rc.shape[1] - 1
    a = np.vstack([rc[:, :-1], np.sqrt(alpha) * np.eye(d)])
    b = np.concatenate([rc[:, -1], np.zeros(d)])
    w = np.linalg.lstsq(a, b, rcond=None)[0]
    return (float(ym - xm @ w) if intercept else 0.0), w


def lasso(r: np.ndarray, n: int, alpha: float, intercept: bool = True, tol: float = 1e-12,
          max_iter: int = 100000) -> tuple[float, np.ndarray]:
    """Minimise ``RSS/(2n) + alpha*|w|_1`` on the centred Gram matrix, exactly by a search for the weights' signs.

    Where features are dependent, it falls back on coordinate descent with covariance
    updates (Friedman, Hastie and Tibshirani 2010): each sweep costs ``O(d^2)``
    however many rows the factor summarises.
    """
    rc, xm, ym = centred(r, intercept)
    g = rc.T @ rc / n
    w = _sign_search(g[:-1, :-1], g[:-1, -1], alpha)
    if w is None:
        w = _coordinate_descent(g[:-1, :-1], g[:-1, -1], alpha, tol, max_iter)
    return (float(ym - xm @ w) if intercept else 0.0), w


def _sign_search(sxx: np.ndarray, sxy: np.ndarray, alpha: float, most_steps: int = 1000) -> np.ndarray | None:
    """The exact lasso optimum by feature-sign search (Lee, Battle, Raina and Ng 2006); None if rounding keeps it from the end.

    The weights with fixed signs are solved for directly, so nearly dependent
    features, which take coordinate descent very many sweeps, cost no more than others.
    """
    length = np.sqrt(np.maximum(np.diag(sxx), 0.0))
    used = length > 0
    scale = length[used]
    g, c, cost = sxx[np.ix_(used, used)] / np.outer(scale, scale), sxy[used] / scale, alpha / scale
    w, signs = np.zeros(len(c)), np.zeros(len(c))

    def value(v: np.ndarray) -> float:
        return v @ g @ v / 2 - c @ v + cost @ np.abs(v)

    settled = True
    for _ in range(most_steps):
        if settled:
            slope = c - g @ w
            excess = np.where(signs == 0, np.abs(slope) - cost, 0.0)
            j = int(excess.argmax()) if len(excess) else 0
            if not len(excess) or excess[j] <= 1e-14 * np.abs(c).max():
                out = np.zeros(len(sxy))
                out[used] = w / scale
                return out
            signs[j] = np.sign(slope[j])
        on = signs != 0
        if np.linalg.cond(g[np.ix_(on, on)]) > 1e13:
            return None
        goal = np.zeros(len(c))
        goal[on] = np.linalg.solve(g[np.ix_(on, on)], (c - cost * signs)[on])
        settled = bool((goal[on] * signs[on] > 0).all())
        if settled:
            w = goal
            continue
        # Some weights change sign on the way: stop at the best crossing, or go all the way.
        crossing = np.flatnonzero(w * goal < 0)
        points = [goal]
        for k in crossing:
            point = w + w[k] / (w[k] - goal[k]) * (goal - w)
            point[k] = 0.0
            points.append(point)
        best = min(points, key=value)
        if value(best) >= value(w):
            return None
        w, signs = best, np.sign(best)
    return None


def _coordinate_descent(sxx: np.ndarray, sxy: np.ndarray, alpha: float, tol: float, max_iter: int) -> np.ndarray:
    d = len(sxy)
    w = np.zeros(d)
    diag = np.diag(sxx).copy()
    for _ in range(max_iter):
        biggest = 0.0
        for j in range(d):
            if diag[j] <= 0:
                continue
            rho = sxy[j] - sxx[j] @ w + diag[j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.max(np.abs(w))):
            break
    return w


def sse(r: np.ndarray, b: float, w: np.ndarray) -> float:
    """Sum of squared residuals of ``y - (b + Xw)`` over the block of factor ``r`` of ``[1, X, y]``."""
    v = r @ np.concatenate([[b], w, [-1.0]])
    return float(v @ v)


def lasso_objective(r: np.ndarray, n: int, b: float, w: np.ndarray, alpha: float) -> float:
    return sse(r, b, w) / (2 * n) + alpha * float(np.abs(w).sum())


def target_ss(r: np.ndarray) -> tuple[int, float]:
    """Row count and sum of squares of ``y`` about its mean, from the factor of ``[1, X, y]``."""
    n = r[0, 0] ** 2
    if n == 0:
        return 0, 0.0
    ycol = r[:, -1]
    return int(round(n)), float(ycol @ ycol - (r[0, -1]) ** 2)


def r2(r: np.ndarray, b: float, w: np.ndarray, constant: float | None = 0.0) -> float | None:
    """R-squared of a fit on the block of factor ``r``; ``constant`` when the target does not vary."""
    n, sst = target_ss(r)
    if n == 0:
        return None
    if sst <= 1e-12 * max(1.0, float(r[:, -1] @ r[:, -1])):
        return constant
    return 1.0 - sse(r, b, w) / sst


def polynomial_terms(d: int, degree: int) -> list[tuple[int, ...]]:
    """Exponent tuples of all monomials of total degree 1..``degree`` in ``d`` variables."""
    from itertools import combinations_with_replacement

    terms = []
    for k in range(1, degree + 1):
        for combo in combinations_with_replacement(range(d), k):
            terms.append(combo)
    return terms


def polynomial_expander(d: int, degree: int) -> tuple[Callable[[np.ndarray], np.ndarray], int]:
    terms = polynomial_terms(d, degree)

    def expand(x: np.ndarray) -> np.ndarray:
        out = np.empty((x.shape[0], len(terms)))
        for i, combo in enumerate(terms):
            col = np.ones(x.shape[0])
            for j in combo:
                col = col * x[:, j]
            out[:, i] = col
        return out

    return expand, len(terms)
