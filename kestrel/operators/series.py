"""Order-aware operators over many time series at once.

Spark has no row order, so every operator here takes the series keys ``by``
and an ordering column. Windows are never partitioned by the series key
alone: a single series may hold a large share of all rows, and a window
partitioned only by it would put that whole series into one task. Instead,

* :func:`series_positions` numbers rows inside bounded time blocks and adds
  per-block offsets from a small count table, giving exact 0-based positions
  with no task holding more than one block;
* :func:`trailing_window` cuts each series into fixed-size chunks of
  positions and copies the last ``n`` rows of each chunk into the next one
  (a halo), so a frame of ``n`` preceding rows is complete inside every chunk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: rows per chunk for halo windows; each task sees at most CHUNK + n rows of a series
CHUNK_ROWS = 8192
#: seconds per block when numbering rows (about one month of hourly rows)
BLOCK_SECONDS = 30 * 86400


def time_block(ts: str) -> Column:
    """A coarse, monotone block id of a timestamp column (zone-independent)."""
    return F.floor(F.unix_seconds(F.col(ts)) / BLOCK_SECONDS)


def series_positions(df: DataFrame, by: list[str], order_by: str, block: Column | None = None,
                     position: str = "position", size: str | None = None) -> DataFrame:
    """Add the exact 0-based position of each row within its series, and optionally the series size.

    ``block`` must be monotone in ``order_by``; rows are numbered inside
    (series, block) and shifted by the number of rows in earlier blocks.
    The block count table has one row per series and block, so it stays small.
    """
    block = time_block(order_by) if block is None else block
    with_block = df.withColumn("_blk", block)
    counts = with_block.groupBy(*by, "_blk").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_blk")
    offsets = counts.select(
        *by, "_blk",
        (F.sum("_cnt").over(before) - F.col("_cnt")).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy(*by)).alias("_size"),
    )
    inside = Window.partitionBy(*by, "_blk").orderBy(order_by)
    out = (with_block.join(offsets, [*by, "_blk"])
           .withColumn(position, (F.col("_off") + F.row_number().over(inside) - 1).cast("long")))
    if size:
        out = out.withColumnRenamed("_size", size)
    return out.drop("_blk", "_off", "_size", "_cnt")


def trailing_window(df: DataFrame, by: list[str], position: str, n: int,
                    build: Callable[[Window], dict[str, Column]],
                    chunk_rows: int | None = None) -> DataFrame:
    """Evaluate window columns whose frames reach at most ``n`` rows back.

    ``build`` receives a window partitioned by (series, chunk) and ordered by
    ``position``, and returns the new columns. Halo copies are dropped after.
    """
    chunk_rows = chunk_rows or CHUNK_ROWS
    if n > chunk_rows:
        raise ValueError("chunk_rows must be at least the window length")
    pos = F.col(position)
    chunk = F.floor(pos / chunk_rows)
    chunks = F.when(pos % chunk_rows >= chunk_rows - n, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    exploded = (df.withColumn("_own", chunk)
                .withColumn("_chunk", F.explode(chunks)))
    w = Window.partitionBy(*by, "_chunk").orderBy(position)
    cols = build(w)
    return (exploded.withColumns(cols)
            .filter(F.col("_chunk") == F.col("_own"))
            .drop("_chunk", "_own"))


def dedup_first(df: DataFrame, keys: list[str], order_by: str, count_as: str | None = None) -> DataFrame:
    """First row per key by ``order_by`` as one aggregate (map-side combined, skew-safe)."""
    rest = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*rest), F.col(order_by)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_first.*", *([count_as] if count_as else []))
    return out


def duplicate_flags(df: DataFrame, keys: list[str], order_by: str, value: str,
                    occurrence: str = "occurrence", same: str = "same_value") -> DataFrame:
    """Every row after the first per key, with its occurrence number and whether it repeats the first value."""
    w = Window.partitionBy(*keys).orderBy(order_by)
    return (df.withColumn(occurrence, F.row_number().over(w).cast("int"))
            .withColumn("_first_value", F.first(value).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .filter(F.col(occurrence) >= 2)
            .withColumn(same, F.col(value).eqNullSafe(F.col("_first_value")))
            .drop("_first_value"))


def trailing_quantiles(df: DataFrame, value: str, order_by: str, by: list[str], n: int = 168,
                       qs: tuple[float, ...] = (0.05, 0.5, 0.95),
                       names: tuple[str, ...] = ("q05", "q50", "q95"),
                       chunk_rows: int | None = None) -> DataFrame:
    """Exact interpolated quantiles of the previous ``n`` rows of each series, current row excluded.

    Null values occupy a row of the window but add no value; an all-null
    window gives null. The first row of a series has no history and takes its
    own value. Rows are grouped into (series, chunk) groups of at most
    ``chunk_rows`` rows plus an ``n``-row halo from the previous chunk, and
    each group's windows are evaluated at once with numpy (``nanquantile``
    with linear interpolation over a sliding-window view), which avoids
    rebuilding a percentile buffer for every frame.
    """
    import numpy as np
    import pandas as pd
    from numpy.lib.stride_tricks import sliding_window_view
    from pyspark.sql import types as T

    from kestrel.session import ship_package

    chunk_rows = chunk_rows or CHUNK_ROWS
    if n > chunk_rows:
        raise ValueError("chunk_rows must be at least the window length")
    ship_package(df.sparkSession)
    with_pos = series_positions(df, by, order_by, position="_pos")
    pos = F.col("_pos")
    chunk = F.floor(pos / chunk_rows)
    chunks = F.when(pos % chunk_rows >= chunk_rows - n, F.array(chunk, chunk + 1)).otherwise(F.array(chunk))
    cols = [c for c in with_pos.columns if c != "_pos"]
    exploded = with_pos.withColumn("_own", chunk).withColumn("_chunk", F.explode(chunks))
    out_fields = [with_pos.schema[c] for c in cols] + [T.StructField(nm, T.DoubleType()) for nm in names]
    schema = T.StructType(out_fields)
    qarr = np.asarray(qs, dtype=float)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_pos", kind="stable")
        v = pdf[value].to_numpy(dtype=float, na_value=np.nan)
        padded = np.concatenate([np.full(n, np.nan), v])
        windows = sliding_window_view(padded, n)[: len(v)]
        q = _window_quantiles(windows, qarr)
        first = (pdf["_pos"] == 0).to_numpy()
        own = (pdf["_chunk"] == pdf["_own"]).to_numpy()
        res = pdf.loc[own, cols].reset_index(drop=True)
        for i, nm in enumerate(names):
            col = np.where(first, v, q[i])[own]
            res[nm] = col
        return res

    result = exploded.groupBy(*by, "_chunk").applyInPandas(run, schema)
    return result.withColumns({nm: F.when(~F.isnan(nm), F.col(nm)) for nm in names})


def _window_quantiles(windows, qs):
    """Linear-interpolated quantiles of each row's non-NaN values (NaN where a row has none).

    Rows are sorted (NaN last) and, with ``m`` non-NaN values, quantile ``q``
    interpolates between sorted positions ``floor((m-1) q)`` and the next one.
    """
    import numpy as np

    srt = np.sort(windows, axis=1)
    m = np.sum(~np.isnan(windows), axis=1)
    out = np.full((len(qs), len(windows)), np.nan)
    has = m > 0
    if not has.any():
        return out
    for i, q in enumerate(qs):
        pos = (m[has] - 1) * q
        lo = np.floor(pos).astype(int)
        hi = np.minimum(lo + 1, m[has] - 1)
        frac = pos - lo
        rows = srt[has]
        vlo = np.take_along_axis(rows, lo[:, None], axis=1)[:, 0]
        vhi = np.take_along_axis(rows, hi[:, None], axis=1)[:, 0]
        out[i, has] = vlo + (vhi - vlo) * frac
    return out


def lag_features(df: DataFrame, cols: list[str], order_by: str, by: list[str],
                 lags: tuple[int, ...] = (1, 2, 3), fill: float = 0.0) -> DataFrame:
    """Lagged copies ``<col>_lag<k>`` of each column, ``fill`` where no earlier non-null value exists."""
    with_pos = series_positions(df, by, order_by, position="_pos")
    n = max(lags)

    def build(w: Window) -> dict[str, Column]:
        return {f"{c}_lag{k}": F.coalesce(F.lag(c, k).over(w), F.lit(fill))
                for c in cols for k in lags}

    return trailing_window(with_pos, by, "_pos", n, build).drop("_pos")


def histogram(df: DataFrame, value: str, by: list[str], bins: int = 10,
              bin_col: str = "bin", count_col: str = "count") -> DataFrame:
    """Equal-width bin counts per group, last bin closed, empty bins included.

    A constant group spans ``value - 0.5`` to ``value + 0.5`` and lands in the
    middle bin. Two aggregates: the per-group range, then the per-bin counts.
    """
    vals = df.filter(F.col(value).isNotNull()).select(*by, value)
    rng = vals.groupBy(*by).agg(F.min(value).alias("_lo0"), F.max(value).alias("_hi0"))
    rng = rng.select(
        *by,
        F.when(F.col("_lo0") < F.col("_hi0"), F.col("_lo0")).otherwise(F.col("_lo0") - 0.5).alias("_lo"),
        F.when(F.col("_lo0") < F.col("_hi0"), F.col("_hi0")).otherwise(F.col("_hi0") + 0.5).alias("_hi"),
        (F.col("_lo0") == F.col("_hi0")).alias("_const"),
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    binned = (vals.join(rng, by)
              .withColumn(bin_col, F.when(F.col("_const"), F.lit(bins // 2))
                          .otherwise(F.least(F.lit(bins - 1), F.floor((F.col(value) - F.col("_lo")) / width).cast("int"))))
              .groupBy(*by, bin_col).agg(F.count(F.lit(1)).alias(count_col)))
    grid = rng.withColumn(bin_col, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return (grid.join(binned, [*by, bin_col], "left")
            .select(*by, F.col(bin_col).cast("int").alias(bin_col),
                    (F.col("_lo") + F.col(bin_col) * width).alias("lower"),
                    F.when(F.col(bin_col) == bins - 1, F.col("_hi"))
                    .otherwise(F.col("_lo") + (F.col(bin_col) + 1) * width).alias("upper"),
                    F.coalesce(F.col(count_col), F.lit(0)).cast("long").alias(count_col)))


def running_totals(df: DataFrame, by: list[str], order_by: str, cols: list[str], block: Column,
                   descending: bool = False, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``cols`` within each group, in ``order_by`` order.

    ``block`` must be monotone in ``order_by`` (non-decreasing when ascending,
    non-increasing when descending). Totals per (group, block) are prefix-summed
    on that small table and added to a running sum inside each block, so no
    task holds a whole group. Rows with equal ``order_by`` are summed in an
    arbitrary order; callers pass one row per distinct value.
    """
    key = -block if descending else block
    with_block = df.withColumn("_blk", key)
    totals = with_block.groupBy(*by, "_blk").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    before = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*by, "_blk", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}")
                                           for c in cols])
    order = F.col(order_by).desc() if descending else F.col(order_by).asc()
    inside = Window.partitionBy(*by, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = with_block.join(offsets, [*by, "_blk"])
    out = out.withColumns({f"{c}{suffix}": F.col(f"_o_{c}") + F.sum(c).over(inside) for c in cols})
    return out.drop("_blk", *[f"_o_{c}" for c in cols])
