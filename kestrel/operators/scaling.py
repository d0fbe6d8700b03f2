"""Feature scaling fitted with one aggregate and applied with a join.

Statistics are computed by ``groupBy`` (partial aggregation on every task)
rather than a window over the group, so a large group never lands in one task.
``fit_on`` lets a caller fit on training rows and apply to all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _stats_join(df: DataFrame, stats: DataFrame, by: list[str] | None) -> DataFrame:
    if by:
        return df.join(stats, by, "left")
    # one row of global statistics: a size-one broadcast
    return df.crossJoin(F.broadcast(stats))


def minmax_scale(df: DataFrame, cols: list[str], by: list[str] | None = None,
                 fit_on: DataFrame | None = None) -> DataFrame:
    """``(x - min) / (max - min)`` per group over non-null values; 0 for a constant column; null stays null."""
    src = df if fit_on is None else fit_on
    keys = by or []
    stats = src.groupBy(*keys).agg(*[a for c in cols for a in (F.min(c).alias(f"_mn_{c}"), F.max(c).alias(f"_mx_{c}"))])
    out = _stats_join(df, stats, by)
    scaled: dict[str, Column] = {}
    for c in cols:
        mn, mx = F.col(f"_mn_{c}"), F.col(f"_mx_{c}")
        scaled[c] = F.when(F.col(c).isNull(), F.lit(None).cast("double")) \
            .when(mx == mn, F.lit(0.0)) \
            .otherwise((F.col(c) - mn) / (mx - mn))
    return out.withColumns(scaled).drop(*[f"_mn_{c}" for c in cols], *[f"_mx_{c}" for c in cols])


def standard_scale(df: DataFrame, cols: list[str], by: list[str] | None = None,
                   fit_on: DataFrame | None = None) -> DataFrame:
    """Z-score with the population deviation (a zero deviation divides by 1)."""
    src = df if fit_on is None else fit_on
    keys = by or []
    stats = src.groupBy(*keys).agg(*[a for c in cols for a in (F.avg(c).alias(f"_mu_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"))])
    out = _stats_join(df, stats, by)
    scaled = {}
    for c in cols:
        sd = F.col(f"_sd_{c}")
        scaled[c] = (F.col(c) - F.col(f"_mu_{c}")) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
    return out.withColumns(scaled).drop(*[f"_mu_{c}" for c in cols], *[f"_sd_{c}" for c in cols])
