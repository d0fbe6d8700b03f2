"""Foreign keys between many tables: what goes, and what is emptied, when parents are missing.

References are declared as data. Tables are visited with parents before children, so
one pass over each reference is enough, however long the chain of deletions is.
"""

from __future__ import annotations

from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Why a row is removed; null for rows that stay.
REMOVED = "removed_for"
#: The references of a row that were emptied.
EMPTIED = "emptied"


@dataclass(frozen=True)
class Reference:
    """``columns`` of ``child`` hold the ``key`` of a row of ``parent``. Children go with their parent if ``cascade``."""

    child: str
    columns: tuple[str, ...]
    parent: str
    key: tuple[str, ...]
    cascade: bool = False


def _dangling(df: DataFrame, ref: Reference, parents: DataFrame, orphans: bool) -> DataFrame:
    """Add ``_dangling``: the reference is complete, and its parent is removed (or was never there, for ``orphans``)."""
    names = [f"_key{i}" for i in range(len(ref.key))]
    alive = parents.groupBy(*[F.col(k).alias(n) for k, n in zip(ref.key, names)]).agg(F.bool_or(F.col(REMOVED).isNull()).alias("_alive"))
    same, filled = F.lit(True), F.lit(True)
    for c, n in zip(ref.columns, names):
        same, filled = same & (F.col(c) == F.col(n)), filled & F.col(c).isNotNull()
    return df.join(alive, same, "left").withColumn("_dangling", filled & ~F.coalesce("_alive", F.lit(not orphans))).drop("_alive", *names)


def settle(tables: dict[str, DataFrame], references: list[Reference], orphans: bool = False) -> dict[str, DataFrame]:
    """Follow the references of rows that are marked as removed, and return all tables with the columns ``removed_for`` and ``emptied``.

    A table may come with a column ``removed_for`` that says why rows are removed.
    Children of removed rows are removed too (for the first column of the
    reference) or lose the reference. With ``orphans``, parents that never existed
    count as removed. Incomplete references are left alone.
    """
    cascades = {name: [r for r in references if r.child == name and r.cascade] for name in tables}
    out: dict[str, DataFrame] = {}
    for name in TopologicalSorter({name: {r.parent for r in refs} for name, refs in cascades.items()}).static_order():
        df = tables[name]
        if REMOVED not in df.columns:
            df = df.withColumn(REMOVED, F.lit(None).cast("string"))
        for ref in cascades[name]:
            df = _dangling(df, ref, out[ref.parent], orphans)
            df = df.withColumn(REMOVED, F.coalesce(REMOVED, F.when(F.col("_dangling"), ref.columns[0]))).drop("_dangling")
        out[name] = df
    survivors = dict(out)
    for name, df in survivors.items():
        df = df.withColumn(EMPTIED, F.array().cast("array<string>"))
        for ref in references:
            if ref.child == name and not ref.cascade:
                df = _dangling(df, ref, survivors[ref.parent], orphans)
                hit = F.col("_dangling") & F.col(REMOVED).isNull()
                df = df.withColumns({c: F.when(~hit, F.col(c)) for c in ref.columns}
                                    | {EMPTIED: F.when(hit, F.array_append(EMPTIED, F.lit(ref.columns[0]))).otherwise(F.col(EMPTIED))}).drop("_dangling")
        out[name] = df
    return out
