"""Checks of table rows by declared rules, with the broken rules beside each row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROKEN = "broken_rules"


@dataclass(frozen=True)
class RowRule:
    """A rule on single rows; ``breaks`` gives the condition of a broken rule, and null breaks none."""

    name: str
    breaks: Callable[[], Column]


def allowed_values(column: str, values: list[str], name: str = "not_allowed") -> RowRule:
    """The column holds one of ``values``, whatever the case."""
    return RowRule(name, lambda: ~F.lower(column).isin([v.lower() for v in values]))


def fits_decimal(column: str, precision: int, scale: int, name: str = "precision") -> RowRule:
    """The column's value fits decimal(precision, scale) exactly."""
    return RowRule(name, lambda: (F.col(column) != F.round(column, scale)) | (F.abs(column) >= 10 ** (precision - scale)))


def check_rows(df: DataFrame, unique: list[str] | None = None, rules: list[RowRule] | None = None, duplicate: str = "duplicate_key") -> DataFrame:
    """Add ``broken_rules``, the names of the rules that a row breaks.

    ``unique`` names the columns of a key that only one row may have; rows with
    a null in it break no rule.
    """
    found = [F.when(rule.breaks(), rule.name) for rule in rules or []]
    if unique:
        names = [f"_key{i}" for i in range(len(unique))]
        twice = df.groupBy(*[F.col(c).alias(n) for c, n in zip(unique, names)]).count().filter("count > 1").drop("count").withColumn("_twice", F.lit(True))
        same = F.lit(True)
        for c, n in zip(unique, names):
            same = same & (F.col(c) == F.col(n))
        df = df.join(twice, same, "left").drop(*names)
        found.insert(0, F.when(F.col("_twice"), duplicate))
    return df.withColumn(BROKEN, F.array_compact(F.array(*found))).drop("_twice")


def violations(checked: DataFrame, table: str, row_key: Column) -> DataFrame:
    """One row per broken rule and key, with the number of rows: table_name, rule, row_key, rows."""
    return (checked.select(F.lit(table).alias("table_name"), F.explode(BROKEN).alias("rule"), row_key.alias("row_key"))
            .groupBy("table_name", "rule", "row_key").agg(F.count("*").alias("rows")))
