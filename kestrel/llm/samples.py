"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> pd.DataFrame:
    """Collect about ``per_label`` rows of every label, drawn at random; all rows where there are fewer.

    One pass counts the labels and one reads the chosen rows, so what reaches
    the Spark driver is bounded by the number of labels and ``per_label``. Rows with
    a null label are left out. The draw depends on the rows' places in the table, not on their
    contents, so equal rows and null keys don't come all at once; the same files give the same sample.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen |= (F.col(label) == F.lit(value)) & (F.col("draw") < min(1.0, per_label / n))
    found = rows.withColumn("draw", F.rand(7)).filter(chosen).drop("draw").toArrow().to_pandas()
    return found.sort_values(list(dict.fromkeys([key, label, *found.columns])), kind="stable", ignore_index=True)
