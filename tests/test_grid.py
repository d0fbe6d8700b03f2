"""Grid label jobs against their SQL statements, and the binarise/prune rules on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel import jobs
from kestrel.operators.series import running_totals
from kestrel.plans import grid
from kestrel.plans import grid_sql as S
from kestrel.sources.tables import SCHEMAS

from compare import assert_same

SQL_CASES = {n[:-4].lower(): getattr(S, n) for n in dir(S) if n.endswith("_SQL")}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, name, which):
    root = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, root), root, SQL_CASES[name])


def test_threshold_and_pruning(spark):
    n = 1000
    rows = []
    for i in range(n):
        vals = {c: 0.0 for c in grid.LABELS}
        vals["gen_01"] = 1.0                                   # always on: dropped
        vals["gen_02"] = 0.98 if i < 11 else 0.979             # 1.1% on: kept (98.9% constant)
        vals["gen_03"] = None if i < 500 else 0.99             # null counts as 0: kept
        vals["gen_04"] = 1.0 if i < 10 else 0.0                # 99% constant: dropped
        rows.append((1, i, *[0.0] * 25, *[vals[c] for c in grid.LABELS]))
    df = spark.createDataFrame(rows, SCHEMAS["grid_scenarios"])
    info = {r.label: r for r in grid.near_constant_labels(df).collect()}
    assert info["gen_01"].dropped and info["gen_01"].top_value == 1
    assert not info["gen_02"].dropped and abs(info["gen_02"].share - 0.989) < 1e-12
    assert not info["gen_03"].dropped and info["gen_03"].top_value == 0
    assert info["gen_04"].dropped
    kept = {r.label for r in grid.kept_labels(df).collect()}
    assert kept == {"gen_02", "gen_03"}


def test_running_totals_match_cumsum(spark):
    df = spark.range(0, 3000).select((F.col("id") % 4).alias("g"), (F.col("id") / 7.0).alias("x"),
                                     F.lit(1).alias("one"))
    out = running_totals(df, ["g"], "x", ["one"], block=F.floor(F.col("x") / 10), descending=True).collect()
    for r in out:
        assert r.one_cum == sum(1 for i in range(3000) if i % 4 == r.g and i / 7.0 >= r.x)
