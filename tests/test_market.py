"""Closed-form bids against brute-force vertex enumeration, and the settlement rule."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from kestrel.functions.market import clip01, optimal_bid, settle


def _vertex_optimum(rhs, spot, up_p, down_p):
    """Best objective over the vertices of {bid, down in [0,1], up in [-1,0], bid+up+down=rhs}."""
    best = None
    for fixed in itertools.product([0.0, 1.0, None], repeat=3):
        if sum(v is None for v in fixed) != 1:
            continue
        bid, up, down = fixed[0], (None if fixed[1] is None else fixed[1] - 1), fixed[2]
        known = [v for v in (bid, up, down) if v is not None]
        free = rhs - sum(known)
        vals = [bid, up, down]
        vals[[v is None for v in vals].index(True)] = free
        bid, up, down = vals
        if -1e-12 <= bid <= 1 + 1e-12 and -1 - 1e-12 <= up <= 1e-12 and -1e-12 <= down <= 1 + 1e-12:
            obj = bid * spot + up * up_p + down * down_p
            best = obj if best is None else max(best, obj)
    return best


def test_bid_table(spark):
    rows = [(50.0, 60.0, 40.0), (70.0, 60.0, 40.0), (30.0, 60.0, 40.0),
            (50.0, 40.0, 60.0), (50.0, 50.0, 50.0), (-10.0, 5.0, -20.0)]
    df = spark.createDataFrame(rows, "spot double, p_up double, p_down double")
    b = optimal_bid(F.lit(0.6), "spot", "p_up", "p_down")
    s = settle(b["bid"], F.lit(0.5), "spot", "p_up", "p_down")
    got = df.select(b["bid"].alias("bid"), b["up"].alias("up"), b["down"].alias("down"),
                    b["objective"].alias("obj"), s["revenue"].alias("rev")).collect()
    expected = [(0.6, 0, 0, 30, 24), (1, -0.4, 0, 46, 40), (0, 0, 0.6, 24, 20),
                (0.6, -1, 1, 50, 26), (0.6, 0, 0, 30, 25), (0.6, 0, 0, -6, -6.5)]
    for g, e in zip(got, expected):
        assert all(abs(a - b) < 1e-9 for a, b in zip(g, e)), (g, e)


def test_bid_is_optimal_against_vertices(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(3000):
        prices = [rnd.choice([rnd.uniform(-50, 100), 10.0, 20.0]) for _ in range(3)]
        rows.append((rnd.uniform(-1, 2), *prices))
    df = spark.createDataFrame(rows, "rhs double, spot double, p_up double, p_down double")
    b = optimal_bid("rhs", "spot", "p_up", "p_down")
    out = df.select("*", b["bid"].alias("bid"), b["up"].alias("up"), b["down"].alias("down"),
                    b["objective"].alias("obj")).collect()
    for r in out:
        assert abs(r.bid + r.up + r.down - r.rhs) < 1e-9
        assert abs(r.obj - _vertex_optimum(r.rhs, r.spot, r.p_up, r.p_down)) < 1e-7


def test_infeasible_and_clip(spark):
    df = spark.createDataFrame([(2.5,), (-1.5,), (None,)], "rhs double")
    b = optimal_bid("rhs", F.lit(1.0), F.lit(2.0), F.lit(0.0))
    out = df.select(b["feasible"].alias("ok"), b["bid"].alias("bid"), clip01("rhs").alias("c")).collect()
    assert [r.ok for r in out[:2]] == [False, False] and out[0].bid is None
    assert [r.c for r in out] == [1.0, 0.0, None]
