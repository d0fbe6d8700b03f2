"""Centroid clustering against plain Python integers, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from kestrel.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string"


def brute_force(rows, k, rounds, components):
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
              if v is not None and len(v) == components and all(x is not None and math.isfinite(x) for x in v)]
    places = [v for _, v in sorted(usable, key=lambda r: (hashlib.sha256(f"2:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(places)) for _, v in usable]

    for _ in range(rounds):
        at = assign()
        for j in range(len(places)):
            mine = [v for (_, v), (_, c) in zip(usable, at) if c == j]
            if mine:
                places[j] = [sum(x) // len(mine) for x in zip(*mine)]
    return sorted(((i, c, d) for (i, _), (d, c) in zip(usable, assign())), key=str), places


def test_clusters_equal_plain_integers(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist() if i % 2 else rng.normal(0, 2, 4).tolist(), "clash", "clash") for i in range(300)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0], "", "") for i in range(400, 500)]  # a third of the rows are equal
    rows += [(600, None, "", ""), (601, [], "", ""), (602, [1.0, None, 1.0, 1.0], "", ""), (603, [1.0, math.nan, 1.0, 1.0], "", ""),
             (604, [math.inf, 0.0, 0.0, 0.0], "", ""), (605, [1.0, 2.0], "", ""), (606, [-5e5, 5e5, 5e5, -5e5], "", ""),
             (7, [0.5, 0.5, 0.5, 0.5], "", ""), (None, [0.1, 0.2, 0.3, 0.4], "", "")]
    frame = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for k, rounds in ((12, 5), (1, 2), (1000, 1)):
        found, places = centroids.cluster_vectors(frame, k=k, rounds=rounds, components=4)
        expected, expected_places = brute_force(rows, k, rounds, 4)
        assert places.tolist() == expected_places
        assert sorted((tuple(r) for r in found.collect()), key=str) == expected


def test_no_vectors_give_no_clusters(spark):
    found, places = centroids.cluster_vectors(spark.createDataFrame([(1, None, "", "")], SCHEMA))
    assert found.count() == 0 and len(places) == 0


def test_search_finds_ties_at_exactly_twice_the_distance():
    # The vector lies midway between both centroids, so the smaller number wins from either start.
    for places in ([[4], [0]], [[0], [4]]):
        at, distance = centroids.OrchardSearch(np.array(places)).nearest(np.array([[2]]))
        assert (at.tolist(), distance.tolist()) == ([0], [4])
