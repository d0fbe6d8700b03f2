"""The exact-copy index against a dictionary of texts, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np

from kestrel.llm import exact_copies

SCHEMA = "doc_id long, text string, keep_id string, hash string"


def expected(rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    out = Counter()
    for text, ids in groups.items():
        top = max((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        kept = 0
        for i in ids:
            stays = i == top and not kept
            kept += stays
            out[i, top, len(ids), stays, digest] += 1
    return out


def found(frame):
    return Counter(tuple(r) for r in frame.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect())


def test_copies_equal_a_dictionary_of_texts(spark):
    rows = [(i, f"text {i % 70}" if i % 3 else "hot", "clash", "clash") for i in range(1500)]
    rows += [(5000, None, "", ""), (5001, "", "", ""), (5002, " ", "", ""), (5003, "Text 1", "", ""), (5004, "long " * 300_000, "", ""),
             (5005, "long " * 300_000, "", ""), (7, "text 7", "", ""), (7, "text 7", "", ""), (None, "text 7", "", ""),
             (None, "only null", "", ""), (None, "only null", "", ""), (6000, "twice", "", ""), (6000, "twice", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(exact_copies.exact_copies(docs)) == expected(rows)
    assert found(exact_copies.exact_copies(docs, capacity=2_000)) == expected(rows)


def test_no_rows_give_no_rows(spark):
    assert exact_copies.exact_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_directory_splits_only_overfull_buckets():
    loads = np.array([9, 9, 1, 1, 1, 1, 1, 1])
    assert exact_copies.grow_directory(loads, 100).tolist() == [0]
    directory = exact_copies.grow_directory(loads, 10)
    assert len(directory) == 8 and np.bincount(directory, loads).max() <= 10
    assert len(set(directory[4:])) == 1 and directory[0] != directory[1]
    # What no bit can separate stays in one bucket.
    assert exact_copies.grow_directory(np.array([50, 0, 0, 0]), 10).tolist() == [0, 2, 1, 1]


def test_texts_of_one_hash_are_told_apart():
    entries = [(1, "a", 4, 2), (1, "b", 9, 1), (1, "a", 7, 3), (2, "a", None, 1), (2, "a", 3, 1)]
    assert list(exact_copies.chains(entries)) == [[["a", 7, 5], ["b", 9, 1]], [["a", 3, 2]]]
