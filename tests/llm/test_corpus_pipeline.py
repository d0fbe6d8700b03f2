"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string"


def test_missing_languages_are_predicted(spark):
    rng = random.Random(5)
    parts = {"xx": ["kado", "mire", "tolu", "bena"], "yy": ["schra", "wunft", "gelb", "zorp"]}
    true = {i: ("xx", "yy")[i % 2] for i in range(120)}
    rows = [(i, " ".join(rng.choice(parts[c]) for _ in range(30)), c if i < 100 else None) for i, c in true.items()]
    rows += [(200, "12 34!", "xx"), (201, None, "xx"), (202, "kado mire tolu", "yy")]
    found = corpus_pipeline.fill_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert found.columns == ["doc_id", "text", "lang"]
    assert {r.doc_id: r.lang for r in found.collect()} == true | {202: "yy"}


def test_documents_stay_where_no_language_is_known(spark):
    rows = [(1, "kado mire", None), (2, "12 34!", None), (3, None, None)]
    found = corpus_pipeline.fill_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert [tuple(r) for r in found.collect()] == [rows[0]]


def test_one_row_of_every_group_stays(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join([*words, "x"]), " ".join(reversed(words))
    rows = [(5, text, "xx"), (5, text, "xx"), (5, text, "yy"), (7, near, "xx"), (8, other, "xx"), (7, "alone " * 9, "xx"), (9, other, "xx"), (9, other, "xx")]
    found = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert sorted((r.doc_id, r.text) for r in found.collect()) == [(5, text), (7, "alone " * 9), (8, other)]


def test_contaminated_rows_go_whatever_their_ids_and_columns(spark, tmp_path):
    item = " ".join(f"q{i}" for i in range(20))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, item, "mine"), (1, item, "mine"), (1, "clean words only", "mine"), (2, None, "mine"), (3, f"and {item}", None)]
    found = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string, row_key string"), str(tmp_path))
    assert sorted(map(tuple, found.collect())) == [(1, "clean words only", "mine"), (2, None, "mine")]


def test_callers_columns_keep_their_values(spark):
    docs = spark.createDataFrame([(1, "kado mire", "a", "b", "c")], "doc_id long, text string, lang string, found_language string, row_key string")
    for stage in (corpus_pipeline.fill_languages, corpus_pipeline.drop_near_duplicates):
        assert [tuple(r) for r in stage(spark, docs, "").collect()] == [(1, "kado mire", "a", "b", "c")]
