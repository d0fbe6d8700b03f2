"""Prepare a document table for training: filter, clean, deduplicate, decontaminate and encode it.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder of tables)
and works on all documents that the step before it kept. The first four return
the columns of ``documents``; the last adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.bpe import encode_texts
from kestrel.llm.contamination import find_contamination
from kestrel.llm.jaccard import similar_documents
from kestrel.llm.language import UNKNOWN, has_letter, predict_language, train_network
from kestrel.llm.lines import remove_boilerplate
from kestrel.llm.shared import stored


def free_name(docs: DataFrame, name: str) -> str:
    """A column name that the table does not have yet."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def fill_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give documents without a language the predicted one; texts that are null or have no letter go.

    Known languages stay as they are. Where no document has one, there is nothing
    to learn from, and all languages stay null.
    """
    language = free_name(docs, "found_language")
    network = train_network(docs, "doc_id", "text", "lang")
    told = predict_language(docs.filter(has_letter(F.col("text"))), network, language=language, score=free_name(docs, "language_score"))
    found = F.when(F.col(language) != UNKNOWN, F.col(language))
    return told.withColumn("lang", F.coalesce("lang", found)).select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that many pages of a source repeat, and count the characters anew.

    All rows stay, repeated ones and null texts too.
    """
    return remove_boilerplate(docs, removed=free_name(docs, "lines_removed")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest id.

    Ids may repeat, so rows are told apart by a hash of all their columns. Of
    rows that are equal throughout, one stays.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    groups = similar_documents(keyed, key).groupBy(key).agg(F.min("component_id").alias("component_id"), F.count("*").alias("copies"))
    ids = keyed.groupBy(key).agg(F.min("doc_id").alias("doc_id"))
    rows = stored(groups.join(ids, key), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)).alias("first")
    chosen = stored(rows.groupBy("component_id").agg(first).select(f"first.{key}"), "chosen")
    dropped = rows.join(chosen, key, "left_anti").select(key)
    repeated = stored(rows.filter("copies > 1").join(chosen, key, "left_semi").select(key), "repeated")
    single = keyed.join(stored(dropped.union(repeated), "dropped"), key, "left_anti")
    once = keyed.join(repeated, key, "left_semi").dropDuplicates([key])
    return single.union(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages.

    Rows are told apart by a hash of all their columns, so null and repeated ids
    neither save a document nor drop another one. Null texts stay.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    found = find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key=key).filter("contaminated").select(key).distinct()
    return keyed.join(stored(found, "contaminated"), key, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text; null texts have none, and an older column ``token_ids`` is replaced."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", fill_languages),
    ("lines", clean_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
