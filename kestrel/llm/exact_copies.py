"""Find exact copies of whole texts with an extendible-hash index in the shared folder.

1.  Texts are hashed to 64 bits. The directory starts as one bucket that holds all
    hashes. Buckets with too many bytes are split by one more leading bit, and the
    directory doubles whenever a split needs a bit that it does not have yet.
2.  Every task collapses the copies among its own rows, so a text that fills a third
    of the table is sent on once per block, not once per row.
3.  The owner of a bucket, which is a range of hashes, reads its entries in hash order.
    Entries of one hash are chained, and only texts that agree byte by byte are one.
    The chains are the index: Parquet files with one row per distinct text.
4.  Rows look up their text in the index. Texts with very many copies are few, so
    their index rows are repeated and the rows dealt out among them.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kestrel.llm.shared import stored
from kestrel.llm.text_arrays import text_blocks
from kestrel.session import ship_package

#: Bytes of text in a bucket before it is split.
BUCKET_BYTES = 64 << 20
#: Buckets are told apart by so many leading bits of the hash at most. What is still too full then holds copies mostly.
MAX_DEPTH = 20
#: Characters of text whose copies a task collapses at once.
BLOCK_CHARS = 32 << 20
#: A text that makes up more than this share of all rows is looked up in several parts.
HOT_SHARE = 0.001


def grow_directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bucket of every hash prefix, given the bytes under each of 2**n prefixes.

    The directory doubles as long as a bucket of full depth is overfull. Only the
    overfull ones are split; the others are then named by two slots each.
    """
    directory, depth = np.zeros(1, np.int64), 0
    while 1 << depth < len(loads):
        held = np.bincount(directory, loads.reshape(1 << depth, -1).sum(axis=1))
        overfull = (held > capacity)[directory]
        if not overfull.any():
            break
        directory, depth = np.repeat(directory, 2), depth + 1
        upper = np.flatnonzero(overfull) * 2 + 1
        directory[upper] = len(held) + np.arange(len(upper))
    return directory


def _prefix(depth: int):
    """The leading bits of the column ``hash``."""
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def _directory(rows: DataFrame, capacity: int) -> np.ndarray:
    """Add up the bytes per hash prefix and grow the directory; the prefixes collected follow the bytes, not the rows."""
    loads = stored(rows.groupBy(_prefix(MAX_DEPTH).alias("prefix")).agg(F.sum(F.octet_length("text") + 1).alias("bytes")), "hash-loads")
    total = loads.agg(F.sum("bytes")).first()[0] or 0
    depth = min(MAX_DEPTH, max(0, int(8 * total / capacity)).bit_length())
    sums = loads.groupBy(F.shiftright("prefix", MAX_DEPTH - depth).alias("prefix")).agg(F.sum("bytes").alias("bytes")).toArrow()
    held = np.zeros(1 << depth, np.int64)
    held[sums["prefix"].to_numpy()] = sums["bytes"].to_numpy()
    return grow_directory(held, capacity)


def collapse(block: pa.RecordBatch) -> pa.Table:
    """One row per distinct text of the block: its hash, largest id and number of rows."""
    table = pa.table({n: block.column(n) for n in ("hash", "text", "id")})
    found = table.group_by(["hash", "text"]).aggregate([("id", "max"), ("id", "count", pc.CountOptions(mode="all"))])
    return found.select(["hash", "text", "id_max", "id_count"]).rename_columns(["hash", "text", "id", "copies"])


def chains(entries):
    """Chain entries that come in hash order; yield a list of [text, largest id, rows] per hash."""
    last, chain = None, []
    for code, text, top, copies in entries:
        if code != last and chain:
            yield chain
            chain = []
        last = code
        for link in chain:
            if link[0] == text:
                link[1] = top if link[1] is None or (top is not None and top > link[1]) else link[1]
                link[2] += copies
                break
        else:
            chain.append([text, top, copies])
    if chain:
        yield chain


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = BUCKET_BYTES) -> DataFrame:
    """Write the index of all texts and return it: text_sha256, keep_id (the largest key) and group_size."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    directory = _directory(rows, capacity)
    buckets = spark.sparkContext.broadcast(directory)
    depth = len(directory).bit_length() - 1
    id_type = rows.schema["id"].dataType

    def enter(batches):
        for block in text_blocks(batches, "text", BLOCK_CHARS):
            entries = collapse(block)
            slot = entries["hash"].to_numpy().view(np.uint64) >> np.uint64(64 - depth) if depth else np.zeros(len(entries), np.uint64)
            yield from entries.append_column("bucket", pa.array(buckets.value[slot.astype(np.int64)])).combine_chunks().to_batches()

    def own(batches):
        def entries():
            for batch in batches:
                yield from zip(*(batch.column(n).to_pylist() for n in ("hash", "text", "id", "copies")))

        found = []
        for chain in chains(entries()):
            found += [(hashlib.sha256(t.encode()).hexdigest(), top, n) for t, top, n in chain]
            if len(found) >= 10_000:
                yield _index_rows(found, own_schema)
                found = []
        if found:
            yield _index_rows(found, own_schema)

    index_type = T.StructType([T.StructField("text_sha256", T.StringType()), T.StructField("keep_id", id_type), T.StructField("group_size", T.LongType())])
    own_schema = to_arrow_schema(index_type)
    entry_type = T.StructType([T.StructField("hash", T.LongType()), T.StructField("text", T.StringType()), T.StructField("id", id_type),
                               T.StructField("copies", T.LongType()), T.StructField("bucket", T.LongType())])
    owned = rows.mapInArrow(enter, entry_type).repartition("bucket").sortWithinPartitions("bucket", "hash")
    return stored(owned.mapInArrow(own, index_type), "text-index")


def _index_rows(found: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = BUCKET_BYTES) -> DataFrame:
    """Return for every row the key of the copy that stays: key, keep_id, group_size, kept and text_sha256.

    Texts are compared unchanged, and null counts as an empty text. Of equal texts
    the row with the largest key stays; a null key is smaller than all others. Of rows
    that agree in key and text, one stays. No row goes missing: rows to drop have
    ``kept`` false. Other columns are ignored, and an empty table gives an empty result.
    """
    index = build_index(docs, key, text, capacity)
    total = index.agg(F.sum("group_size")).first()[0] or 0
    part = max(1, int(total * HOT_SHARE))
    parts = F.ceil(F.col("group_size") / part).cast("int")
    hot = index.filter(F.col("group_size") > part).select("text_sha256", parts.alias("parts"))  # 1 / HOT_SHARE texts at most
    digest = F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)
    rows = docs.select(F.col(key).alias("id"), digest.alias("text_sha256")).groupBy("id", "text_sha256").agg(F.count("*").alias("rows"))
    rows = rows.join(F.broadcast(hot), "text_sha256", "left").withColumn("part", F.coalesce(F.pmod(F.hash("id"), "parts"), F.lit(0)))
    spread = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.when(F.col("group_size") > part, parts - 1).otherwise(0))))
    found = rows.join(spread, ["text_sha256", "part"]).withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    kept = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)
    return found.select(F.col("id").alias(key), "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
