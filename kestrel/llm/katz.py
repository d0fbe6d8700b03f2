"""Score texts with a Katz backoff model of word pairs and words.

A word pair that training has seen gets its Good-Turing discounted share of what
follows its first word. What the discounts free goes to the other followers, in
proportion to their own shares, by a backoff weight that makes the sum exactly
one. Single words are discounted in the same way, and what that frees is the
probability of meeting a word that training has not seen, which is one event.

All words and all pairs of the training texts are counted and stored in two
tables. The table of pairs has one row for each bucket, with compressed arrays.
The most frequent words are numbered by falling frequency, which makes these
arrays small; every other word keeps its hash. Texts are scored by sending their
pairs to the buckets. Tasks hold the most frequent words and pairs themselves, so
these don't gather in one task; this doesn't change a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.shared import held_out, stored
from kestrel.llm.text_arrays import SPACE_SEPARATED, hashed_words, mix, text_blocks
from kestrel.session import ship_package

#: Counts up to this are discounted.
DISCOUNTED = 5
#: At most so many words are numbered. Tasks hold the pairs that make up more than one in so many tokens.
FREQUENT = 1 << 19
#: Training tokens for each bucket of pairs.
BUCKET_TOKENS = 1 << 19
#: Pairs that begin with one of so many most frequent words are dealt out by both words, others by the first.
SPREAD = 1 << 16
BLOCK_BYTES = 8_000_000
#: Words are named by hashes below 0, and numbered from 1. The start of a text is number 0; its end counts as a word.
SIGN, START, END = -(1 << 63), -1, -2


def good_turing(counts_of_counts: np.ndarray) -> np.ndarray:
    """Discount factors for counts 0 to ``DISCOUNTED`` (index 0 is unused), from how many events occur r times.

    Where the estimate is undefined or out of range, half a count is taken off instead.
    """
    n = np.zeros(DISCOUNTED + 2)
    n[:len(counts_of_counts)] = counts_of_counts[:DISCOUNTED + 2]
    r = np.arange(DISCOUNTED + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        tail = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    plain = 1 - 0.5 / np.maximum(r, 1)
    return np.where(np.isfinite(factor) & (factor > 0) & (factor < 1), factor, plain)


class Katz(NamedTuple):
    """A fitted model.

    ``words`` is a stored table: word (its name), c (its count; null for the start
    of a text), gain (log10 of its share over that of an unseen word), weight
    (log10 of its backoff weight) and change (what a seen pair that begins with it
    adds instead). ``pairs`` is the stored table of pair counts. ``numbered`` has
    the names of the numbered words, which occur ``least`` times or more, and
    ``factors`` the discounts of pairs.
    """

    words: DataFrame
    pairs: DataFrame
    numbered: np.ndarray
    least: int
    factors: np.ndarray
    buckets: int
    train_tokens: int
    vocabulary: int
    log_unknown: float


def named_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Names of all words of the texts, ends included, and the text bounds.

    Few texts are hashed at once, as that takes several numbers for every byte.
    """
    parts = [hashed_words(part.column("text"), SPACE_SEPARATED) for part in text_blocks([pa.record_batch([column], ["text"])], "text")]
    words = np.concatenate([words for words, _ in parts])
    bounds = np.cumsum(np.concatenate([[0], *[np.diff(bounds) for _, bounds in parts]]))
    return np.insert(words.view(np.int64) | SIGN, bounds[1:], END), bounds + np.arange(len(bounds))


class Numbers:
    """Finds the numbers of named words."""

    def __init__(self, numbered: np.ndarray):
        self.order = np.argsort(numbered)
        self.names = numbered[self.order]

    def pairs(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct words of the texts in order, every pair of neighbouring words, and the text bounds.

        Words are numbers, or names where they have none. A pair is one whole number (see ``_split``), which sorts
        much faster than two columns and in the same order.
        """
        names, bounds = named_words(column)
        coded = pa.array(names).dictionary_encode()
        distinct = coded.dictionary.to_numpy()
        place = np.minimum(np.searchsorted(self.names, distinct), len(self.names) - 1)
        found = np.where(self.names[place] == distinct, self.order[place], distinct)
        words, rank = np.unique(np.append(found, 0), return_inverse=True)
        word = rank[coded.indices.to_numpy()]
        context = np.roll(word, 1)
        context[bounds[:-1]] = rank[-1]
        return words, context * len(words) + word, bounds


def _split(pairs: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second words of the pairs that ``Numbers.pairs`` returns."""
    context, word = np.divmod(pairs, len(words))
    return words[context], words[word]


def _hash(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(context.view(np.uint64)) + word.view(np.uint64))


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers place by place, as most upper bytes are alike."""
    return pa.compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


def _unpacked(rows: pa.RecordBatch | pa.Table, third: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for size, *columns in zip(*[rows.column(c).to_pylist() for c in ("size", "context", "word", third)]):
        if size:
            yield tuple(_unpack(c, size) for c in columns)


def _joined(lists: Iterator[tuple[np.ndarray, ...]], most: int = 1 << 17) -> Iterator[tuple[np.ndarray, ...]]:
    """Join short lists of pairs, so that they are handled together; joined ones have at most so many pairs."""
    waiting, size = [], 0
    for columns in lists:
        if waiting and size + len(columns[0]) > most:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting, size = [], 0
        waiting.append(columns)
        size += len(columns[0])
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def _bucket_rows(buckets: int, context: np.ndarray, word: np.ndarray, third: np.ndarray) -> list[list]:
    """Deal pairs out to buckets: lists of bucket, size and three compressed arrays. Pairs keep their order, and sorted ones compress best."""
    bucket = (_hash(context, np.where((context >= 0) & (context < SPREAD), word, 0)) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket, columns = bucket[order], [x[order] for x in (context, word, third)]
    cuts = [*np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])).tolist(), len(bucket)]
    return [bucket[cuts[:-1]].tolist(), np.diff(cuts).tolist(), *[[_pack(x[a:b]) for a, b in zip(cuts, cuts[1:])] for x in columns]]


def _summed(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add up the counts of equal pairs, in the order of their words."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    first = np.flatnonzero(np.concatenate([[True], (context[1:] != context[:-1]) | (word[1:] != word[:-1])]))
    return context[first], word[first], np.add.reduceat(n[order], first)


def count_words(texts: DataFrame) -> DataFrame:
    """Count every word in column text: word, c."""
    def count(batches):
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            counts = pa.array(named_words(block.column("text"))[0]).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], names=["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("c"))


def frequent_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Names and counts by number: the start of a text, then at most ``FREQUENT`` words by falling count."""
    levels = words.groupBy(F.floor(F.log2("c") * 8).alias("level")).agg(F.count("*").alias("n"), F.min("c").alias("least"))
    levels = sorted(levels.collect(), reverse=True)  # a few hundred at most
    fitting = int(np.searchsorted(np.cumsum([r.n for r in levels]), FREQUENT, side="right"))
    if not fitting:
        return np.array([START]), np.zeros(1, np.int64)
    found = words.filter(F.col("c") >= levels[fitting - 1].least).toArrow()
    word, c = found["word"].to_numpy(), found["c"].to_numpy()
    order = np.lexsort((word, -c))
    return np.concatenate([[START], word[order]]), np.concatenate([[0], c[order]])


def count_pairs(texts: DataFrame, numbered: np.ndarray, buckets: int) -> DataFrame:
    """Count every pair of neighbouring words in column text.

    Returns a row for each bucket: bucket, size, context, word and n (compressed
    arrays), and rare (how many of its pairs occur 0, 1, 2, ... times).
    """
    shared = texts.sparkSession.sparkContext.broadcast(numbered)

    def count(batches):
        numbers = Numbers(shared.value)
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            words, pairs, _ = numbers.pairs(block.column("text"))
            pairs, n = np.unique(pairs, return_counts=True)
            rows = _bucket_rows(buckets, *_split(pairs, words), n)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], names=["bucket", "size", "context", "word", "n"])

    def add(rows: pa.Table) -> pa.Table:
        context, word, n = _summed(*map(np.concatenate, zip(*_unpacked(rows, "n"))))
        rare = np.bincount(np.minimum(n, DISCOUNTED + 2), minlength=DISCOUNTED + 3)
        return pa.table({"bucket": rows["bucket"][:1], "size": [len(n)], "context": [_pack(context)], "word": [_pack(word)], "n": [_pack(n)], "rare": [rare.tolist()]})

    columns = "bucket long, size long, context binary, word binary, n binary"
    return texts.mapInArrow(count, columns).groupBy("bucket").applyInArrow(add, f"{columns}, rare array<long>")


def _discounted(count: str, factors: np.ndarray) -> Column:
    return F.col(count) * F.element_at(F.array(*[F.lit(float(x)) for x in factors[1:]], F.lit(1.0)), F.least(F.col(count), F.lit(DISCOUNTED + 1)).cast("int"))


def _parts(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * np.append(factors, 1.0)[np.minimum(n, DISCOUNTED + 1)]


def _context_sums(pairs: DataFrame, single: DataFrame, numbered: np.ndarray, shares: np.ndarray, factors: np.ndarray) -> DataFrame:
    """For every word that others follow: context, total, part_sum (of the discounted counts) and seen (the followers' own shares)."""
    shared = pairs.sparkSession.sparkContext.broadcast((numbered, shares))

    def name(codes):
        return np.where(codes >= 0, shared.value[0][np.maximum(codes, 0)], codes)

    def sums(batches):
        for batch in batches:
            for context, word, n in _unpacked(batch, "n"):
                first = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
                own = np.where(word >= 0, shared.value[1][np.maximum(word, 0)], 0.0)
                yield pa.RecordBatch.from_arrays([pa.array(name(context[first])), *[pa.array(np.add.reduceat(x, first)) for x in (n, _parts(n, factors), own)]],
                                                 names=["context", "total", "part_sum", "seen"])

    def other_followers(batches):
        for batch in batches:
            for context, word, _ in _unpacked(batch, "n"):
                yield pa.RecordBatch.from_arrays([pa.array(name(context[word < 0])), pa.array(word[word < 0])], names=["context", "word"])

    others = pairs.mapInArrow(other_followers, "context long, word long").join(single, "word").select("context", F.lit(0).cast("long"), F.lit(0.0), "share")
    return pairs.mapInArrow(sums, "context long, total long, part_sum double, seen double").union(others).groupBy("context").agg(
        *[F.sum(c).alias(c) for c in ("total", "part_sum", "seen")])


def train_katz(texts: DataFrame) -> Katz:
    """Fit the model on all ``texts`` (column text; null is an empty text)."""
    ship_package(texts.sparkSession)
    texts = texts.select(F.col("text").cast("string").alias("text"))
    words = stored(count_words(texts), "word-counts")
    total, vocabulary, *rare = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), *[F.count(F.when(F.col("c") == r, 1)) for r in range(1, DISCOUNTED + 2)]).first()
    of_words = good_turing(np.array([0, *rare]))
    # Of words as of followers, at least half a count stays free for those that training has not seen.
    kept = total - sum(n * r * (1 - of_words[r]) for r, n in enumerate(rare[:DISCOUNTED], 1))
    scale = min(1.0, (total - 0.5) / kept) if total else 1.0
    log_unknown = float(np.log10(1 - kept * scale / total)) if total else 0.0

    numbered, counts = frequent_words(words)
    buckets = total // BUCKET_TOKENS + 1
    pairs = stored(count_pairs(texts, numbered, buckets), "pair-counts")
    of_pairs = good_turing(np.array([0, *[x or 0 for x in pairs.agg(*[F.sum(F.col("rare")[r]) for r in range(1, DISCOUNTED + 2)]).first()]]))

    single = words.withColumn("share", _discounted("c", of_words) * F.lit(scale / max(total, 1)))
    contexts = _context_sums(pairs, single.select("word", "share"), numbered, _parts(counts, of_words) * scale / max(total, 1), of_pairs)
    contexts = contexts.withColumn("scale", F.least(F.lit(1.0), (F.col("total") - 0.5) / F.col("part_sum")) / F.col("total")).select("context", "scale", F.log10(
        (1 - F.col("part_sum") * F.col("scale")) / F.greatest(1 - F.col("seen"), F.lit(1e-12))).alias("weight"))
    terms = single.join(contexts, F.col("word") == F.col("context"), "full").select(
        F.coalesce("word", "context").alias("word"), "c", F.coalesce(F.log10("share") - log_unknown, F.lit(0.0)).alias("gain"),
        F.coalesce("weight", F.lit(0.0)).alias("weight"), F.coalesce(F.log10("scale") - F.col("weight") - log_unknown, F.lit(0.0)).alias("change"))
    return Katz(stored(terms, "katz-words"), pairs, numbered, int(counts[-1]) or 1 << 62, of_pairs, buckets, total, vocabulary, log_unknown)


def _frequent_pairs(model: Katz) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of numbered words that make up more than one in ``FREQUENT`` tokens: sorted keys and counts."""
    most, tokens = FREQUENT, model.train_tokens

    def find(batches):
        for batch in batches:
            for context, word, n in _unpacked(batch, "n"):
                kept = (n * most > tokens) & (context >= 0) & (word >= 0)
                yield pa.RecordBatch.from_arrays([pa.array((context << 32 | word)[kept]), pa.array(n[kept])], names=["pair", "n"])

    found = model.pairs.mapInArrow(find, "pair long, n long").toArrow()
    order = np.argsort(found["pair"].to_numpy())
    return found["pair"].to_numpy()[order], found["n"].to_numpy()[order]


def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of values in a sorted array, and whether they are there."""
    if not len(among):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return place, among[place] == values


def _filled(schema: pa.Schema, **columns) -> pa.Table:
    """A table with these columns, and nulls in the schema's others."""
    n = len(columns["row_id"])
    return pa.table([pa.nulls(n, f.type) if f.name not in columns else columns[f.name] if isinstance(columns[f.name], pa.Array) else pa.array(columns[f.name], f.type)
                     for f in schema], schema=schema)


def score_texts(docs: DataFrame, model: Katz, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text.

    Returns one row per document: the key, n_tokens (words and one end), n_known
    (tokens that training has seen), train_tokens, base_score (smoothed single
    word shares) and score (log10 probability under the model). A null or empty
    text is its end alone. Repeated rows stay, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found = model.words.filter((F.col("c") >= model.least) | (F.col("word") == START)).toArrow()
    place = Numbers(model.numbered)
    place = place.order[np.searchsorted(place.names, found["word"].to_numpy())]
    values = {c: np.zeros(len(model.numbered)) for c in ("c", "gain", "weight", "change")}
    for name, column in values.items():
        column[place] = found[name].fill_null(0).to_numpy()
    shared = spark.sparkContext.broadcast((model.numbered, values, *_frequent_pairs(model)))
    buckets, factors, unknown, log_unknown = model.buckets, model.factors, float(np.log10(0.1 / (model.train_tokens + 0.1 * (model.vocabulary + 1)))), model.log_unknown
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    # A row adds to its document's sums, or names a word without a number and how often what this word brings is to be added:
    # its weight each time it is there (n_known), its change where the pair that it begins is seen, its gain where the pair that it ends is not.
    parts = rows.select("row_id", "key", *[F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")], *[F.lit(0.0).alias(c) for c in ("base_score", "score")],
                        *[F.lit(0).cast("long").alias(c) for c in ("word", "gains", "changes")])
    schema = pa.schema([f.with_nullable(True) for f in parts.limit(0).toArrow().schema])
    columns = parts.schema
    for field in columns:
        field.nullable = True

    def describe(batches):
        numbered, value, frequent, times = shared.value
        numbers, seen = Numbers(numbered), np.log10(_parts(times, factors))
        for block in text_blocks(batches, "text", BLOCK_BYTES):
            words, pairs, bounds = numbers.pairs(block.column("text"))
            lengths, row_id = np.diff(bounds), block.column("row_id").to_numpy()
            order = np.argsort(pairs)
            context, word = _split(pairs[order], words)
            owner = np.repeat(np.arange(len(lengths)), lengths)[order]
            known, follows, w, x = word >= 0, context >= 0, np.maximum(word, 0), np.maximum(context, 0)
            at, near = _find(x << 32 | w, frequent)
            near &= known & follows
            score = np.where(known, value["gain"][w], 0) + np.where(follows, value["weight"][x], 0)
            score[near] += seen[at[near]] + value["change"][x[near]] - value["gain"][w[near]]
            total = lambda v: np.bincount(owner, v, len(lengths))
            sums = _filled(schema, row_id=row_id, key=block.column("key"), n_tokens=lengths, n_known=total(known).astype(np.int64),
                           base_score=total(np.where(known, np.log10(value["c"][w] * 10 + 1), 0)) + lengths * unknown, score=total(score) + lengths * log_unknown)
            # What is known here travels with the pairs, so that the texts are read once.
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(sums)
            lists = _bucket_rows(buckets, context[~near], word[~near], row_id[owner[~near]]) if not near.all() else [[]] * 5
            here = int(mix(row_id[:1].astype(np.uint64))[0] % np.uint64(buckets))
            yield pa.RecordBatch.from_arrays([pa.array([*x, y], kind) for x, y, kind in zip([*lists, [None] * len(lists[0])], [here, 0, None, None, None, sink.getvalue().to_pybytes()],
                                                                                            [pa.int64()] * 2 + [pa.binary()] * 4)],
                                             names=["bucket", "size", "context", "word", "row_id", "sums"])

    def look_up(texts: pa.Table, counts: pa.Table) -> pa.Table:
        value, results = shared.value[1], [schema.empty_table()]
        results += [pa.ipc.open_stream(x).read_all() for x in texts["sums"].drop_null().to_pylist()]
        pairs, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for context, word, n in _unpacked(counts, "n"):
            pairs = _hash(context, word)
            order = np.argsort(pairs)
            pairs, times = pairs[order], n[order]
        for context, word, row_id in _joined(_unpacked(texts, "row_id")):
            at, seen = _find(_hash(context, word), pairs)
            if seen.any():
                w, x = word[seen], context[seen]
                score = np.log10(_parts(times[at[seen]], factors)) - np.where(w >= 0, value["gain"][np.maximum(w, 0)], 0) + np.where(x >= 0, value["change"][np.maximum(x, 0)], 0)
                rows, owner = np.unique(row_id[seen], return_inverse=True)
                results.append(_filled(schema, row_id=rows, score=np.bincount(owner, score)))
            # Every word but an end begins a pair, so it is counted there.
            for names, away, counts in ((context, (context < 0) & seen, ("n_known", "changes")), (context, (context < 0) & ~seen, ("n_known",)),
                                        (word, (word < 0) & ~seen, ("gains",)), (word, word == END, ("n_known",))):
                if away.any():
                    owner, name, n = _summed(row_id[away], names[away], np.ones(int(away.sum()), np.int64))
                    results.append(_filled(schema, row_id=owner, word=name, **dict.fromkeys(counts, n)))
        return pa.concat_tables(results).combine_chunks()

    sent = rows.mapInArrow(describe, "bucket long, size long, context binary, word binary, row_id binary, sums binary")
    found = stored(sent.groupBy("bucket").cogroup(model.pairs.drop("rare").groupBy("bucket")).applyInArrow(look_up, columns), "text-scores")
    known, gains, changes = (F.coalesce(c, F.lit(0)) for c in ("n_known", "gains", "changes"))
    others = found.filter("word is not null").select("row_id", "word", known.alias("n_known"), gains.alias("gains"), changes.alias("changes")).join(model.words, "word").select(
        "row_id", F.lit(None).cast(columns["key"].dataType).alias("key"), F.lit(0).cast("long").alias("n_tokens"), "n_known",
        (F.col("n_known") * F.log10(F.col("c") * 10 + 1)).alias("base_score"),
        (F.col("gains") * F.col("gain") + F.col("n_known") * F.col("weight") + F.col("changes") * F.col("change")).alias("score"))
    return found.filter("word is null").select("row_id", "key", "n_tokens", "n_known", "base_score", "score").union(others).groupBy("row_id").agg(
        F.max("key").alias(key), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.sum("base_score").alias("base_score"), F.sum("score").alias("score")).drop("row_id")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a model of those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return score_texts(docs, train_katz(docs.filter(~held_out("doc_id", 10)))).withColumn("held_out", held_out("doc_id", 10))
