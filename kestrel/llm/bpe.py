"""Byte-pair encoding and decoding by batched merge rounds in numpy.

The symbols of many words lie in one flat array. Each round looks up every
neighbouring pair in a sorted table of pair keys by binary search, finds the
lowest rank of each word, and merges those pairs in all words at once. Words
without a known pair leave the array. The vocabulary, the merges and the text
rules come from a tokenizer file.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.pieces import distinct_pieces, gather_tokens
from kestrel.llm.text_arrays import text_blocks
from kestrel.session import ship_package

TEXT_BLOCK = 3_000_000
_NO_RANK = np.iinfo(np.int64).max


class MergeTable:
    """Encode words, given as symbol ids, with ranked merges."""

    def __init__(self, merges: list[tuple[int, int, int]], n_symbols: int):
        """``merges``: left symbol, right symbol and the symbol they make, in order of rank."""
        left, right, made = np.array(merges, dtype=np.int64).reshape(-1, 3).T
        self.width = n_symbols
        keys = left * n_symbols + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made[order]

    def encode(self, symbols: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words (``symbols`` cut at ``bounds``); return tokens and their n + 1 offsets."""
        n_words = len(bounds) - 1
        word = np.repeat(np.arange(n_words), np.diff(bounds))
        flat = symbols.astype(np.int64)
        done_words, done_tokens = [], []
        while len(flat):
            pairs = flat[:-1] * self.width + flat[1:]
            place = np.minimum(np.searchsorted(self.keys, pairs), max(len(self.keys) - 1, 0))
            known = (word[:-1] == word[1:]) & (self.keys[place] == pairs if len(self.keys) else False)
            rank = np.full(len(flat), _NO_RANK)
            rank[:-1][known] = self.ranks[place[known]]
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(starts, len(flat)))
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            settled = best == _NO_RANK
            done_words.append(word[settled])
            done_tokens.append(flat[settled])
            merge = ~settled & (rank == best)
            # Of overlapping equal pairs (a a a) every second one is merged, from the left.
            at = np.flatnonzero(merge)
            run = np.cumsum(np.concatenate([[True], np.diff(at) != 1])) - 1 if len(at) else at
            first = at[np.concatenate([[0], np.flatnonzero(np.diff(run)) + 1])] if len(at) else at
            at = at[(at - first[run]) % 2 == 0] if len(at) else at
            flat[at] = self.made[place[at]]
            keep = ~settled
            keep[at + 1] = False
            flat, word = flat[keep], word[keep]
        words = np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(words, kind="stable")
        counts = np.bincount(words, minlength=n_words)
        return np.concatenate([*done_tokens, np.zeros(0, np.int64)])[order], np.concatenate([[0], np.cumsum(counts)])


class BpeCodec:
    """Encode and decode texts by a BPE tokenizer file with word-end suffix and byte-level symbols."""

    def __init__(self, tokenizer_file: str, known_pieces: int = 400_000):
        from tokenizers import Tokenizer

        with open(tokenizer_file, encoding="utf-8") as f:
            described = json.load(f)
        vocab, self.suffix = described["model"]["vocab"], described["model"].get("end_of_word_suffix") or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in described["model"]["merges"]]
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.table = MergeTable([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], len(vocab))
        self.inner = {t: i for t, i in vocab.items() if len(t) == 1}
        self.final = {t[0]: i for t, i in vocab.items() if len(t) == 1 + len(self.suffix) and t.endswith(self.suffix)}
        self.special = special
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        names = np.empty(max([*vocab.values(), *special.values()]) + 1, dtype=object)
        for t, i in [*vocab.items(), *special.items()]:
            names[i] = t
        self.names = pa.array(names, pa.string())
        rules = Tokenizer.from_file(tokenizer_file)  # only its text rules are used: normal form and word split
        self.normal, self.split = rules.normalizer, rules.pre_tokenizer
        self.limit = known_pieces
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids, self.bounds = pa.array([], pa.string()), np.zeros(0, np.int64), np.zeros(1, np.int64)

    def words(self, piece: str) -> Iterator[str | int]:
        """The words of a piece in byte-level symbols; a special token comes as its id."""
        parts = self.special_pattern.split(piece) if self.special_pattern else (piece,)
        for part in parts:
            if part in self.special:
                yield self.special[part]
            elif part:
                text = self.normal.normalize_str(part) if self.normal else part
                for word, _ in self.split.pre_tokenize_str(text):
                    yield word

    def _learn(self, pieces: pa.Array) -> None:
        """Encode new pieces and add them to the known ones."""
        symbols: list[int] = []
        lengths, per_piece = [], []
        inner, final = self.inner, self.final
        for piece in pieces.to_pylist():
            n = 0
            for word in self.words(piece):
                if isinstance(word, int):
                    symbols.append(word)
                    lengths.append(1)
                else:
                    symbols += [inner[c] for c in word[:-1]]
                    symbols.append(final[word[-1]])
                    lengths.append(len(word))
                n += 1
            per_piece.append(n)
        bounds = np.concatenate([[0], np.cumsum(np.array(lengths, np.int64))]).astype(np.int64)
        tokens, offsets = self.table.encode(np.array(symbols, np.int64), bounds)
        ends = offsets[np.cumsum(np.array(per_piece, np.int64))]
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])
        self.ids = np.concatenate([self.ids, tokens])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all texts' ids and the n + 1 offsets between the texts; null is an empty text."""
        pieces, numbers, firsts = distinct_pieces(column)
        if len(self.pieces) + len(pieces) > self.limit:
            self._forget()
        found = pc.index_in(pieces, value_set=self.pieces)
        fresh = found.is_null().to_numpy(zero_copy_only=False)
        places = found.fill_null(0).to_numpy(zero_copy_only=False).copy()
        if fresh.any():
            known = len(self.pieces)
            self._learn(pieces.filter(pa.array(fresh)))
            places[fresh] = known + np.arange(int(fresh.sum()))
        return gather_tokens(self.ids, self.bounds, places[numbers], firsts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Return the texts whose tokens are ``ids`` cut at ``offsets``: token names joined by blanks."""
        tokens = self.names.take(pa.array(ids))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tokens), " ")


@functools.cache
def bpe_codec(tokenizer_file: str) -> BpeCodec:
    """The codec of this Python worker, which keeps its known pieces from task to task."""
    return BpeCodec(tokenizer_file)


def _with_columns(df: DataFrame, text: str, add, columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Run ``add`` over blocks of rows; it returns the new columns, which replace old ones of the same name."""
    ship_package(df.sparkSession)
    names = [name for name, _ in columns]
    kept = df.drop(*names) if text not in names else df
    schema = T.StructType([f for f in kept.schema if f.name not in names] + [T.StructField(n, t) for n, t in columns])

    def run(batches):
        for block in text_blocks(batches, text, TEXT_BLOCK):
            old = [(f.name, block.column(f.name)) for f in block.schema if f.name not in names]
            new = list(zip(names, add(block)))
            yield pa.RecordBatch.from_arrays([c for _, c in old + new], names=[n for n, _ in old + new])

    return kept.mapInArrow(run, schema)


def encode_texts(df: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text as an array column; null and empty texts have none.

    All rows and other columns stay. A column already named ``ids`` is replaced.
    """
    def add(block):
        found, offsets = bpe_codec(tokenizer_file).encode(block.column(text))
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found, pa.int32()))]

    return _with_columns(df, text, add, [(ids, T.ArrayType(T.IntegerType()))])


def round_trip_digests(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, decode it again, and return each text's token count and both digests.

    Returns the key, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (decoded text in UTF-8). Null is an empty text.
    Repeated rows stay, and other columns are ignored.
    """
    def add(block):
        codec = bpe_codec(tokenizer_file)
        ids, offsets = codec.encode(block.column("text"))
        packed, cuts = ids.astype("<u4").tobytes(), (offsets * 4).tolist()
        decoded = codec.decode(ids, offsets).cast(pa.binary())
        return [pa.array(np.diff(offsets), pa.int64()),
                pa.array([hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])], pa.string()),
                pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded], pa.string()),
                pa.nulls(block.num_rows, pa.string())]

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    columns = [("n_tokens", T.LongType()), ("ids_sha256", T.StringType()), ("decoded_sha256", T.StringType()), ("text", T.StringType())]
    return _with_columns(rows, "text", add, columns).select(F.col("key").alias(key), "n_tokens", "ids_sha256", "decoded_sha256")


def token_round_trip(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode all documents with the lower-case word vocabulary."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return round_trip_digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file)
