"""Find benchmark passages in training documents by a prefix-filtered join.

A benchmark item is a set of windows of consecutive words. A document holds a
window only if it holds all of the window's shingles, so it is enough to join
one of them, and the rarest one in the corpus gives the fewest candidates. The
window's place follows from the shingle's place: windows that would leave the
document are dropped, and the rest are verified word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_arrays import ALPHANUMERIC, hashed_words, text_blocks, window_hashes
from kestrel.session import ship_package

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: Windows that are sent to all tasks at once; a larger benchmark is joined in several such parts.
WINDOWS_AT_ONCE = 1_000_000


class Windows:
    """Item windows as word hashes: ``words`` (one row per distinct window, padded with 0), ``sizes``, and the items of each."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, items: list[np.ndarray]):
        self.words, self.sizes, self.items = words, sizes, items

    def prefixes(self, counts: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Choose each window's rarest shingle.

        ``counts`` has, by shingle size, sorted shingle hashes and their corpus
        counts. Returns by shingle size the sorted prefix hashes, their windows
        and their places inside the windows.
        """
        chosen = {}
        for size, (known, count) in counts.items():
            rows = np.flatnonzero(np.minimum(self.sizes, SHINGLE_WORDS) == size)
            best, place = np.full(len(rows), np.iinfo(np.int64).max), np.zeros(len(rows), np.int64)
            code = np.zeros(len(rows), np.uint64)
            for k in range(self.words.shape[1] - size + 1):
                inside = k + size <= self.sizes[rows]
                found = _shingles(self.words[rows, k:k + size])
                n = count[np.searchsorted(known, found).clip(0, len(known) - 1)]
                better = inside & (n < best)
                best[better], place[better], code[better] = n[better], k, found[better]
            order = np.argsort(code, kind="stable")
            chosen[size] = code[order], rows[order], place[order]
        return chosen


def _shingles(rows: np.ndarray) -> np.ndarray:
    """Hash each row of word hashes as ``window_hashes`` does for a run of words."""
    flat = np.ascontiguousarray(rows).ravel()
    return window_hashes(flat, rows.shape[1])[::rows.shape[1]] if len(rows) else np.zeros(0, np.uint64)


def item_windows(items: list[tuple], size: int = WINDOW_WORDS) -> Windows:
    """Cut benchmark items, given as (item_id, text), into windows; a shorter item is one window, one without words none."""
    words, bounds = hashed_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC)
    found: dict[bytes, tuple[int, set]] = {}
    for (item, _), start, stop in zip(items, bounds[:-1].tolist(), bounds[1:].tolist()):
        for at in range(start, max(stop - size, start) + 1) if stop > start else ():
            part = words[at:min(at + size, stop)]
            found.setdefault(part.tobytes(), (len(part), set()))[1].add(item)
    table = np.zeros((len(found), size), np.uint64)
    for row, key in zip(table, found):
        row[:len(key) // 8] = np.frombuffer(key, np.uint64)
    return Windows(table, np.array([n for n, _ in found.values()], np.int64), [np.array(sorted(x for x in s if x is not None), dtype=object) for _, s in found.values()])


def corpus_counts(docs: DataFrame, text: str, windows: Windows) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Count how often the whole corpus holds each shingle of the windows, by shingle size."""
    known = {}
    for size in sorted(set(np.minimum(windows.sizes, SHINGLE_WORDS).tolist())):
        rows = windows.words[np.minimum(windows.sizes, SHINGLE_WORDS) == size]
        lengths = windows.sizes[np.minimum(windows.sizes, SHINGLE_WORDS) == size]
        parts = [_shingles(rows[k + size <= lengths, k:k + size]) for k in range(rows.shape[1] - size + 1)]
        known[size] = np.unique(np.concatenate(parts))

    def count(batches):
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in known.items()}
        for block in text_blocks(batches, "text"):
            words, _ = hashed_words(block.column("text"), ALPHANUMERIC)
            for size, keys in known.items():
                place, _ = _matches(window_hashes(words, size), keys)
                totals[size] += np.bincount(place, minlength=len(keys))
        for size, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), size)), pa.array(at), pa.array(n[at])], names=["size", "place", "n"])

    rows = docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "size long, place long, n long")
    counts = {size: np.zeros(len(keys), np.int64) for size, keys in known.items()}
    # At most one row per benchmark shingle reaches the Spark driver.
    for size, place, n in rows.groupBy("size", "place").agg(F.sum("n")).collect():
        counts[size][place] = n
    return {size: (keys, counts[size]) for size, keys in known.items()}


def _matches(codes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``codes`` in sorted ``keys``; return the key's place and the code's place of every match.

    A bit table of the keys' upper bits rules out most codes before the search.
    """
    gate = np.zeros(1 << 20, dtype=bool)
    gate[(keys >> np.uint64(44)).astype(np.int64)] = True
    at = np.flatnonzero(gate[(codes >> np.uint64(44)).astype(np.int64)])
    place = np.searchsorted(keys, codes[at])
    same = keys[np.minimum(place, len(keys) - 1)] == codes[at]
    return place[same], at[same]


def find_windows(words: np.ndarray, bounds: np.ndarray, windows: Windows, prefixes: dict) -> tuple[np.ndarray, np.ndarray]:
    """Find all occurrences of the windows in texts given as word hashes: first word and window of each."""
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    text_start = np.repeat(bounds[:-1], np.diff(bounds))
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, (codes, rows, places) in prefixes.items():
        keys, first, repeat = np.unique(codes, return_index=True, return_counts=True)
        key, at = _matches(window_hashes(words, size), keys)
        # One candidate for every window that shares the prefix.
        n = repeat[key]
        pick = np.repeat(first[key] - np.cumsum(n) + n, n) + np.arange(int(n.sum()))
        at, row = np.repeat(at, n), rows[pick]
        begin = at - places[pick]
        fits = (begin >= text_start[at]) & (begin + windows.sizes[row] <= text_end[at])
        begin, row = begin[fits], row[fits]
        same = np.ones(len(row), dtype=bool)
        for k in range(windows.words.shape[1]):
            inside = k < windows.sizes[row]
            same &= ~inside | (words[np.minimum(begin + k, len(words) - 1)] == windows.words[row, k])
        starts.append(begin[same])
        found.append(row[same])
    return np.concatenate(starts), np.concatenate(found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                       item_text: str = "text", window: int = WINDOW_WORDS, min_share: float = 0.05) -> DataFrame:
    """Mark the words of every whole text that lie in an occurrence of a benchmark window.

    Returns one row per document: the key, n_words, n_hit, items (sorted as
    strings) and contaminated, which is true when at least ``min_share`` of the
    words are hit. Words are runs of ASCII letters, digits and non-ASCII
    characters; A-Z are lower-cased. A null or empty text has no words. Items
    without words match nothing; an item with a null id hits words but is not
    listed. Repeated rows stay, and other columns are ignored.
    """
    ship_package(docs.sparkSession)
    items = [tuple(r) for r in benchmark.select(item_key, F.col(item_text).cast("string")).distinct().toLocalIterator()]
    items.sort(key=lambda r: (str(r[0]), r[1] or ""))
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    everything = item_windows(items, window)
    parts = [Windows(everything.words[a:a + WINDOWS_AT_ONCE], everything.sizes[a:a + WINDOWS_AT_ONCE], everything.items[a:a + WINDOWS_AT_ONCE])
             for a in range(0, len(everything.sizes), WINDOWS_AT_ONCE)]
    searches = [(part, part.prefixes(corpus_counts(docs, text, part))) for part in parts]
    shared = [docs.sparkSession.sparkContext.broadcast(s) for s in searches]

    def mark(batches):
        for block in text_blocks(batches, "text"):
            words, bounds = hashed_words(block.column("text"), ALPHANUMERIC)
            edges = np.zeros(len(words) + 1, np.int64)
            owned: list[set] = [set() for _ in range(block.num_rows)]
            for search in shared:
                windows, prefixes = search.value
                begin, row = find_windows(words, bounds, windows, prefixes)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + windows.sizes[row], -1)
                owner = np.searchsorted(bounds, begin, side="right") - 1
                for text_at, window_at in set(zip(owner.tolist(), row.tolist())):
                    owned[text_at].update(map(str, windows.items[window_at]))
            hit = np.concatenate([[0], np.cumsum(np.cumsum(edges[:-1]) > 0)])
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), pa.array(np.diff(bounds), pa.int64()), pa.array(hit[bounds[1:]] - hit[bounds[:-1]], pa.int64()),
                 pa.array([sorted(s) for s in owned], pa.list_(pa.string()))], names=["key", "n_words", "n_hit", "items"])

    schema = rows.select("key", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_hit"), F.array(F.lit("")).alias("items")).schema
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(str(min_share)).cast("decimal(10,6)") * F.col("n_words"))
    return rows.mapInArrow(mark, schema).select(F.col("key").alias(key), "n_words", "n_hit", "items", contaminated.alias("contaminated"))


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check all documents against the benchmark."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_contamination(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
