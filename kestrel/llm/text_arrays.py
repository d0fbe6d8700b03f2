"""Words of many texts as flat numpy arrays, read straight from Arrow string buffers.

Texts are handled as UTF-8 bytes. All separators are ASCII, so a byte table
tells words from separators, and no row-at-a-time Python is needed. Words are
identified by 64-bit hashes of their lower-cased bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are processed in blocks of about this many bytes, which bounds the memory of the flat arrays.
BLOCK_BYTES = 500_000

_ODD = 0x9E3779B97F4A7C15


def _byte_table(is_word) -> np.ndarray:
    return np.array([is_word(b) for b in range(256)], dtype=bool)


#: Words end at ASCII white space only.
SPACE_SEPARATED = _byte_table(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _byte_table(lambda b: b >= 0x80 or chr(b).isalnum())

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finalizer of splitmix64)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))[_LOWER]
_powers = np.ones(1, dtype=np.uint64)


def _power_table(n: int) -> np.ndarray:
    """Powers of an odd constant modulo 2**64, at least ``n`` of them."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1 << 16), _ODD, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and the n + 1 offsets between them; null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, dtype=np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices whose texts hold about ``limit`` bytes; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
    # Python workers live on from task to task; give back what this one no longer needs.
    pa.default_memory_pool().release_unused()


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the words of all texts.

    Returns the first byte of every word, the byte after its last one, and for
    each text the index of its first word (n + 1 values).
    """
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash every word's bytes, with A-Z lower-cased, to 64 bits."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_CODES[data[place + np.repeat(starts, lengths)]]
    values *= _power_table(int(lengths.max()))[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def hashed_words(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts in order, and the index of each text's first word (n + 1 values)."""
    data, offsets = text_buffers(column)
    starts, ends, bounds = split_words(data, offsets, word_bytes)
    return word_hashes(data, starts, ends), bounds


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` consecutive words (over text borders too; the caller leaves those out)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    weights = _power_table(size + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total += words[k:k + n] * weights[k + 1]
    return mix(total)


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` of all pairs."""
    lengths = np.maximum(lengths, 0)
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
