"""Distinct pieces of texts, so that a tokenizer sees each of them once.

Texts are cut where byte-level tokenizers always split: before white space that
follows other characters, and between a letter and a punctuation mark other than
the apostrophe and the bar (special tokens hold it). The tokens of a text are then those of its pieces in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kestrel.llm.text_arrays import SPACE_SEPARATED, spans, text_buffers

_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
_MARK = np.array([chr(b) in '!"#$%&()*+,-./:;=>?@[]^_`{}~' for b in range(256)])
#: White space beyond ASCII, as the last three bytes of its UTF-8 form (two where the form has two).
_WIDE_SPACES_2 = [0xC285, 0xC2A0]
_WIDE_SPACES_3 = [0xE19A80, *range(0xE28080, 0xE2808B), 0xE280A8, 0xE280A9, 0xE280AF, 0xE2819F, 0xE38080]


def _after_wide_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether white space beyond ASCII ends right before each place."""
    found = np.zeros(len(places), dtype=bool)
    late = np.flatnonzero((places >= 2) & (data[places - 1] >= 0x80))
    at = places[late]
    two = (data[at - 2].astype(np.int64) << 8) | data[at - 1]
    third = np.where(at >= 3, data[at - 3], 0).astype(np.int64)
    found[late] = np.isin(two, _WIDE_SPACES_2) | np.isin((third << 16) | two, _WIDE_SPACES_3)
    return found


def distinct_pieces(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pieces of all texts, the piece number at every place, and each text's first place (n + 1 values)."""
    data, offsets = text_buffers(column)
    if not len(data):
        return pa.array([], pa.string()), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    solid = SPACE_SEPARATED[data]
    starts = np.zeros(len(data), dtype=bool)
    breaks = np.flatnonzero(~solid[1:] & solid[:-1]) + 1
    starts[breaks[~_after_wide_space(data, breaks)]] = True
    starts[1:] |= _LETTER[data[:-1]] & _MARK[data[1:]]
    starts[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    places = np.flatnonzero(starts)
    cuts = np.append(places, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(places), pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(places, offsets)


def gather_tokens(ids: np.ndarray, bounds: np.ndarray, numbers: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the pieces' tokens (``ids`` cut at ``bounds``) in the order of the texts.

    Returns all texts' token ids and the n + 1 offsets between the texts.
    """
    lengths = np.diff(bounds)[numbers]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[spans(bounds[:-1][numbers], lengths)], ends[firsts]
