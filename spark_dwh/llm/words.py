"""Vectorised word hashing over Arrow text columns.

Words are maximal runs of bytes other than space and the control characters 9 to 13.  All
work is done on the column's UTF-8 buffer with NumPy, a megabyte of text at a time, so
memory does not depend on the batch size and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of letters and digits, for words without punctuation.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_KEEP = np.arange(1, 257, dtype=np.uint64)
_FOLD = _KEEP.copy()
_FOLD[65:91] += np.uint64(32)

#: An odd multiplier and its inverse modulo 2^64: a word's polynomial hash is the difference
#: of two prefix sums, moved back to the word's start by the inverse powers.
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Words(NamedTuple):
    """The words of rows ``row`` to ``row + len(bounds) - 1``; row i has hashes[bounds[i]:bounds[i + 1]]."""

    row: int
    bounds: np.ndarray
    hashes: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps))
        _powers, _inverses = tables
    return _powers, _inverses


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of each row and the UTF-8 bytes of a string column; nulls are empty texts."""
    column = column.fill_null("")
    if pa.types.is_large_string(column.type):
        kind = np.int64
    else:
        column, kind = column.cast(pa.string()), np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    ends = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return ends, np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)


def slices(ends: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes; a longer text is a range of its own."""
    row, n = 0, len(ends) - 1
    while row < n:
        stop = min(n, max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1))
        yield row, stop
        row = stop


def hashed_words(column: pa.Array, lower: bool = False, in_word: np.ndarray = _IN_WORD) -> Iterator[Words]:
    """64-bit hashes of all words, in text order; ``lower`` folds A-Z only, ``in_word`` tells the bytes of words."""
    ends, data = text_buffer(column)
    for row, stop in slices(ends):
        text = data[ends[row]:ends[stop]]
        edges = ends[row:stop + 1] - ends[row]
        inside = in_word[text]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        first = edges[:-1][edges[:-1] < len(text)]  # a word never spans two rows
        opens[first] = inside[first]
        last = edges[1:][edges[1:] > 0] - 1
        closes[last] = inside[last]
        starts, stops = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        power, inverse = _power_tables(len(text) + 1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((_FOLD if lower else _KEEP)[text] * power[:len(text)], out=sums[1:])
        hashes = mix((sums[stops] - sums[starts]) * inverse[starts])
        yield Words(row, np.searchsorted(starts, edges), hashes)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of all runs of ``size`` words, sorted; fewer words make one run."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    runs = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        runs = mix(runs + hashes[i:len(hashes) - size + 1 + i])
    return np.unique(runs)
