"""Find and hash the words of an Arrow batch of texts with whole-array steps.

Python objects per word would dominate the time and memory of every operator
that looks at words, so texts are handled as one byte array with offsets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that separate words: the space and the control characters from tab to carriage return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 1 << 17  # words hashed at a time
_LONGEST = 1 << 20  # longer words are hashed one by one
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit value (the finaliser of SplitMix64)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each text starts (one more for the end)."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, places, data = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray,
               separators: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of the first word of each text."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    joined = cuts[inside[cuts] & inside[cuts + 1]]  # a text ends and the next begins without a separator
    begins[joined] = True
    ends[joined] = True
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def _power_tables(size: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < size:
        size = 1 << max(21, int(size).bit_length())
        inverse = pow(_BASE, -1, 1 << 64)
        _powers.clear()
        for base in (_BASE, inverse):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors, dtype=np.uint64))
    return _powers


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` maps bytes before hashing (to lower case, say)."""
    value = (np.arange(256) if fold is None else fold).astype(np.uint64) + np.uint64(1)
    out = np.empty(len(starts), np.uint64)
    long = np.flatnonzero(ends - starts > _LONGEST)
    edges = np.unique(np.concatenate([np.arange(0, len(starts), _STEP), long, long + 1, [len(starts)]]))
    for a, b in zip(edges[:-1], edges[1:]):
        first, last = starts[a], ends[b - 1]
        if last - first > _LONGEST and b - a == 1:
            word = data[first:last] if fold is None else fold[data[first:last]].astype(np.uint8)
            out[a] = int.from_bytes(hashlib.blake2b(word.tobytes(), digest_size=8).digest(), "little")
            continue
        powers, inverse = _power_tables(int(last - first) + 1)
        terms = value[data[first:last]] * powers[:last - first]
        sums = np.zeros(len(terms) + 1, np.uint64)
        np.cumsum(terms, dtype=np.uint64, out=sums[1:])
        out[a:b] = (sums[ends[a:b] - first] - sums[starts[a:b] - first]) * inverse[starts[a:b] - first]
    return mix(out)


def texts_in_chunks(offsets: np.ndarray, size: int = 1 << 20) -> list[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes together; a longer text stands alone."""
    ranges, first = [], 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        ranges.append((first, last))
        first = last
    return ranges
