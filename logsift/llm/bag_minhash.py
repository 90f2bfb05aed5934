"""BagMinHash signatures: two signatures agree in a component with a chance equal
to the weighted Jaccard similarity (shared weight over total weight) of two bags.

After O. Ertl, *BagMinHash: Minwise Hashing Algorithm for Weighted Sets* (KDD
2018).  Each element owns a Poisson process over weight and time whose points
fall on signature components at random; a component keeps the earliest point
below the element's weight.  Weights are counts, so the weight axis is cut into
dyadic intervals (0,1], (1,2], (2,4], ..., each with its own process.  Points
come in order of time, and an interval stops as soon as its next point can no
longer change the signature.
"""

from __future__ import annotations

import numpy as np

from logsift.llm.words import find_words, hash_words, mix

_DOC_BITS = 12  # texts of a chunk, numbered in the upper bits of a shingle
MAX_TEXTS = 1 << _DOC_BITS
_ID = np.uint64((1 << (64 - _DOC_BITS)) - 1)


def shingle_bags(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text, shingle, count; and a hash of each text's word sequence (0: no words).

    A text of fewer than ``width`` words is one shingle.  Takes up to
    ``MAX_TEXTS`` texts.
    """
    starts, ends, first = find_words(data, offsets)
    words = hash_words(data, starts, ends)
    n_words = np.diff(first)
    text = np.repeat(np.arange(len(n_words)), n_words)
    left = first[1:][text] - np.arange(len(words))  # words from here to the end of the text
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    shingles = np.zeros(len(words), np.uint64)
    for i in range(width):
        part = padded[i:i + len(words)]
        shingles = shingles * np.uint64(0x5851F42D4C957F2D) + np.where(left > i, part, np.uint64(i + 1))
    whole = (left >= width) | (np.arange(len(words)) == first[text])
    place = mix(words + mix(np.arange(len(words)) - first[text] + 1))
    running = np.concatenate([[np.uint64(0)], np.cumsum(place, dtype=np.uint64)])
    sequence = np.where(n_words > 0, mix(running[first[1:]] - running[first[:-1]]) | np.uint64(1), np.uint64(0))
    keyed = np.sort((text[whole].astype(np.uint64) << np.uint64(64 - _DOC_BITS)) | (mix(shingles[whole]) & _ID))
    new = np.ones(len(keyed), bool)
    new[1:] = keyed[1:] != keyed[:-1]
    at = np.flatnonzero(new)
    count = np.diff(np.append(at, len(keyed)))
    return (keyed[at] >> np.uint64(64 - _DOC_BITS)).astype(np.int64), keyed[at] & _ID, count, sequence


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures (``texts`` x ``size``) of bags given as (text, element, weight) rows.

    Components are arrival times; a bag without elements keeps infinity.
    """
    out = np.full(texts * size, np.inf)
    if not len(text):
        return out.reshape(texts, size)
    bands = np.ceil(np.log2(weight)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(text)), bands)
    band = np.arange(len(row)) - np.repeat(np.cumsum(bands) - bands, bands)
    low = np.where(band > 0, 1 << np.maximum(band - 1, 0), 0)
    high = np.int64(1) << band
    text, weight = text[row], weight[row]
    state = mix(element[row] * np.uint64(0x9E3779B97F4A7C15) + band.astype(np.uint64))
    rate = (high - low).astype(np.float64) * size
    time = np.zeros(len(row))
    worst = np.full(texts, np.inf)
    while len(text):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(state)) / rate
        where = mix(state ^ np.uint64(0xD1B54A32D192ED03))
        component = (where >> np.uint64(40)).astype(np.int64) % size
        level = low + (where & np.uint64(0xFFFFFFFF)).astype(np.int64) * (high - low) // (1 << 32)
        hit = level < weight
        np.minimum.at(out, text[hit] * size + component[hit], time[hit])
        busy = np.unique(text)
        worst[busy] = out.reshape(texts, size)[busy].max(axis=1)
        alive = time < worst[text]
        text, weight, state, rate, time, low, high = (
            x[alive] for x in (text, weight, state, rate, time, low, high))
    return out.reshape(texts, size)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of (sorted elements, counts)."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][at_a], b[1][at_b]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0
