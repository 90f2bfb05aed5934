"""Name token runs and pairs so that equal passages get equal names inside.

After A. Jez, *Recompression: a simple and powerful technique for word
equations* (STACS 2013).  One round replaces runs of a symbol (``a a a``) and
pairs of a left and a right symbol (``a b``) by new symbols.  Which symbols are
left and which are right, and the names of what they form, follow from hashes of
the symbols alone.  So all documents agree on the names without exchanging a
dictionary, and whether two neighbours are joined depends on nothing but these
two: equal passages are cut alike, except for one symbol at either end in each
round.
"""

from __future__ import annotations

import numpy as np

from logsift.llm.words import find_words, hash_words, mix

ROUNDS = 1  # more rounds suit longer windows
STRING = 4  # neighbouring symbols that a landmark is made of

_NAME = np.uint64(0x9E3779B97F4A7C15)


def compress(symbols: np.ndarray, edges: np.ndarray, heads: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """One round over texts in a row.

    ``edges`` is where each symbol begins, counted in words, and ``heads`` marks
    the first symbol of each text.  Returns the new symbols and their edges.
    """
    if not len(symbols):
        return symbols, edges
    left = (mix(symbols + np.uint64(level + 1)) & np.uint64(1)).astype(bool)
    joined = np.zeros(len(symbols), bool)
    joined[1:] = ((symbols[1:] == symbols[:-1]) | (left[:-1] & ~left[1:])) & ~heads[1:]
    first = np.flatnonzero(~joined)
    place = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
    terms = mix(symbols + (place.astype(np.uint64) + np.uint64(1)) * _NAME)
    return mix(np.add.reduceat(terms, first)), edges[first]


class Windows:
    """All windows of ``width`` words of a chunk of texts, with a landmark for each.

    A landmark is the name of a string of symbols inside the window.  It depends
    on the words of the window alone, so equal windows have equal landmarks, and
    neighbouring windows mostly share theirs.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, width: int) -> None:
        starts, ends, self.first = find_words(data, offsets)
        words = hash_words(data, starts, ends)
        n_words = np.diff(self.first)
        text = np.repeat(np.arange(len(n_words)), n_words)
        at = np.arange(len(words))
        self.start = at[self.first[1:][text] - at >= width]
        self.text = text[self.start]
        self.names = [self._name(words, width, seed) for seed in (1, 2)]

        symbols, edges = words, at
        low, high = self.start, self.start + width
        for level in range(ROUNDS):
            heads = np.isin(edges, self.first)
            symbols, edges = compress(symbols, edges, heads, level)
            # What the window's words alone decide: all but the outermost symbol on either side.
            low = np.append(edges, len(words))[np.searchsorted(edges, low, side="right")]
            high = edges[np.searchsorted(edges, high, side="left") - 1] if len(edges) else high
        strings = self._strings(symbols)
        a, b = np.searchsorted(edges, low), np.searchsorted(edges, high) - STRING
        self.landmark = self.names[0].copy()  # where too few symbols are certain, the window itself
        sure = b >= a
        self.landmark[sure] = self._least(strings, a[sure], b[sure])

    def _name(self, words: np.ndarray, width: int, seed: int) -> np.ndarray:
        total = np.zeros(len(self.start), np.uint64)
        for i in range(width):
            total = (total + words[self.start + i]) * np.uint64(0x5851F42D4C957F2D + 2 * seed)
            total ^= total >> np.uint64(29 + seed)
        return mix(total)

    @staticmethod
    def _strings(symbols: np.ndarray) -> np.ndarray:
        padded = np.concatenate([symbols, np.zeros(STRING, np.uint64)])
        total = np.zeros(len(symbols), np.uint64)
        for i in range(STRING):
            total = mix(total + padded[i:i + len(symbols)])
        return total

    @staticmethod
    def _least(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Smallest of ``values[a..b]`` for each range, from minima over powers of two."""
        if not len(a):
            return np.zeros(0, np.uint64)
        level = np.log2(b - a + 1).astype(np.int64)
        out, table = np.empty(len(a), np.uint64), values
        for k in range(int(level.max()) + 1):
            here = level == k
            out[here] = np.minimum(table[a[here]], table[b[here] - (1 << k) + 1])
            table = np.minimum(table, np.append(table[1 << k:], np.full(min(1 << k, len(table)), ~np.uint64(0))))
        return out
