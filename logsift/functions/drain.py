"""The clustering step of template mining, run inside one Spark task.

This is the fixed-depth-tree clustering of He, Zhu, Zheng and Lyu (Drain,
ICWS 2017) restricted to one leaf of the tree: every token list handed to a
``Clusterer`` already shares its token count and leading tokens (the block),
so only the similarity search and the template update remain.

Similarity is the share of positions where the cluster's template and the line
hold the same token; wildcards never count as equal.  The best cluster at or
above ``sim_th`` takes the line (ties: more wildcards, then the older cluster);
differing positions of its template become ``<*>``.  Otherwise the line starts
a new cluster.  A caller that must bound its memory can ``drop`` clusters.

The similarity search is a vectorised comparison of the line against all
active templates (numpy).  Lists come in batches, and only words of templates are
kept from one batch to the next, so memory grows with the clusters, not the lines.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from logsift.config import WILDCARD

_WILD = -1      # wildcard position of a template
_OPEN = -2      # wildcard in an input line: equal to nothing
_FEW = 8        # lists without a change after which several are compared at once
_CELLS = 2_000_000
_ROWS = ("templates", "single", "wilds", "born", "active")


class Clusterer:
    def __init__(self, length: int, sim_th: float = 0.4, similarity: str = "positional"):
        self.length = length
        self.sim_th = sim_th
        self.jaccard = similarity == "jaccard"
        self.words: list[str] = []
        self.templates = np.empty((16, length), dtype=np.int64)
        self.single = np.empty((16, length), dtype=np.int64)  # the templates, each token where it stands first
        self.wilds = np.zeros(16, dtype=np.int64)
        self.born = np.zeros(16, dtype=np.int64)
        self.free: list[int] = []
        self.active = np.zeros(16, dtype=bool)
        self.n = 0
        self.clock = 0
        self.changes = 0

    def encode(self, token_lists: list[list[str]]) -> np.ndarray:
        """Token numbers of the next lists; those of earlier lists lose their meaning."""
        used = np.unique(self.templates[: self.n][self.active[: self.n]])
        used = used[used >= 0]
        known = [self.words[i] for i in used]
        for rows in (self.templates, self.single):
            held = rows[: self.n]
            rows[: self.n] = np.where(held < 0, held, np.searchsorted(used, held))
        codes, words = pd.factorize(np.array(known + [t for tokens in token_lists for t in tokens], dtype=object))
        self.words = list(words)
        ids = codes[len(known):].astype(np.int64)
        if WILDCARD in self.words:
            ids[ids == self.words.index(WILDCARD)] = _OPEN
        return ids.reshape(len(token_lists), self.length)

    def _grow(self) -> None:
        cap = self.templates.shape[0] * 2
        for name in _ROWS:
            arr = getattr(self, name)
            shape = (cap,) + arr.shape[1:]
            new = np.zeros(shape, dtype=arr.dtype)
            new[: arr.shape[0]] = arr
            setattr(self, name, new)

    def _similarities(self, lists: np.ndarray, idx: np.ndarray) -> np.ndarray:
        """One row for each list, one column for each of the clusters ``idx``."""
        if not self.jaccard:
            return (self.templates[idx] == lists[:, None]).sum(axis=2) / float(self.length)
        # One flag for each word, and two that stay down for the wildcards at -1 and -2.
        flags = np.zeros((len(lists), len(self.words) + 2), dtype=bool)
        np.put_along_axis(flags, lists % flags.shape[1], True, axis=1)
        flags[:, -2:] = False
        single = self.single[idx]
        shared = flags[:, single].sum(axis=2)
        union = (single >= 0).sum(axis=1) + flags.sum(axis=1)[:, None] - shared
        return np.where(union > 0, shared / np.maximum(union, 1), 1.0)

    def _set_template(self, c: int, row: np.ndarray) -> None:
        self.changes += 1
        self.templates[c] = row
        self.wilds[c] = int((row == _WILD).sum())
        if self.jaccard:
            first = np.unique(row, return_index=True)[1]
            self.single[c] = _WILD
            self.single[c, first] = row[first]

    def add(self, x: np.ndarray) -> int:
        """Cluster one list of the batch last encoded; returns the number of its cluster."""
        self.clock += 1
        idx = np.flatnonzero(self.active[: self.n])
        if len(idx):
            sims = self._similarities(x[None], idx)[0]
            highest = sims.max()
            if highest >= self.sim_th - 1e-12:
                cand = idx[sims == highest]
                if len(cand) > 1:  # most wildcards, then the oldest cluster
                    cand = cand[np.lexsort((self.born[cand], -self.wilds[cand]))]
                best = int(cand[0])
                held = self.templates[best]
                differs = (held != x) & (held != _WILD)
                if differs.any():
                    self._set_template(best, np.where(differs, _WILD, held))
                return best
        if self.free:
            c = self.free.pop()
        else:
            if self.n == self.templates.shape[0]:
                self._grow()
            c = self.n
            self.n += 1
        self._set_template(c, np.where(x == _OPEN, _WILD, x))
        self.born[c] = self.clock
        self.active[c] = True
        return c

    def add_all(self, lists: np.ndarray) -> list[int]:
        """Clusters of many lists of the batch last encoded, as ``add`` gives them one by one.

        Templates soon settle.  As many lists as came without a change before are compared
        at once, and those up to the next one that changes a template are done.
        """
        found: list[int] = []
        quiet = 0
        while len(found) < len(lists):
            if quiet >= _FEW:
                settled = self._settled(lists[len(found):len(found) + quiet])
                found += settled
                self.clock += len(settled)
                if len(found) == len(lists):
                    break
                if len(settled) >= quiet or len(settled) == self._at_once():
                    quiet += len(settled)
                    continue
            before = self.changes
            found.append(self.add(lists[len(found)]))
            quiet = quiet // 2 if self.changes > before else quiet + 1
        return found

    def _at_once(self) -> int:
        """How many lists may be compared with all clusters within bounded memory."""
        return max(1, _CELLS // max(self.n * self.length, len(self.words) if self.jaccard else 1))

    def _settled(self, lists: np.ndarray) -> list[int]:
        """Clusters of the first lists, up to the one that would change a template."""
        lists = lists[:self._at_once()]
        idx = np.flatnonzero(self.active[: self.n])
        idx = idx[np.lexsort((self.born[idx], -self.wilds[idx]))]  # of equally similar ones, the first counts
        sims = self._similarities(lists, idx)
        at = sims.argmax(axis=1)
        best = idx[at]
        held = self.templates[best]
        same = (sims[np.arange(len(lists)), at] >= self.sim_th - 1e-12) & ((held == lists) | (held == _WILD)).all(axis=1)
        return best[: len(lists) if same.all() else same.argmin()].tolist()

    def drop(self, c: int) -> None:
        """Forget a cluster; its place is used again."""
        self.active[c] = False
        self.free.append(c)

    def template(self, c: int) -> str:
        return " ".join(WILDCARD if i < 0 else self.words[i] for i in self.templates[c])


def cluster_token_lists(token_lists, sim_th=0.4, similarity="positional"):
    """Cluster equal-length token lists in the given order.

    Returns (cluster index per list, final template text per cluster).
    """
    if not token_lists:
        return [], []
    c = Clusterer(len(token_lists[0]), sim_th, similarity)
    assigned = c.add_all(c.encode(token_lists))
    return assigned, [c.template(i) for i in range(c.n)]
