"""A hierarchical navigable small-world graph over one shard of unit vectors.

After Malkov and Yashunin, *Efficient and robust approximate nearest neighbor
search using Hierarchical Navigable Small World graphs* (2016).  Points are
inserted and queries answered many at a time, so that every step is array work.
"""

from __future__ import annotations

import io

import numpy as np

LINKS = 16  # neighbours that a new point links to; a point keeps up to twice as many
BUILD_BEAM = 48
_TOGETHER = 512  # points or queries handled at a time
_STRIDE = 4  # candidates that each query expands in a step


def _similar(vectors: np.ndarray, queries: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Cosine of each query with its own row of points ``at``."""
    return np.einsum("bkd,bd->bk", vectors[at], queries)


class Graph:
    def __init__(self, vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]]) -> None:
        self.vectors = vectors
        self.layers = layers  # from the ground up: members, and their neighbours (-1: none) by point

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        heights = np.floor(np.random.default_rng(seed).exponential(size=len(vectors)) / np.log(LINKS)).astype(int)
        heights[0] = max(heights.max(initial=0), 0)  # the first point is on every layer, where searches begin
        graph = cls(vectors, [])
        for layer in range(heights[0] + 1):
            graph.layers.append((np.flatnonzero(heights >= layer), np.full((len(vectors), 2 * LINKS), -1, np.int32)))
        for layer in range(heights[0], -1, -1):
            graph._fill(layer)
        return graph

    def _fill(self, layer: int) -> None:
        members, links = self.layers[layer]
        done = 0
        while done < len(members):
            new = members[done:done + max(1, min(_TOGETHER, 2 * done or _TOGETHER // 4))]
            near_new = self.vectors[new] @ self.vectors[new].T
            np.fill_diagonal(near_new, -2)
            count = min(LINKS, len(new) - 1)
            found = new[np.argpartition(-near_new, count - 1, axis=1)[:, :count]] if count else np.zeros((len(new), 0), int)
            if done:
                entry = self._descend(self.vectors[new], layer)
                old, _ = self._beam(self.vectors[new], entry, layer, BUILD_BEAM)
                found = np.concatenate([old, found], axis=1)
            if found.shape[1]:
                links[new, :LINKS] = self._spread(new, found, LINKS)
                self._link_back(links, new)
            done += len(new)

    def _spread(self, points: np.ndarray, found: np.ndarray, count: int) -> np.ndarray:
        """Up to ``count`` neighbours each: near ones first, and none that is nearer to one already taken."""
        near = np.where(found < 0, -3, _similar(self.vectors, self.vectors[points], found))
        order = np.argsort(-near, axis=1, kind="stable")
        found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
        rows = self.vectors[found]
        between = np.einsum("bid,bjd->bij", rows, rows)
        taken = np.zeros(found.shape, bool)
        for i in range(found.shape[1]):
            crowded = np.where(taken[:, :i], between[:, i, :i], -2).max(axis=1, initial=-2) > near[:, i]
            again = (taken[:, :i] & (found[:, :i] == found[:, i:i + 1])).any(axis=1)
            taken[:, i] = ~crowded & ~again & (near[:, i] > -3) & (taken.sum(axis=1) < count)
        # Room that is left goes to the nearest of the others, which keeps dense groups connected.
        rank = np.argsort(np.where(taken, 0, 1) + (near <= -3) * 2, axis=1, kind="stable")[:, :count]
        out = np.where(np.take_along_axis(near, rank, 1) > -3, np.take_along_axis(found, rank, 1), -1)
        return np.pad(out, ((0, 0), (0, count - out.shape[1])), constant_values=-1)

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        source, target = np.repeat(new, LINKS), links[new, :LINKS].ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.vectors[source], self.vectors[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        points, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        fresh = np.full((len(points), 2 * LINKS), -1)
        fits = place < 2 * LINKS
        fresh[np.repeat(np.arange(len(points)), count)[fits], place[fits]] = source[fits]
        for a in range(0, len(points), _TOGETHER):
            b = slice(a, a + _TOGETHER)
            links[points[b]] = self._spread(points[b], np.concatenate([links[points[b]], fresh[b]], axis=1), 2 * LINKS)

    def _descend(self, queries: np.ndarray, layer: int) -> np.ndarray:
        entry = np.zeros(len(queries), np.int64)
        for above in range(len(self.layers) - 1, layer, -1):
            entry = self._beam(queries, entry, above, 1)[0][:, 0]
        return entry

    def _beam(self, queries: np.ndarray, entry: np.ndarray, layer: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest points found for each query (-1: none), and their cosines."""
        links, count = self.layers[layer][1], len(queries)
        row = np.arange(count)[:, None]
        seen = np.zeros((count, len(self.vectors) + 1), bool)  # the last column stands for "none"
        seen[:, -1] = True
        best = np.full((count, width), -1)
        near = np.full((count, width), -3.0)
        fresh = np.zeros((count, width), bool)
        best[:, 0], near[:, 0], fresh[:, 0] = entry, _similar(self.vectors, queries, entry[:, None])[:, 0], True
        seen[row[:, 0], entry] = True
        while fresh.any():
            stride = min(_STRIDE, width)
            pick = np.argpartition(-np.where(fresh, near, -4), stride - 1, axis=1)[:, :stride]
            use = np.take_along_axis(fresh, pick, 1)
            np.put_along_axis(fresh, pick, False, 1)
            nodes = np.where(use, np.take_along_axis(best, pick, 1), -1)
            around = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(count, -1)
            around = np.sort(around, axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around = np.where(seen[row, around], -1, around)
            seen[row, around] = True
            more = np.where(around >= 0, _similar(self.vectors, queries, around), -3.0)
            best, near = np.concatenate([best, around], 1), np.concatenate([near, more], 1)
            fresh = np.concatenate([fresh, around >= 0], 1)
            keep = np.argpartition(-near, width - 1, axis=1)[:, :width]
            best, near, fresh = (np.take_along_axis(x, keep, 1) for x in (best, near, fresh))
        return best, near

    def within(self, queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) found with a cosine of at least ``least``.

        A beam leads to the neighbourhood.  From every point that is near enough
        the search goes on to its neighbours, however many there are.
        """
        pairs = []
        for a in range(0, len(queries), _TOGETHER):
            part = queries[a:a + _TOGETHER]
            best, near = self._beam(part, self._descend(part, 0), 0, width)
            hits = np.zeros((len(part), len(self.vectors)), bool)
            q, k = np.nonzero((near >= least) & (best >= 0))
            node = best[q, k]
            hits[q, node] = True
            seen = hits.copy()
            while len(q):
                around = np.zeros((len(part), len(self.vectors) + 1), bool)
                around[q[:, None], self.layers[0][1][node]] = True
                q, node = np.nonzero(around[:, :-1] & ~seen)
                seen[q, node] = True
                close = np.einsum("ij,ij->i", part[q], self.vectors[node]) >= least
                q, node = q[close], node[close]
                hits[q, node] = True
            q, node = np.nonzero(hits)
            pairs.append((q + a, node))
        return tuple(np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, **{f"members{i}": m for i, (m, _) in enumerate(self.layers)},
                 **{f"links{i}": links for i, (_, links) in enumerate(self.layers)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Graph:
        with np.load(io.BytesIO(data), allow_pickle=False) as held:
            layers = [(held[f"members{i}"], held[f"links{i}"]) for i in range((len(held.files) - 1) // 2)]
            return cls(held["vectors"], layers)
