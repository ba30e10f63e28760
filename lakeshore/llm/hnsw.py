"""A hierarchical navigable small-world graph over one shard of vectors, in flat numpy arrays."""

from __future__ import annotations

import io

import numpy as np

LINKS = 32
CANDIDATES = 64
#: Narrowest beam of a search, and the share of true neighbours that a wider one must find.
BEAM = 128
RECALL = 0.95
_TRIED = 128
LAYER_FACTOR = 16
_BLOCK = 512
_COMPARED = 1 << 23  # pairs of vectors in memory at once
_STEPS = 32  # a search expands this part of its beam at once


def _blocks(rows: int, nodes: int) -> list[slice]:
    """Stretches of rows, short enough to compare each with all nodes in bounded memory."""
    size = max(1, min(_BLOCK, _COMPARED // max(nodes, 1)))
    return [slice(i, min(i + size, rows)) for i in range(0, rows, size)]


def _spread_out(base: np.ndarray, near: np.ndarray, similarity: np.ndarray, vectors: np.ndarray, links: int) -> np.ndarray:
    """Choose up to ``links`` candidates per row that are nearer to the row than to each other; the nearest others fill up.

    ``near`` holds candidates by falling ``similarity``, padded with -1 at the end.
    """
    found = vectors[near]
    between = found @ found.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, bool)
    closest = np.full(near.shape, -np.inf, np.float32)  # to any chosen candidate
    for c in range(near.shape[1]):
        take = (near[:, c] >= 0) & (similarity[:, c] > closest[:, c]) & (chosen.sum(1) < links)
        chosen[take, c] = True
        closest[take] = np.maximum(closest[take], between[take, c])
    order = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :links]
    return np.take_along_axis(near, order, 1)


def _top(similarity: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest values of each row, largest first."""
    if similarity.shape[1] > count:
        part = np.argpartition(-similarity, count - 1, axis=1)[:, :count]
    else:
        part = np.broadcast_to(np.arange(similarity.shape[1]), similarity.shape)
    return np.take_along_axis(part, np.argsort(-np.take_along_axis(similarity, part, 1), axis=1, kind="stable"), 1)


def _link_layer(vectors: np.ndarray) -> np.ndarray:
    """Link nodes as if inserted in order: each to earlier ones near it, and back from those that pick it."""
    n = len(vectors)
    forward = np.full((n, LINKS), -1, np.int32)
    nearness = np.full((n, LINKS), -np.inf, np.float32)
    for block in _blocks(n, n):
        rows = np.arange(block.start, block.stop)
        similarity = vectors[rows] @ vectors[:rows[-1] + 1].T
        similarity[np.arange(rows[-1] + 1) >= rows[:, None]] = -np.inf
        near = _top(similarity, CANDIDATES)
        values = np.take_along_axis(similarity, near, 1)
        near = np.where(np.isfinite(values), near, -1)
        chosen = _spread_out(vectors[rows], near, values, vectors, LINKS)
        forward[rows, :chosen.shape[1]] = chosen
        nearness[rows, :chosen.shape[1]] = np.where(chosen >= 0, np.take_along_axis(similarity, np.maximum(chosen, 0), 1), -np.inf)
    source, column = np.nonzero(forward >= 0)
    target, value = forward[source, column], nearness[source, column]
    order = np.lexsort((-value, target))
    source, target, value = source[order], target[order], value[order]
    place = np.arange(len(target)) - np.searchsorted(target, target)
    kept = place < CANDIDATES
    back = np.full((n, CANDIDATES), -1, np.int32)
    back_value = np.full((n, CANDIDATES), -np.inf, np.float32)
    back[target[kept], place[kept]], back_value[target[kept], place[kept]] = source[kept], value[kept]
    backward = np.concatenate([_spread_out(vectors[b], back[b], back_value[b], vectors, LINKS) for b in _blocks(n, n)])
    return np.concatenate([forward, backward], 1)


class Graph:
    """``vectors`` in insertion order; ``layers[k]`` has the neighbours of the first nodes, fewer in each higher layer."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @staticmethod
    def order(n: int, seed: int = 11) -> np.ndarray:
        """A random insertion order: the first nodes also form the upper layers."""
        return np.random.default_rng(seed).permutation(n)

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Link vectors that are given in insertion order.

        One more coordinate makes all lengths equal, so that the largest inner
        product with a query also is the nearest neighbour in the graph.
        """
        squares = np.einsum("nd,nd->n", vectors, vectors, dtype=np.float64)
        level = np.sqrt(np.maximum(squares.max(initial=0) - squares, 0))
        lifted = np.concatenate([vectors, level[:, None]], 1).astype(np.float32)
        sizes = [len(vectors)]
        while sizes[-1] > LAYER_FACTOR * LINKS:
            sizes.append(sizes[-1] // LAYER_FACTOR)
        return cls(vectors, [_link_layer(lifted[:n]) for n in sizes])

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, vectors=self.vectors, **{f"layer{i}": x for i, x in enumerate(self.layers)})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Graph":
        held = np.load(io.BytesIO(data))
        return cls(held["vectors"], [held[f"layer{i}"] for i in range(len(held.files) - 1)])

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """For each query, up to ``beam`` nodes with large inner products, largest first; -1 pads.

        A graph with no more nodes than that returns them all.
        """
        if len(self.vectors) <= beam:
            return _top(queries.astype(np.float32) @ self.vectors.T, beam)
        out = []
        for block in _blocks(len(queries), len(self.vectors)):
            part = queries[block].astype(np.float32)
            found = np.zeros((len(part), 1), np.int64)
            for layer in reversed(self.layers[1:]):
                found = self._walk(part, found, layer, 8)
            out.append(self._walk(part, found, self.layers[0], beam))
        return np.concatenate(out) if out else np.zeros((0, beam), np.int64)

    def fit_beam(self, k: int, recall: float = RECALL) -> int:
        """The narrowest beam, by doubling, that finds a share ``recall`` of the true ``k`` nearest of some nodes.

        Vectors without clusters need wider beams than clustered ones. At the
        widest, a search compares all nodes.
        """
        asked = self.vectors[np.linspace(0, len(self.vectors) - 1, min(_TRIED, len(self.vectors))).astype(int)]
        nearest, beam = _top(asked @ self.vectors.T, k), BEAM
        while beam < len(self.vectors):
            found = self.search(asked, beam)
            if np.mean([np.isin(near, got).mean() for near, got in zip(nearest, found)]) >= recall:
                break
            beam *= 2
        return beam

    def _walk(self, queries: np.ndarray, starts: np.ndarray, links: np.ndarray, beam: int) -> np.ndarray:
        """Best-first search of one layer for all queries at once, some expansions each per step."""
        rows = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column stands for -1
        seen[:, -1] = True
        nodes = np.full((len(queries), beam), -1, np.int64)
        nodes[:, :min(beam, starts.shape[1])] = starts[:, :beam]
        seen[rows, nodes] = True
        value = np.where(nodes < 0, -np.inf, np.einsum("qcd,qd->qc", self.vectors[nodes], queries))
        done = nodes < 0
        while not done.all():
            at = np.argsort(np.where(done, np.inf, -value), axis=1, kind="stable")[:, :-(-beam // _STEPS)]
            open_ = ~np.take_along_axis(done, at, 1)
            np.put_along_axis(done, at, True, 1)
            new = np.where(open_[:, :, None], links[np.take_along_axis(nodes, at, 1)], -1).reshape(len(queries), -1)
            new = np.sort(new, axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[seen[rows, new]] = -1
            seen[rows, new] = True
            reached = np.where(new < 0, -np.inf, np.einsum("qcd,qd->qc", self.vectors[new], queries))
            all_nodes, all_values = np.concatenate([nodes, new], 1), np.concatenate([value, reached], 1)
            best = _top(all_values, beam)
            nodes, value = np.take_along_axis(all_nodes, best, 1), np.take_along_axis(all_values, best, 1)
            done = np.take_along_axis(np.concatenate([done, new < 0], 1), best, 1)
        return nodes
