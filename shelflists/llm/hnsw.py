"""A hierarchical navigable small-world (HNSW) index (Malkov and Yashunin, 2018) for one shard.

Searches and insertions are batched so that each step is a vectorised array operation. Nodes must
be in random order, because the first 1/16 of a layer's nodes form the layer above it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LINKS_PER_INSERT = 16
MAX_DEGREE = 2 * _LINKS_PER_INSERT
_BUILD_BEAM_WIDTH = 48
_DESCENT_BEAM_WIDTH = 4

# Sentinel for an empty adjacency list slot. As an index, it selects the visited mask's last column.
_NO_NODE = -1

_MAX_INSERTIONS = 256
_WORKING_BYTES = 16 << 20


def _select_top_k(
    nodes: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` nodes of each row and their scores, in descending score order."""
    order = np.argsort(-scores, axis=1)[:, :k]
    scores = np.take_along_axis(scores, order, axis=1)
    return (
        np.where(scores > -np.inf, np.take_along_axis(nodes, order, axis=1), _NO_NODE),
        scores,
    )


@dataclass
class Graph:
    """An HNSW graph of unit vectors, with one adjacency array per layer, top layer first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "Graph":
        """Build the graph by inserting nodes in order. Upper layers are earlier snapshots of it."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] >= 2 * _LINKS_PER_INSERT:
            layer_sizes.insert(0, layer_sizes[0] // _LINKS_PER_INSERT)
        graph = cls(vectors, [])
        links = np.full((1, MAX_DEGREE), _NO_NODE, np.int32)
        for size in layer_sizes:
            n_inserted = len(links)
            links = np.pad(
                links, ((0, size - n_inserted), (0, 0)), constant_values=_NO_NODE
            )
            graph.layers.append(links)
            while n_inserted < size:
                step = min(
                    n_inserted,
                    _MAX_INSERTIONS,
                    graph._batch_size() // _DESCENT_BEAM_WIDTH + 1,
                )
                graph._insert(np.arange(n_inserted, min(n_inserted + step, size)))
                n_inserted += step
        return graph

    def within(
        self, queries: np.ndarray, threshold: float, beam_width: int
    ) -> Iterator[np.ndarray]:
        """Yield two-row arrays of (query, node) pairs with similarity of at least ``threshold``.

        The search expands from the beam's matches through matching neighbours, so a cluster of
        near-duplicates is found even with a narrow beam. If the beam is at least as wide as the
        shard, a brute-force search is used instead.
        """
        batch_size = self._batch_size()
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            if beam_width < len(self.vectors):
                pairs = self._spread(
                    batch, *self._descend(batch, beam_width), threshold
                )
            else:
                pairs = np.array(np.nonzero(batch @ self.vectors.T >= threshold))
            yield pairs + [[start], [0]]

    def _batch_size(self) -> int:
        n_nodes, n_dimensions = self.vectors.shape
        return max(_WORKING_BYTES // (n_nodes + 4 * MAX_DEGREE * n_dimensions), 1)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray, mask: np.ndarray):
        scores = (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(mask, scores, -np.inf)

    def _visits(self, nodes: np.ndarray) -> np.ndarray:
        visited = np.zeros((len(nodes), len(self.vectors) + 1), bool)
        visited[:, _NO_NODE] = True
        np.put_along_axis(visited, nodes, True, axis=1)
        return visited

    def _descend(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest bottom-layer nodes found for each query, and their similarities."""
        nodes = np.zeros((len(queries), 1), np.int32)
        for links in self.layers[:-1]:
            nodes, _ = self._search(
                links, queries, nodes, min(beam_width, _DESCENT_BEAM_WIDTH)
            )
        return self._search(self.layers[-1], queries, nodes, beam_width)

    def _search(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ):
        """Beam-search one layer, expanding each query's best unexpanded node until none remain."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=_NO_NODE,
        )
        is_unexpanded = nodes != _NO_NODE
        scores = self._similarities(queries, nodes, is_unexpanded)
        visited = self._visits(nodes)
        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            best = np.where(is_unexpanded[active], scores[active], -np.inf).argmax(
                axis=1
            )
            is_unexpanded[active, best] = False
            neighbours = links[nodes[active, best]]
            is_new = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            new_scores = self._similarities(queries[active], neighbours, is_new)
            candidate_scores = np.hstack([scores[active], new_scores])
            top_idx = np.argpartition(candidate_scores, MAX_DEGREE, axis=1)[
                :, MAX_DEGREE:
            ]
            top_idx += np.arange(len(active))[:, None] * candidate_scores.shape[1]
            scores[active] = candidate_scores.take(top_idx)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_idx)
            is_unexpanded[active] = np.hstack([is_unexpanded[active], is_new]).take(
                top_idx
            )
        return _select_top_k(nodes, scores, beam_width)

    def _spread(
        self,
        queries: np.ndarray,
        nodes: np.ndarray,
        scores: np.ndarray,
        threshold: float,
    ):
        visited = self._visits(nodes)
        query, slot = np.nonzero(scores >= threshold)
        match_batches = [np.array([query, nodes[query, slot]], np.int32)]
        batch_size = 4 * self._batch_size()
        for matches in match_batches:
            for start in range(0, matches.shape[1], batch_size):
                query, node = matches[:, start : start + batch_size]
                flat_idx = query[:, None] * visited.shape[1] + self.layers[-1][node]
                flat_idx = np.unique(
                    flat_idx[~visited.take(flat_idx)], return_counts=True
                )[0]
                visited.put(flat_idx, True)
                query, node = pairs = np.array(np.divmod(flat_idx, visited.shape[1]))
                is_match = (
                    np.einsum("ij,ij->i", queries[query], self.vectors[node])
                    >= threshold
                )
                match_batches.append(pairs[:, is_match])
        return np.hstack(match_batches)

    def _insert(self, new_nodes: np.ndarray) -> None:
        """Link new nodes to their nearest neighbours, existing or new, and add reverse links."""
        links = self.layers[-1]
        vectors = self.vectors[new_nodes]
        nodes, scores = self._descend(vectors, _BUILD_BEAM_WIDTH)
        batch_scores = np.where(
            np.tri(len(new_nodes), k=-1, dtype=bool), vectors @ vectors.T, -np.inf
        )
        nodes = np.hstack([nodes, np.broadcast_to(new_nodes, batch_scores.shape)])
        nearest = _select_top_k(
            nodes, np.hstack([scores, batch_scores]), _BUILD_BEAM_WIDTH
        )
        links[new_nodes, :_LINKS_PER_INSERT] = neighbours = self._diverse(
            *nearest, _LINKS_PER_INSERT
        )

        slot, source = np.nonzero(neighbours.T != _NO_NODE)
        by_target = np.argsort(neighbours[source, slot], kind="stable")
        source, target = (
            new_nodes[source[by_target]],
            neighbours[source, slot][by_target],
        )
        targets, offsets, row = np.unique(
            target, return_index=True, return_inverse=True
        )
        rank = np.arange(len(target)) - offsets[row]
        candidates = np.pad(
            links[targets], ((0, 0), (0, _LINKS_PER_INSERT)), constant_values=_NO_NODE
        )
        within_limit = rank < _LINKS_PER_INSERT
        candidates[row[within_limit], MAX_DEGREE + rank[within_limit]] = source[
            within_limit
        ]

        scores = self._similarities(
            self.vectors[targets], candidates, candidates != _NO_NODE
        )
        candidates, scores = _select_top_k(candidates, scores, candidates.shape[1])
        links[targets] = candidates[:, :MAX_DEGREE]
        to_prune = candidates[:, MAX_DEGREE] != _NO_NODE
        links[targets[to_prune]] = self._diverse(
            candidates[to_prune], scores[to_prune], MAX_DEGREE
        )

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours per row using the HNSW diversity heuristic.

        Candidates must be sorted by descending score. A candidate that is closer to an already
        selected neighbour than to the query is pruned, and only used to fill remaining slots.
        """
        vectors = self.vectors[nodes]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_pruned = nodes == _NO_NODE
        for slot in range(nodes.shape[1] - 1):
            is_pruned[:, slot + 1 :] |= (
                occludes[:, slot, slot + 1 :] & ~is_pruned[:, slot, None]
            )
        return np.take_along_axis(
            nodes, is_pruned.argsort(kind="stable")[:, :k], axis=1
        )
