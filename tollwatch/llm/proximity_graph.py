"""Build and search a flat proximity graph over the unit vectors of one shard.

See Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single
Node" (2019). This implementation batches graph traversals so that NumPy can vectorize them.
"""

from collections.abc import Iterator

import numpy as np

BLOCK = 256
# Prune the edge to a candidate if another neighbour is closer to it by more than this factor.
ALPHA = 1.2


class ProximityGraph:
    """``edges[i]`` lists the neighbours of vector ``i``, padded with ``len(vectors)``."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray):
        self._none = len(vectors)
        self._vectors = np.pad(vectors.astype(np.float32), ((0, 1), (0, 0)))
        self._edges = np.pad(edges, ((0, 1), (0, 0)), constant_values=self._none)
        self.medoid = int((vectors @ vectors.sum(axis=0)).argmax())

    @property
    def edges(self) -> np.ndarray:
        return self._edges[:-1]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "ProximityGraph":
        """Insert the vectors in growing batches, then reinsert them all with relaxed pruning."""
        size = len(vectors)
        graph = cls(vectors, np.full((size, degree), size))
        num_inserted = 0
        while num_inserted < size:
            batch = np.arange(
                num_inserted, min(2 * num_inserted + 1, num_inserted + BLOCK, size)
            )
            graph._insert(batch, beam, alpha=1.0)
            num_inserted += len(batch)
        for start in range(0, size, BLOCK):
            graph._insert(np.arange(start, min(start + BLOCK, size)), beam, ALPHA)
        return graph

    def search_range(
        self, queries: np.ndarray, entry_points: np.ndarray, radius: float, beam: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index and the nodes found with cosine similarity >= ``radius``.

        Greedy search starts at the medoid and at the query's entry point. The results are then
        expanded along edges in both directions until no new vectors within the radius are found, so
        the beam width does not limit the number of matches. Queries without a match are skipped.
        """
        adjacency = np.zeros((self._none + 1, self._none + 1), bool)
        adjacency[np.arange(self._none + 1)[:, None], self._edges] = True
        adjacency = (adjacency | adjacency.T)[:-1, :-1]
        queries = queries.astype(np.float32)
        for start in range(0, len(queries), BLOCK):
            block = slice(start, start + BLOCK)
            nearest, cosines = self._search(queries[block], entry_points[block], beam)
            for row in np.flatnonzero(cosines[:, 0] >= radius):
                matches = [nearest[row, cosines[row] >= radius]]
                unvisited = np.ones(self._none, bool)
                unvisited[matches[0]] = False
                while len(matches[-1]):
                    frontier = np.flatnonzero(
                        adjacency[matches[-1]].any(axis=0) & unvisited
                    )
                    unvisited[frontier] = False
                    matches.append(
                        frontier[
                            self._vectors[frontier] @ queries[start + row] >= radius
                        ]
                    )
                yield start + row, np.concatenate(matches)

    def _search(
        self, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``beam`` nodes from greedy search and their cosines, nearest first."""
        nearest = np.full((len(queries), beam), self._none)
        cosines = np.full((len(queries), beam), -np.inf, np.float32)
        visited, expanded = np.zeros((2, len(queries), self._none + 1), bool)
        visited[:, -1] = expanded[:, -1] = True
        active = np.arange(len(queries))
        extra_entry_points = np.where(
            entry_points == self.medoid, self._none, entry_points
        )
        candidates = np.column_stack(
            [np.full(len(queries), self.medoid), extra_entry_points]
        )
        while len(active):
            rows = active[:, None]
            scores = (
                self._vectors.take(candidates, axis=0) @ queries[active, :, None]
            )[..., 0]
            scores[visited[rows, candidates]] = -np.inf
            visited[rows, candidates] = True
            scores = np.hstack([cosines[active], scores])
            pool = np.hstack([nearest[active], candidates])
            best = np.argsort(-scores, axis=1)[:, :beam]
            best += np.arange(0, pool.size, pool.shape[1])[:, None]
            cosines[active], nearest[active] = scores.take(best), pool.take(best)

            unexpanded = ~expanded[rows, nearest[active]]
            has_unexpanded = unexpanded.any(axis=1)
            active = active[has_unexpanded]
            current = nearest[active, unexpanded[has_unexpanded].argmax(axis=1)]
            expanded[active, current] = True
            candidates = self._edges[current]
        return np.where(cosines == -np.inf, self._none, nearest), cosines

    def _insert(self, batch: np.ndarray, beam: int, alpha: float) -> None:
        nearest, _ = self._search(self._vectors[batch], batch, beam)
        self._prune(batch, nearest, alpha)

        # Add reverse edges. Each target considers only its shortest new incoming edges.
        degree = self._edges.shape[1]
        sources = np.repeat(batch, degree)
        targets = self._edges[batch].ravel()
        cosines = (self._vectors[sources] * self._vectors[targets]).sum(axis=1)
        order = np.lexsort((-cosines, targets))[: (targets != self._none).sum()]
        nodes, offsets, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        columns = np.arange(len(order)) - offsets[rows]
        candidates = np.full((len(nodes), degree), self._none)
        candidates[rows[columns < degree], columns[columns < degree]] = sources[order][
            columns < degree
        ]
        for start in range(0, len(nodes), BLOCK):
            self._prune(
                nodes[start : start + BLOCK], candidates[start : start + BLOCK], alpha
            )

    def _prune(
        self, nodes: np.ndarray, new_candidates: np.ndarray, alpha: float
    ) -> None:
        """Apply robust pruning: keep the nearest candidate, drop those it occludes, and repeat."""
        candidates = np.sort(np.hstack([self._edges[nodes], new_candidates]), axis=1)
        candidates = candidates[
            :, : max((candidates != self._none).sum(axis=1).max(), 1)
        ]
        vectors = self._vectors.take(candidates, axis=0)
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - (vectors @ self._vectors[nodes, :, None])[..., 0]
        scaled_pairwise_distances = alpha**2 * (
            1 - vectors @ vectors.transpose(0, 2, 1).copy()
        )
        is_duplicate = np.diff(candidates, axis=1, prepend=-1) == 0
        distances[
            is_duplicate | (candidates == self._none) | (candidates == nodes[:, None])
        ] = np.inf
        rows = np.arange(len(nodes))
        for slot in range(self._edges.shape[1]):
            best = distances.argmin(axis=1)
            has_candidate = distances[rows, best] < np.inf
            self._edges[nodes, slot] = np.where(
                has_candidate, candidates[rows, best], self._none
            )
            distances[scaled_pairwise_distances[rows, best] < distances] = np.inf
            distances[rows, best] = np.inf
