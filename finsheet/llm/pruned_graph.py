"""A flat proximity graph over one shard's unit vectors (Subramanya et al., NeurIPS 2019).

Robust pruning drops the edge to a candidate that is much closer to an already selected neighbour. The remaining edges
point in diverse directions, so greedy search converges in few hops. Searches and insertions are batched.
"""

from __future__ import annotations

import numpy as np

DEGREE = 16
"""Maximum out-degree after pruning. A node may accumulate twice as many edges before it is pruned again."""
ALPHA = 1.2
NUM_MEDOIDS = 8
INSERTED_AT_ONCE, QUERIES_AT_ONCE = 128, 384
# Range search widens its radius by this factor, as some in-range points are only reachable via out-of-range ones.
DETOUR_FACTOR = 1.5
# When a step reaches more than this fraction of all pairs, one matrix product is faster than per-pair dot products.
DENSITY_THRESHOLD = 1 / 16
ELEMENTS_PER_BATCH = 2**15

_EXPANDED, _LOW_HALF = 1, 2**32 - 1


class PrunedGraph:
    """Proximity graph. ``neighbours`` has a row of node ids per vector, padded with the sentinel ``len(vectors)``."""

    def __init__(self, vectors: np.ndarray, neighbours: np.ndarray):
        self._none = len(vectors)
        self._vectors = np.r_[vectors, np.zeros_like(vectors[:1])].astype(np.float32)
        self.neighbours, self.medoids = neighbours, _select_medoids(self._vectors[:-1])

    @classmethod
    def build(cls, vectors: np.ndarray, beam_width: int) -> PrunedGraph:
        """Insert the medoids, then the remaining vectors in batches that are small relative to the current graph."""
        graph = cls(vectors, np.full((len(vectors), 2 * DEGREE), len(vectors)))
        pending = np.setdiff1d(np.arange(len(vectors)), graph.medoids)
        while len(pending):
            batch, pending = np.split(
                pending,
                [min(max((len(vectors) - len(pending)) // 2, 1), INSERTED_AT_ONCE)],
            )
            nearest, _ = graph.search(graph._vectors[batch], beam_width)
            graph.neighbours[batch] = graph._pruned(
                batch, np.c_[nearest, np.tile(graph.medoids, (len(batch), 1))]
            )
            graph._link_back(batch)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search greedily from the medoids; return the ``beam_width`` best nodes per query and their cosines."""
        visited = np.zeros((len(queries), self._none + 1), bool)
        visited[:, self._none] = True
        empty_entry = _pack_beam_entries(np.float32([-np.inf]), self._none) | _EXPANDED
        beams = np.full((len(queries), beam_width), empty_entry)
        active = np.arange(len(queries))
        candidates = np.tile(self.medoids, (len(queries), 1))
        while len(active):
            flat_indices = candidates + active[:, None] * visited.shape[1]
            unvisited = np.flatnonzero(~visited.take(flat_indices))
            visited.put(flat_indices.take(unvisited), True)
            nodes = candidates.take(unvisited)
            new_entries = np.full(candidates.shape, empty_entry)
            new_entries.put(
                unvisited,
                _pack_beam_entries(
                    self._cosines(
                        nodes, queries, active.take(unvisited // candidates.shape[1])
                    ),
                    nodes,
                ),
            )
            best = np.sort(np.hstack([beams[active], new_entries]), axis=1)[
                :, :beam_width
            ]
            to_expand = np.arange(len(best)), (best & _EXPANDED).argmin(axis=1)
            has_unexpanded = best[to_expand] & _EXPANDED == 0
            best[to_expand] |= _EXPANDED
            beams[active] = best
            active = active[has_unexpanded]
            candidates = self.neighbours[
                _unpack_beam_entries(best[to_expand][has_unexpanded])[0]
            ]
        return _unpack_beam_entries(beams)

    def range_search(
        self, queries: np.ndarray | None, min_cosine: float, beam_width: int
    ) -> np.ndarray:
        """Return a query-by-node mask of candidates that may be in range. Pass None to query the graph's own vectors.

        Once greedy search reaches the range, breadth-first search expands every in-range node, with no beam limit.
        """
        is_self_query = queries is None
        queries = self._vectors[:-1] if is_self_query else queries.astype(np.float32)
        relaxed_threshold = 1 - DETOUR_FACTOR**2 * (1 - min_cosine) - 1e-5
        found = np.eye(self._none + 1, len(queries), dtype=bool) & is_self_query
        for batch in np.array_split(
            np.arange(len(queries)), -(-len(queries) // QUERIES_AT_ONCE)
        ):
            nodes, cosines = self.search(queries[batch], beam_width)
            found[nodes, batch[:, None]] |= cosines >= relaxed_threshold
        edges, frontier = self._edges_both_ways(), found
        while frontier.any():
            frontier = self._in_range(
                _expand_frontier(frontier, *edges) & ~found, queries, relaxed_threshold
            )
            found |= frontier
        return found[:-1].T

    def _cosines(
        self, nodes: np.ndarray, queries: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of each (node, query index) pair, in batches that fit in the CPU cache."""
        cosines = np.empty(len(nodes), np.float32)
        batch_size = max(1, ELEMENTS_PER_BATCH // queries.shape[1])
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(nodes), batch_size)
        ):
            np.einsum(
                "ij,ij->i",
                self._vectors.take(nodes[batch], 0),
                queries.take(query_indices[batch], 0),
                out=cosines[batch],
            )
        return cosines

    def _in_range(
        self, reached: np.ndarray, queries: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Filter the node-by-query mask ``reached`` to pairs with a similarity of at least ``min_cosine``."""
        if np.count_nonzero(reached) > DENSITY_THRESHOLD * reached.size:
            return reached & (self._vectors @ queries.T >= min_cosine)
        nodes, query_indices = np.divmod(np.flatnonzero(reached), len(queries))
        reached[nodes, query_indices] = (
            self._cosines(nodes, queries, query_indices) >= min_cosine
        )
        return reached

    def _edges_both_ways(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sources and targets of all forward and reverse edges, sorted by target."""
        is_edge = self.neighbours != self._none
        sources = np.nonzero(is_edge)[0]
        targets = self.neighbours[is_edge]
        edges = np.sort(np.r_[sources << 32 | targets, targets << 32 | sources])
        return edges & _LOW_HALF, edges >> 32

    def _pruned(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Select neighbours nearest first, skipping candidates ``ALPHA`` times closer to one already selected."""
        vectors = self._vectors[candidates]
        rows = np.arange(len(nodes))
        distances = 1 - (vectors @ self._vectors[nodes, :, None])[..., 0]
        distances[(candidates == self._none) | (candidates == nodes[:, None])] = np.inf
        scaled_pair_distances = ALPHA**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
        selected = np.full((len(nodes), 2 * DEGREE), self._none)
        for slot in range(DEGREE):
            nearest = distances.argmin(axis=1)
            selected[:, slot] = np.where(
                distances[rows, nearest] < np.inf, candidates[rows, nearest], self._none
            )
            distances[
                (scaled_pair_distances[rows, nearest] <= distances)
                | (candidates == selected[:, slot, None])
            ] = np.inf
        return selected

    def _link_back(self, new_nodes: np.ndarray) -> None:
        """Add reverse edges to ``new_nodes`` from their neighbours, pruning any node that exceeds the degree limit."""
        targets = np.setdiff1d(self.neighbours[new_nodes], self._none)
        reverse_edges = np.full((self._none + 1, len(new_nodes)), self._none)
        reverse_edges[
            self.neighbours[new_nodes], np.arange(len(new_nodes))[:, None]
        ] = new_nodes[:, None]
        merged = np.sort(
            np.c_[self.neighbours[targets], reverse_edges[targets]], axis=1
        )
        self.neighbours[targets] = merged[:, : 2 * DEGREE]
        degrees = (merged != self._none).sum(axis=1)
        if (over_limit := degrees > 2 * DEGREE).any():
            self.neighbours[targets[over_limit]] = self._pruned(
                targets[over_limit], merged[over_limit, : degrees.max()]
            )


def _pack_beam_entries(cosines: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
    """Pack beam entries into integers that sort nearest first: distance bits, node id, then the ``_EXPANDED`` bit."""
    return np.maximum(1 - cosines, 0).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _unpack_beam_entries(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack beam entries into node ids and cosine similarities."""
    return (entries & _LOW_HALF) >> 1, 1 - (entries >> 32).astype(np.int32).view(
        np.float32
    )


def _expand_frontier(
    frontier: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return a node-by-query mask of the nodes one hop from each frontier, bit-packing 64 queries per word."""
    num_queries = frontier.shape[1]
    bitsets = np.packbits(
        np.pad(frontier, ((0, 0), (0, -num_queries % 64))), axis=1
    ).view(np.uint64)
    is_frontier_edge = bitsets.any(axis=1)[sources]
    sources = sources[is_frontier_edge]
    targets = targets[is_frontier_edge]
    group_starts = np.flatnonzero(np.diff(targets, prepend=-1))
    reached = np.zeros_like(bitsets)
    reached[targets[group_starts]] = np.bitwise_or.reduceat(
        bitsets.take(sources, 0), group_starts
    )
    return np.unpackbits(reached.view(np.uint8), axis=1, count=num_queries).view(bool)


def _select_medoids(vectors: np.ndarray) -> np.ndarray:
    """Select a medoid for each of a few farthest-first seeds, so that no dense cluster holds every entry point."""
    cosines = vectors @ vectors[:1].T
    for _ in range(NUM_MEDOIDS - 1):
        cosines = np.c_[cosines, vectors @ vectors[cosines.max(axis=1).argmin()]]
    assignments = cosines.argmax(axis=1)
    return np.unique(
        [
            (vectors @ vectors[assignments == cluster].sum(axis=0)).argmax()
            for cluster in np.unique(assignments)
        ]
    )
