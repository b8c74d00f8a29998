"""A hierarchical navigable small-world (HNSW) index over the vectors of one shard.

Follows Malkov and Yashunin (2018), using inner product similarity. Node ids are assigned in
descending level order, so a layer of size n contains nodes 0 to n - 1. Each layer is a dense
adjacency array with a fixed number of slots per node, where -1 marks an empty slot. Searches run
in batches so that NumPy can vectorize each step across queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_NODE = -1
# Nodes expanded per search step, and the beam width in the upper layers.
_EXPANSIONS_PER_STEP = 6
_DESCENT_BEAM_WIDTH = 4
# Limits on the queries per batch and on the size of the batch's visited-node table.
_MAX_BATCH_SIZE = 256
_MAX_VISITED_CELLS = 2**23
_CACHED_VALUES = 2**16

# Beam entries pack a 32-bit score, a node id and this flag into integers that sort nearest first.
_EXPANDED_FLAG = 1
_NO_ENTRY = np.iinfo(np.int64).max


def _pack_entries(nodes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    # Float bit patterns sort numerically once the non-sign bits of negative values are flipped.
    bits = np.negative(scores).view(np.int32).astype(np.int64)
    return (bits ^ (bits >> 31 & 0x7FFFFFFF)) << 32 | nodes << 1


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


@dataclass(frozen=True)
class HnswGraph:
    """An HNSW graph of float32 ``vectors`` with one adjacency array per layer, bottom first."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, n_links: int, beam_width: int) -> HnswGraph:
        """Build a graph from randomly ordered vectors, promoting one in ``n_links`` per layer.

        The maximum degree is ``n_links`` in the upper layers and twice that in the bottom layer.
        """
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * n_links:
            sizes.append(sizes[-1] // n_links)
        graph = cls(vectors, [])
        for size in reversed(sizes):
            max_degree = 2 * n_links if size == len(vectors) else n_links
            graph = cls(
                vectors,
                [graph._layer_below(size, max_degree, beam_width), *graph.layers],
            )
        return graph

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return ``k`` approximate nearest neighbours per query, nearest first, padded with -1."""
        results = []
        for start in range(0, len(queries), self._lockstep):
            batch = queries[start : start + self._lockstep]
            nodes = np.zeros((len(batch), 1), np.int32)
            for level, layer in reversed(list(enumerate(self.layers))):
                nodes = self._search_layer(
                    layer, batch, nodes, _DESCENT_BEAM_WIDTH if level else k
                )
            results.append(nodes)
        return np.concatenate(results)

    @property
    def _lockstep(self) -> int:
        return min(max(_MAX_VISITED_CELLS // len(self.vectors), 1), _MAX_BATCH_SIZE)

    def _layer_below(self, size: int, max_degree: int, beam_width: int) -> np.ndarray:
        """Build a layer of the first ``size`` nodes in batches, entering via the upper layers."""
        layer = np.full((size, max_degree), NO_NODE, np.int32)
        upper_size = len(self.layers[0]) if self.layers else size
        start = 1
        while start < size:
            batch = np.arange(
                start, min(start + min(start // 4 + 1, self._lockstep), size)
            )
            queries = self.vectors[batch]
            if start < upper_size:
                entry_points = np.zeros((len(batch), 1), np.int32)
            else:
                entry_points = self.search(queries, _DESCENT_BEAM_WIDTH)
            nearest = self._search_layer(layer, queries, entry_points, beam_width)
            # Earlier nodes in this batch are not in the graph yet, so score them directly.
            scores = np.where(
                np.tri(len(batch), k=-1, dtype=bool), queries @ queries.T, -np.inf
            )
            in_batch = batch[np.argsort(-scores, axis=1)[:, :max_degree]]
            candidates = np.hstack(
                [nearest, np.where(in_batch < batch[:, None], in_batch, NO_NODE)]
            )
            neighbours = self._diverse(batch, candidates, max_degree // 2)
            layer[batch, : neighbours.shape[1]] = neighbours
            self._link_back(layer, batch, neighbours)
            start += len(batch)
        return layer

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run best-first search from ``entry_points`` until every node in the beam is expanded."""
        # Each query's first cell is a sentinel for NO_NODE and is marked as visited up front.
        n_cells = len(layer) + 1
        visited = np.zeros(len(queries) * n_cells, np.int16)
        visited[::n_cells] = 1
        beam = np.full((len(queries), beam_width), _NO_ENTRY)
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            cells = candidates + (active * n_cells + 1)[:, None]
            rows, slots = np.nonzero(visited.take(cells) == 0)
            # Deduplicate slots that reference the same unvisited node; the last write wins.
            cells = cells[rows, slots]
            visited[cells] = slots + 1
            is_last = visited.take(cells) == slots + 1
            rows, slots = rows[is_last], slots[is_last]

            merged = np.full((len(active), beam_width + candidates.shape[1]), _NO_ENTRY)
            merged[:, :beam_width], nodes = beam[active], candidates[rows, slots]
            scores = self._products(queries, active[rows], nodes)
            merged[rows, beam_width + slots] = _pack_entries(nodes, scores)
            merged.sort(axis=1)
            beam[active] = merged[:, :beam_width]

            is_open = merged[:, :beam_width] & _EXPANDED_FLAG == 0
            active = active[is_open.any(axis=1)]
            is_open = is_open[is_open.any(axis=1)]
            open_rank = is_open.cumsum(axis=1) - 1
            rows, cols = np.nonzero(is_open & (open_rank < _EXPANSIONS_PER_STEP))
            links = np.full(
                (len(active), _EXPANSIONS_PER_STEP, layer.shape[1]), NO_NODE, np.int32
            )
            links[rows, open_rank[rows, cols]] = layer[
                _unpack_node_ids(beam[active[rows], cols])
            ]
            beam[active[rows], cols] |= _EXPANDED_FLAG
            candidates = links.reshape(
                len(active), _EXPANSIONS_PER_STEP * layer.shape[1]
            )
        return _unpack_node_ids(beam)

    def _products(
        self, queries: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute inner products of (query, node) pairs in chunks that fit the CPU cache."""
        products = np.empty(len(rows), np.float32)
        step = max(_CACHED_VALUES // queries.shape[1], 1)
        for chunk in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            pairs = queries.take(rows[chunk], axis=0), self.vectors.take(
                nodes[chunk], axis=0
            )
            products[chunk] = np.einsum("ij,ij->i", *pairs)
        return products

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select up to ``k`` neighbours per node using the HNSW diversity heuristic.

        Candidates are considered nearest first, and pruned if they are closer to an already
        selected neighbour than to the node. Pruned candidates backfill any remaining slots.
        """
        row_index = np.arange(len(nodes))[:, None]
        rows, slots = np.nonzero(candidates != NO_NODE)
        scores = np.full(candidates.shape, -np.inf, np.float32)
        scores[rows, slots] = self._products(
            self.vectors, nodes[rows], candidates[rows, slots]
        )
        order = (row_index, np.argsort(-scores, axis=1, kind="stable"))
        candidates = candidates[order]
        scores = scores[order]
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            rest = slice(rank + 1, None)
            is_selected[:, rest] &= ~(
                dominates[:, rank, rest] & is_selected[:, rank, None]
            )
        return candidates[
            row_index, np.argsort(~is_selected, axis=1, kind="stable")[:, :k]
        ]

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add backlinks from ``neighbours`` to ``new_nodes``, pruning lists that overflow.

        Pruning leaves a few empty slots so that it need not run again for every new backlink.
        """
        rows, cols = np.nonzero(neighbours != NO_NODE)
        by_target = np.argsort(neighbours[rows, cols], kind="stable")
        sources = new_nodes[rows[by_target]]
        targets, starts, counts = np.unique(
            neighbours[rows, cols][by_target], return_index=True, return_counts=True
        )
        max_degree = layer.shape[1]
        n_retained = max_degree - max_degree // 6
        # Bucket targets by backlink count to minimize padding.
        widths = 2 ** np.ceil(np.log2(counts)).astype(int)
        for width in np.unique(widths):
            in_bucket = widths == width
            offsets = np.arange(width)
            backlinks = sources.take(starts[in_bucket, None] + offsets, mode="clip")
            backlinks = np.where(offsets < counts[in_bucket, None], backlinks, NO_NODE)
            nodes = targets[in_bucket]
            links = -np.sort(-np.hstack([layer[nodes], backlinks]), axis=1)
            is_full = links[:, max_degree] != NO_NODE
            links[is_full, :n_retained] = self._diverse(
                nodes[is_full], links[is_full], n_retained
            )
            links[is_full, n_retained:] = NO_NODE
            layer[nodes] = links[:, :max_degree]
