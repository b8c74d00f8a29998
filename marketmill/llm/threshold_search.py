"""Fagin's threshold algorithm: exact top-k search within score ranges, using sorted lists.

Each dimension has a list of row indices sorted by value. A query scans each list from the top if
its weight is positive and from the bottom otherwise, and computes the full score of every row it
visits. The threshold, the dot product of the query and the last values read, is an upper bound on
the score of any unvisited row. A top-k buffer is complete once the threshold is strictly below its
kth score: at equality an unvisited row could still win the tie-break.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

import numpy as np

INITIAL_DEPTH = 8
DEPTH_GROWTH_FACTOR = 4


def _select_int_dtype(bound: float) -> type:
    """Return a dtype for magnitudes up to ``bound``. int32 halves memory reads during scoring."""
    return np.int32 if bound < 2**31 else np.int64


class TopKBuffer:
    """The running top ``k`` ``rows`` with ``scores`` in ``[low, high]``, by descending score."""

    def __init__(self, low: int, high: int, k: int):
        self.low, self.high, self.k = low, high, k
        self.rows = self.scores = np.empty(0, np.int64)

    def is_open(self, threshold: int) -> bool:
        """Return whether a row scoring at most ``threshold`` could still enter the buffer."""
        return min(threshold, self.high) >= self.low

    def offer(self, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge in scored rows. Ties go to the lower index, and the kth score becomes ``low``."""
        in_range = np.flatnonzero((scores >= self.low) & (scores <= self.high))
        if len(in_range):
            rows = np.concatenate([self.rows, rows[in_range]])
            scores = np.concatenate([self.scores, scores[in_range]])
            top_k = np.lexsort((rows, -scores))[: self.k]
            self.rows, self.scores = rows[top_k], scores[top_k]
            if len(top_k) == self.k:
                self.low = int(self.scores[-1])


class SortedListIndex:
    """An index of integer vectors, with row indices sorted by ascending value per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.magnitudes = np.abs(vectors).max(axis=0).astype(float)
        self.vectors = vectors.astype(_select_int_dtype(self.magnitudes.max()))
        self.lists = np.empty(vectors.shape[::-1], np.int32)
        for dimension, values in enumerate(vectors.T):
            self.lists[dimension] = np.argsort(values)

    def fill(
        self, buffers: Sequence[TopKBuffer], query: np.ndarray, allowed: np.ndarray
    ) -> int:
        """Fill a query's buffers from the ``allowed`` rows and return the number of rows scored.

        The lists are scanned in growing batches, so each step is a few vectorised operations.
        """
        query = query.astype(_select_int_dtype(np.abs(query) @ (self.magnitudes + 1)))
        # An all-zero query gives every row the same score, so scanning any one list is enough.
        dimensions = np.flatnonzero(query) if query.any() else np.arange(1)
        weights = query[dimensions]
        n_rows = len(self.vectors)
        descending_dims = dimensions[weights > 0]
        ascending_dims = dimensions[weights <= 0]
        unvisited, depth, n_scored = allowed.copy(), 0, 0
        buffers = [buffer for buffer in buffers if buffer.is_open(buffer.high)]
        while buffers and unvisited.any():
            start = depth
            depth = min(max(DEPTH_GROWTH_FACTOR * depth, INITIAL_DEPTH), n_rows)
            in_batch = np.zeros(n_rows, bool)
            in_batch[self.lists[descending_dims, n_rows - depth : n_rows - start]] = (
                True
            )
            in_batch[self.lists[ascending_dims, start:depth]] = True
            rows = np.flatnonzero(in_batch & unvisited)
            unvisited[rows] = False
            scores = np.einsum("ij,j->i", self.vectors.take(rows, axis=0), query)
            n_scored += len(rows)
            for buffer in buffers:
                buffer.offer(rows, scores)

            last_rows = self.lists[
                dimensions, np.where(weights > 0, n_rows - depth, depth - 1)
            ]
            last_values = self.vectors[last_rows, dimensions]
            # These values come from different rows, so the dot product may overflow int64.
            threshold = sum(map(operator.mul, weights.tolist(), last_values.tolist()))
            buffers = [buffer for buffer in buffers if buffer.is_open(threshold)]
        return n_scored
