"""Coarse quantization: cluster vectors into cells by cosine similarity to avoid full scans."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, desc, lit, pmod, xxhash64

SAMPLES_PER_CELL = 64
K_MEANS_STEPS = 8
_BLOCK_ROWS = 1024


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors of any magnitude to unit length and return them as float32."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class CoarseQuantizer:
    """A quantizer with one cell per unit centroid, plus a final cell for mismatched dimensions."""

    centroids: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, rows_per_cell: int, max_sample_values: int
    ) -> CoarseQuantizer:
        """Fit spherical k-means on a sample of the vectors with the most common ``dimension``."""
        dim_counts = vectors.groupBy("dimension").count()
        dimension, n_rows = dim_counts.orderBy(desc("count"), "dimension").first() or (
            1,
            0,
        )
        if not n_rows:
            return cls(np.ones((1, 1), np.float32))
        max_cells = max(max_sample_values // (dimension * SAMPLES_PER_CELL), 1)
        n_cells = min(math.ceil(n_rows / rows_per_cell), max_cells)
        n_samples = n_cells * SAMPLES_PER_CELL
        id_hash = pmod(xxhash64("vec_id"), lit(2**52))
        is_sampled = (col("dimension") == dimension) & (
            id_hash / 2**52 * n_rows < 2 * n_samples
        )
        sample_df = (
            vectors.filter(is_sampled)
            .orderBy(id_hash)
            .limit(n_samples)
            .select("embedding")
        )
        sample = l2_normalize(to_matrix(sample_df.toArrow()["embedding"]))

        model = cls(np.unique(sample[:n_cells], axis=0))
        for _ in range(K_MEANS_STEPS):
            cell_ids = np.concatenate(
                [block.argmax(axis=1) for block in model._nearness(sample)]
            )
            # Start from a fraction of the previous centroid so that empty cells stay in place.
            sums = model.centroids / np.float32(math.pi)
            np.add.at(sums, cell_ids, sample)
            model = cls(l2_normalize(sums))
        return model

    def __len__(self) -> int:
        return len(self.centroids) + 1

    def nearest(
        self, n_cells: int, sizes: np.ndarray | None = None, min_rows: int = 0
    ) -> Column:
        """Return the ids of the ``n_cells`` cells nearest to each ``embedding``, nearest first.

        If cell ``sizes`` are given, more cells are added until they cover ``min_rows`` rows.
        """
        sizes = np.zeros(len(self), int) if sizes is None else sizes
        n_centroids, dimension = self.centroids.shape

        def iter_nearest_cells(vectors: pa.Array) -> Iterator[np.ndarray]:
            for block in self._nearness(l2_normalize(to_matrix(vectors))):
                if n_cells == 1 and not min_rows:
                    yield from block.argmax(axis=1, keepdims=True)
                    continue
                for order in np.argsort(-block, axis=1, kind="stable"):
                    yield order[
                        : max(n_cells, sizes[order].cumsum().searchsorted(min_rows) + 1)
                    ]

        @arrow_udf("array<bigint>")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            dim_mask = pc.equal(pc.list_value_length(vectors), dimension)
            nearest = iter_nearest_cells(vectors.filter(dim_mask))
            cells = [
                next(nearest) if matches else [n_centroids]
                for matches in dim_mask.to_pylist()
            ]
            return pa.array(cells, pa.list_(pa.int64()))

        return assign_cells("embedding")

    def _nearness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(vectors), _BLOCK_ROWS):
            yield vectors[start : start + _BLOCK_ROWS] @ self.centroids.T
