"""Whiten embeddings using shifted CholeskyQR.

Forming a covariance matrix squares the condition number, so its eigendecomposition loses any
direction whose singular value is 1e8 times smaller than the largest. This module computes a QR
factorisation of the centred rows A instead. Each pass solves the rows against the triangular
factors found so far and accumulates their Gram matrix, whose Cholesky factor is the next factor. A
diagonal shift prevents Cholesky breakdown until the matrix is nearly orthonormal. The product of
the factors is R, which has the same singular values and right singular vectors as A.

Q is never materialised and input rows are never shuffled. Each pass shuffles one square matrix per
task, and the driver holds only a few such matrices regardless of the row count. R summarises the
fitted rows, so a fit can be updated incrementally without rereading earlier embeddings.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    posexplode,
    size,
    struct,
    when,
)

from marketmill.llm.frames import all_finite, with_struct_fields

log = logging.getLogger(__name__)

EPSILON = float(np.finfo(np.float64).eps)
# A Gram matrix with a condition number below this limit is factored at full precision.
MAX_CONDITION_NUMBER = 2.0


@dataclass(frozen=True)
class WhiteningModel:
    """The ``mean`` and principal ``components`` of ``n_rows`` vectors.

    Components are unit-length rows in descending order of variance. ``deviations`` are the
    population standard deviations along them, and ``explained`` is their explained variance ratio.
    """

    n_rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def applies_to(self, column: str) -> Column:
        """Return whether a row's vector is finite and matches the model's dimensionality."""
        return _is_valid_vector(column, len(self.mean))


@dataclass(frozen=True)
class Factorisation:
    """The ``mean`` of ``n_rows`` vectors, and their centred R factor as ``triangle * unit``.

    The scale factor ``unit`` is a power of two, or 0 if the vectors have no variance.
    """

    n_rows: int
    mean: np.ndarray
    triangle: np.ndarray
    unit: float

    def whitening(self, n_components: int | None = None) -> WhiteningModel:
        """Build a model from the top ``n_components`` (default all); see :func:`fit_whitening`."""
        n_rows = self.n_rows
        mean = self.mean
        n_dims = len(self.mean)
        if not self.unit:
            return WhiteningModel(
                n_rows, mean, np.empty((0, n_dims)), np.empty(0), np.empty(0)
            )
        _, singular_values, components = np.linalg.svd(self.triangle)
        deviations = singular_values / math.sqrt(n_rows) * self.unit
        tolerance = n_dims * EPSILON * max(deviations[0], np.abs(mean).max())
        selected = np.flatnonzero(deviations > tolerance)[:n_components]
        largest = np.take_along_axis(
            components, np.abs(components).argmax(1, keepdims=True), 1
        )
        explained = singular_values**2 / np.sum(singular_values**2)
        signed = components * np.sign(largest)
        return WhiteningModel(
            n_rows, mean, signed[selected], deviations[selected], explained[selected]
        )

    def merged(self, other: Factorisation) -> Factorisation:
        """Merge two factorisations. Their dimensions must match unless one is empty."""
        if not (self.n_rows and other.n_rows):
            return self if self.n_rows else other
        if len(self.mean) != len(other.mean):
            raise ValueError(
                f"the vectors have {len(self.mean)} and {len(other.mean)} entries"
            )
        n_rows = self.n_rows + other.n_rows
        mean_diff = other.mean - self.mean
        if not (
            unit := max(
                self.unit, other.unit, _power_of_two_scale(np.abs(mean_diff).max())
            )
        ):
            return replace(self, n_rows=n_rows)
        # This extra row accounts for recentring both inputs on their combined mean.
        correction = mean_diff / unit * math.sqrt(self.n_rows * other.n_rows / n_rows)
        r_factors = (part.triangle * (part.unit / unit) for part in (self, other))
        r_factor = np.linalg.qr(np.vstack([*r_factors, correction]), mode="r")
        return Factorisation(
            n_rows, self.mean + mean_diff * (other.n_rows / n_rows), r_factor, unit
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a Parquet table with one row per dimension. The path must not already exist."""
        n_dims = len(self.mean)
        columns = {
            "dimension": np.arange(n_dims),
            "mean": self.mean,
            "factor": pa.array(list(self.triangle), pa.list_(pa.float64())),
            "n_rows": np.full(n_dims, self.n_rows),
            "unit": np.full(n_dims, self.unit),
        }
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Factorisation:
        """Load a factorisation exactly as written by :meth:`save`."""
        table = spark.read.parquet(path).toArrow().sort_by("dimension").combine_chunks()
        if not (n_dims := len(table)):
            return cls(0, np.empty(0), np.empty((0, 0)), 0.0)
        n_rows, unit = (table[name][0].as_py() for name in ("n_rows", "unit"))
        r_factor = _as_matrix(table["factor"].chunk(0), n_dims)
        return cls(n_rows, table["mean"].to_numpy(), r_factor, unit)


def fit_whitening(
    rows: DataFrame, n_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit the top ``n_components`` (default all) on the valid vectors of a column.

    A vector is valid if it has the most common length (ties go to the longer one) and all its
    entries are finite. Null and empty vectors are ignored, and duplicates are not removed.
    Directions whose variance is only rounding error cannot be whitened and are dropped, so an empty
    table or one of identical vectors has no components. Each component's largest entry is positive.
    Components with equal variance form an arbitrary orthonormal basis of their subspace.

    ``rows`` is read four times, or up to seven if it is nearly singular, so pass a plain scan or a
    materialised table.
    """
    return factorise(rows, column).whitening(n_components)


def factorise(rows: DataFrame, column: str = "embedding") -> Factorisation:
    """Compute the factorisation used by :func:`fit_whitening`, which can be saved and merged."""
    length_counts = (
        rows.filter(_is_finite(column)).groupBy(size(column).alias("width")).count()
    )
    most_common = length_counts.orderBy(desc("count"), desc("width")).first()
    n_dims, n_rows = most_common or (0, 0)
    vectors = rows.filter(_is_valid_vector(column, n_dims)).select(_as_doubles(column))
    mean, extent = _compute_mean_and_extent(vectors)
    unit = _power_of_two_scale(extent)
    r_factor = (
        _compute_r_factor(vectors, n_rows, mean, unit)
        if unit
        else np.zeros((n_dims, n_dims))
    )
    return Factorisation(n_rows, mean, r_factor, unit)


def whiten(
    rows: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add ``whitened``: each vector centred, projected and scaled to unit variance per component.

    The result is null for vectors that are null, non-finite or of the wrong length. All rows and
    other columns are preserved; an existing ``whitened`` column is replaced.
    """
    mean = model.mean
    projection = model.components.T / model.deviations

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        coordinates = (_as_matrix(vectors, len(mean)) - mean) @ projection
        row_offsets = np.cumsum(
            np.append(0, vectors.is_valid().to_numpy(zero_copy_only=False))
        )
        offsets = pa.array(row_offsets * projection.shape[1], pa.int32())
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    valid_vector = when(model.applies_to(column), _as_doubles(column))
    return with_struct_fields(rows, struct(project(valid_vector).alias("whitened")))


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the ``whitened`` covariance and the identity.

    This validates the fit on training data and measures drift on new data. Empty input gives 0.
    """
    n_dims = len(model.components)

    def prepend_ones(vectors: pa.Array) -> np.ndarray:
        return np.column_stack([np.ones(len(vectors)), _as_matrix(vectors, n_dims)])

    gram = _compute_gram_matrix(
        whitened.select("whitened").dropna(), prepend_ones, n_dims + 1
    )
    if not (n_rows := gram[0, 0]):
        return 0.0
    mean = gram[0, 1:] / n_rows
    covariance = gram[1:, 1:] / n_rows - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(n_dims)).max(initial=0))


def _power_of_two_scale(extent: float) -> float:
    """Return a power-of-two scale; dividing by it is exact and keeps squares from overflowing."""
    return math.ldexp(0.5, math.frexp(extent)[1]) if extent else 0.0


def _as_doubles(column: str) -> Column:
    return col(column).cast("array<double>")


def _is_finite(column: str) -> Column:
    return all_finite(_as_doubles(column))


def _is_valid_vector(column: str, n_dims: int) -> Column:
    return (size(column) == n_dims) & _is_finite(column)


def _as_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, n_dims)
    )


def _compute_mean_and_extent(vectors: DataFrame) -> tuple[np.ndarray, float]:
    """Return the mean vector and half the largest range of any dimension."""
    entries = vectors.select(posexplode(vectors[0]).alias("dimension", "entry"))
    per_dimension = entries.groupBy("dimension").agg(
        avg("entry").alias("mean"),
        (F.max("entry") / 2 - F.min("entry") / 2).alias("extent"),
    )
    stats = sorted(per_dimension.collect())
    return np.array([row.mean for row in stats]), max(
        (row.extent for row in stats), default=0
    )


def _compute_r_factor(
    vectors: DataFrame, n_rows: int, mean: np.ndarray, unit: float
) -> np.ndarray:
    """Return R from the QR factorisation of the centred vectors, divided by ``unit``."""
    n_dims, factors = len(mean), []
    # Upper bound on any singular value still masked by the shifts, relative to the largest.
    unresolved_bound = 1.0
    while unresolved_bound > EPSILON:
        gram = _compute_gram_matrix(
            vectors, partial(_orthogonalise, mean, unit, tuple(factors)), n_dims
        )
        min_eig, max_eig = np.linalg.eigvalsh(gram)[[0, -1]]
        log.info(
            "Gram pass %d has eigenvalues from %g to %g",
            len(factors) + 1,
            min_eig,
            max_eig,
        )
        # Summation error grows with the square root of the term count; the shift must exceed it.
        shift = 11 * (math.sqrt(n_rows) + n_dims) * EPSILON * np.trace(gram)
        if factors and min_eig > shift:
            factors.append(np.linalg.cholesky(gram).T)
            if max_eig < MAX_CONDITION_NUMBER * min_eig:
                break
        else:
            factors.append(np.linalg.cholesky(gram + shift * np.eye(n_dims)).T)
            unresolved_bound *= math.sqrt(shift / max_eig)
    return reduce(np.matmul, reversed(factors))


def _orthogonalise(
    mean: np.ndarray, unit: float, factors: Sequence[np.ndarray], vectors: pa.Array
) -> np.ndarray:
    return reduce(
        solve_triangular, factors, (_as_matrix(vectors, len(mean)) - mean) / unit
    )


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve ``X @ upper = rows`` for X by recursive block substitution."""
    if not (half := len(upper) // 2):
        return rows / upper
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    right = solve_triangular(
        rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
    )
    return np.hstack([left, right])


def _compute_gram_matrix(
    vectors: DataFrame, transform: Callable[[pa.Array], np.ndarray], n_dims: int
) -> np.ndarray:
    """Compute the Gram matrix of the transformed vectors by summing per-partition matrices."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((n_dims, n_dims))
        for batch in batches:
            block = transform(batch[0])
            gram += block.T @ block
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"place": flat_indices, "entry": gram.take(flat_indices)})

    entries = vectors.mapInArrow(compute_partition_gram, "place bigint, entry double")
    flat_indices, sums = entries.groupBy("place").sum("entry").toArrow().columns
    upper = np.zeros((n_dims, n_dims))
    upper.put(flat_indices.to_numpy(), sums.to_numpy())
    return upper + np.triu(upper, 1).T
