"""Cosine similarity search and truncated SVD for large sets of vectors of moderate dimension.

Vectors are sparse rows with the arrays ``indexes`` and ``values``. Tasks convert batches of them to
dense matrices; Spark does the grouping and joining.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
    zip_with,
)

from marketmill.operators.joins import salted_join
from marketmill.runtime import (
    materialize,
    register_pickle_by_value,
    get_small_group_rows,
)

_SIGNATURE_WORDS = 4
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
# LSH band planning: the sample size, and the cost of one bucket entry measured in candidate pairs.
_PLANNING_SAMPLE_SIZE = 1024
_PAIRS_PER_ENTRY = 16
_MAX_PLANES = 62
_VECTORS_PER_BATCH = 512
# The hyperplanes shared by a family of bands, which define a cell, and the fraction of a cell's
# true pairs that those bands may miss.
_CELL_PLANES = 8
_CELL_MISS_RATE = 0.2
_GROUPS_PER_TILE = 4
_MAX_QUANTIZED_VALUE = 127
# Truncated SVD: the blocks kept at each restart, and the residual tolerance relative to the
# largest eigenvalue.
_RETAINED_BLOCKS = 3
_MAX_RESIDUAL = 1e-9


def _to_dense_matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    matrix = np.zeros((batch.num_rows, length))
    row_indices = pc.list_parent_indices(batch["indexes"]).to_numpy()
    matrix[row_indices, batch["indexes"].flatten().to_numpy()] = (
        batch["values"].flatten().to_numpy()
    )
    return matrix


def _to_unit_vectors(batch: pa.RecordBatch, length: int) -> np.ndarray:
    matrix = _to_dense_matrix(batch, length)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_PER_BATCH):
            yield batch.slice(start, _VECTORS_PER_BATCH)


def _collision_probability(cosine: np.ndarray | float) -> np.ndarray:
    """Return the probability that two vectors lie on the same side of a random hyperplane."""
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _count_required_bands(
    n_planes: int, min_cosine: float, miss_rate: float, found: float = 1.0
) -> int:
    """Return the band count that meets ``miss_rate``, given recall ``found`` on colliding pairs."""
    band_miss_rate = max(
        1 - found * _collision_probability(min_cosine) ** n_planes, miss_rate
    )
    return math.ceil(math.log(miss_rate) / min(math.log(band_miss_rate), -1e-12))


def _buckets(sign_bits: np.ndarray, n_bands: int, n_planes: int) -> np.ndarray:
    return sign_bits.reshape(len(sign_bits), n_bands, n_planes) @ (
        1 << np.arange(n_planes)
    )


def _sketch_dtype(length: int) -> np.dtype:
    """Return the sketch dtype: ``codes * scale`` approximates a unit vector to within ``error``."""
    header_fields = [
        ("signature", "<u8", (_SIGNATURE_WORDS,)),
        ("scale", "<f8"),
        ("error", "<f8"),
    ]
    return np.dtype([*header_fields, ("codes", "i1", (length,))])


def _build_sketches(unit_vectors: np.ndarray, signature_bits: np.ndarray) -> pa.Array:
    scale = (
        abs(unit_vectors).max(axis=1, keepdims=True, initial=np.finfo(float).eps)
        / _MAX_QUANTIZED_VALUE
    )
    sketches = np.empty(len(unit_vectors), _sketch_dtype(unit_vectors.shape[1]))
    sketches["signature"] = np.packbits(signature_bits, axis=1).view("<u8")
    sketches["scale"], sketches["codes"] = scale[:, 0], np.rint(unit_vectors / scale)
    # The margin covers floating-point rounding for pairs exactly at the threshold.
    sketches["error"] = (
        np.linalg.norm(unit_vectors - sketches["codes"] * scale, axis=1) + 1e-9
    )
    return pa.array([sketch.tobytes() for sketch in sketches], pa.binary())


def gram_product(vectors: DataFrame, block: np.ndarray) -> np.ndarray:
    """Compute ``X'X @ block`` in one pass without forming X'X, where X has the vectors as rows."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(block.shape)
        for batch in _slice_batches(batches):
            matrix = _to_dense_matrix(batch, len(block))
            total += matrix.T @ (matrix @ block)
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch({"cell": flat_indices, "entry": total.flat[flat_indices]})

    partials_df = vectors.mapInArrow(compute_partial_sums, "cell bigint, entry double")
    flat_indices, sums = (
        partials_df.groupBy("cell").agg(F.sum("entry")).toArrow().columns
    )
    product = np.zeros(block.shape)
    product.flat[flat_indices.to_numpy()] = sums.to_numpy()
    return product


def truncated_svd(
    vectors: DataFrame, length: int, n_components: int, block_entries: int = 2**20
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest squared singular values of X and their right singular vectors as rows.

    Uses block Lanczos with restarts: each pass multiplies X'X by a block of about
    ``block_entries`` entries, keeps the leading Ritz vectors and builds the next block from their
    residuals. Memory use is therefore limited to a few blocks. By default, one block spans the
    whole space for vectors of up to 1,024 dimensions, so these need only a single pass.
    """
    block_width = min(max(block_entries // max(length, 1), 2 * n_components), length)
    basis = gram_basis = np.empty((length, 0))
    eigenvalues = np.empty(0)
    residuals = np.random.default_rng(0).normal(size=(length, block_width))
    while np.linalg.norm(residuals[:, :n_components]) > _MAX_RESIDUAL * eigenvalues.max(
        initial=0
    ):
        block = np.linalg.qr(np.hstack([basis, residuals])).Q[:, basis.shape[1] :]
        basis = np.hstack([basis, block])
        gram_basis = np.hstack([gram_basis, gram_product(vectors, block)])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_basis)
        top_indices = np.argsort(-eigenvalues)[: _RETAINED_BLOCKS * block_width]
        eigenvalues = eigenvalues[top_indices]
        eigenvectors = eigenvectors[:, top_indices]
        basis = basis @ eigenvectors
        gram_basis = gram_basis @ eigenvectors
        residuals = (gram_basis - basis * eigenvalues)[:, :block_width]
    return eigenvalues[:n_components], basis.T[:n_components]


def plan_bands(
    sample: np.ndarray, n_vectors: int, min_cosine: float, miss_rate: float
) -> tuple[int, int]:
    """Return the hyperplanes per band and the band count that meet ``miss_rate`` at lowest cost.

    The cost counts bucket entries and colliding pairs. Collisions are estimated from a ``sample``
    of unit vectors, so the estimate holds even when the vectors are highly correlated.
    """
    collision_probs = _collision_probability(
        (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    )

    def estimate_cost(n_planes: int) -> float:
        n_collisions = (
            n_vectors * (collision_probs**n_planes).sum() / max(len(collision_probs), 1)
        )
        return _count_required_bands(n_planes, min_cosine, miss_rate) * (
            _PAIRS_PER_ENTRY + n_collisions
        )

    best_n_planes = min(range(4, _MAX_PLANES + 1), key=estimate_cost)
    return best_n_planes, _count_required_bands(best_n_planes, min_cosine, miss_rate)


def find_similar_pairs(
    vectors: DataFrame,
    key: str,
    length: int,
    min_cosine: float,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Find pairs ``a`` < ``b`` of non-zero vectors with exact ``similarity`` >= ``min_cosine``.

    Candidates are the pairs that collide in at least one band of random hyperplane LSH (Charikar,
    2002). The more similar the vectors are, the more hyperplanes each band uses, and there are
    enough bands that a pair exactly at the threshold is missed with probability ``miss_rate``.

    Bands are grouped into families that share their first hyperplanes. Each vector is shuffled
    once per family, to the cell those hyperplanes hash it to, and that cell's task applies the
    rest. More selective bands for a larger table therefore need no extra shuffling. Cells receive
    only quantized sketches of one byte per dimension. These filter out all pairs except those near
    or above the threshold, which are then joined back to their full vectors. Large cells are
    compared in tiles. ``vectors`` is read three times.
    """
    sample = (
        vectors.orderBy(xxhash64(key))
        .limit(_PLANNING_SAMPLE_SIZE)
        .toArrow()
        .to_batches()
    )
    unit_vectors = np.vstack(
        [np.empty((0, length)), *(_to_unit_vectors(batch, length) for batch in sample)]
    )
    n_vectors = vectors.count()
    group_rows = get_small_group_rows(vectors.sparkSession)
    n_planes, _ = plan_bands(unit_vectors, n_vectors, min_cosine, miss_rate)
    n_cell_planes = min(
        max(_CELL_PLANES, (n_vectors // group_rows).bit_length()), n_planes
    )
    n_families = _count_required_bands(
        n_cell_planes, min_cosine, miss_rate, found=1 - _CELL_MISS_RATE
    )

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = length, _SIGNATURE_BITS + n_families * n_cell_planes
        planes = np.random.default_rng(0).normal(size=shape)
        for batch in _slice_batches(batches):
            unit_vectors = _to_unit_vectors(batch, length)
            signature_bits, cell_bits = np.split(
                unit_vectors @ planes > 0, [_SIGNATURE_BITS], axis=1
            )
            cells = _buckets(cell_bits, n_families, n_cell_planes)
            columns = [
                batch[key],
                _to_list_array(unit_vectors),
                _build_sketches(unit_vectors, signature_bits),
                _to_list_array(cells),
            ]
            yield pa.record_batch(columns, names=["key", "unit", "sketch", "cells"])

    key_type = vectors.schema[key].dataType.simpleString()
    schema = f"key {key_type}, unit array<double>, sketch binary, cells array<bigint>"
    indexed_df = materialize(vectors.mapInArrow(hash_vectors, schema))

    pairs = _find_candidate_pairs(
        indexed_df, length, n_planes - n_cell_planes, min_cosine
    )
    for side in "ab":
        side_df = indexed_df.select("key", "unit").toDF(side, f"unit_{side}")
        pairs = salted_join(materialize(pairs), side_df, side)
    products = zip_with("unit_a", "unit_b", lambda x, y: x * y)
    cosine = least(aggregate(products, lit(0.0), lambda acc, x: acc + x), lit(1.0))
    scored_df = pairs.select("a", "b", explode(array(cosine)).alias("similarity"))
    return scored_df.filter(col("similarity") >= min_cosine)


def in_tiles(df: DataFrame, bucket: list[str], key: str, tile_size: int) -> DataFrame:
    """Split each ``bucket`` into tiles so that pairwise comparisons run in tasks of bounded size.

    A tile holds about ``tile_size`` rows. Each row is assigned its ``own`` tile and replicated once
    per tile in its bucket, with that tile's ID in ``other``. Single-row buckets are dropped.
    """
    bucket_sizes = df.groupBy(*bucket).count().filter(col("count") > 1)
    n_tiles = ceil(col("count") / tile_size)
    tiled_df = salted_join(df, materialize(bucket_sizes), bucket).select(
        "*",
        pmod(xxhash64(key), n_tiles).alias("own"),
        explode(sequence(lit(0), n_tiles - 1)).alias("other"),
    )
    return tiled_df.drop("count")


def _find_candidate_pairs(
    indexed_df: DataFrame, length: int, n_planes: int, min_cosine: float
) -> DataFrame:
    """Find pairs in each cell that collide in a band of ``n_planes`` and pass the sketch filter."""
    n_bands = _count_required_bands(n_planes, min_cosine, _CELL_MISS_RATE)

    def find_pairs_in_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("key")
        keys = table["key"].combine_chunks()
        sketches = np.frombuffer(
            b"".join(table["sketch"].to_numpy()), _sketch_dtype(length)
        )
        family_rng = np.random.default_rng(1 + group_key[0].as_py())
        planes = family_rng.standard_normal((length, n_bands * n_planes), np.float32)
        chunks = np.array_split(
            sketches["codes"], math.ceil(len(keys) / _VECTORS_PER_BATCH)
        )
        buckets = np.vstack(
            [_buckets(codes @ planes > 0, n_bands, n_planes) for codes in chunks]
        )
        for a, b in _filter_pairs_by_sketch(sketches, buckets, min_cosine):
            yield pa.record_batch({"a": keys.take(a), "b": keys.take(b)})

    cell_cols = ["family", "cell"]
    key_type = indexed_df.schema["key"].dataType.simpleString()
    exploded_df = indexed_df.select(
        "key", "sketch", posexplode("cells").alias(*cell_cols)
    )
    tile_size = _GROUPS_PER_TILE * get_small_group_rows(indexed_df.sparkSession)
    tile_cols = {"first": least("own", "other"), "second": greatest("own", "other")}
    tiled_df = (
        in_tiles(exploded_df, cell_cols, "key", tile_size)
        .withColumns(tile_cols)
        .drop("own", "other")
    )
    candidates_df = tiled_df.groupBy(*cell_cols, *tile_cols).applyInArrow(
        find_pairs_in_group, f"a {key_type}, b {key_type}"
    )
    return candidates_df.filter(col("a") < col("b")).distinct()


def _filter_pairs_by_sketch(
    sketches: np.ndarray, buckets: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of sketches that share a bucket and may reach ``min_cosine``."""
    collision_prob = _collision_probability(min_cosine)
    expected_hamming = _SIGNATURE_BITS * (1 - collision_prob)
    max_hamming = expected_hamming + 4 * math.sqrt(expected_hamming * collision_prob)
    words = sketches["signature"].T.copy()
    codes = sketches["codes"]
    scale = sketches["scale"]
    error = sketches["error"]
    for a, b in _iter_bucket_pairs(buckets):
        hamming_dist = sum(
            np.bitwise_count(word[a] ^ word[b]).astype(np.int16) for word in words
        )
        a, b = a[hamming_dist <= max_hamming], b[hamming_dist <= max_hamming]
        approx_cosine = (
            np.einsum("ij,ij->i", codes[a], codes[b], dtype=float) * scale[a] * scale[b]
        )
        is_candidate = (
            approx_cosine + error[a] + error[b] + error[a] * error[b] >= min_cosine
        )
        if is_candidate.any():
            yield a[is_candidate], b[is_candidate]


def _iter_bucket_pairs(buckets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row index pairs a < b sharing a bucket in any band, at most one per ``a`` per batch."""
    for band in buckets.T:
        order = np.argsort(band, kind="stable")
        sorted_buckets = np.append(band[order], -1)
        positions, offset = np.arange(len(order)), 1
        while len(
            positions := positions[
                sorted_buckets[positions] == sorted_buckets[positions + offset]
            ]
        ):
            yield order[positions], order[positions + offset]
            offset += 1


register_pickle_by_value(__name__)
