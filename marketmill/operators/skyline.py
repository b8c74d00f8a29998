"""Pareto fronts (skyline layers): successive layers of points that are not strictly dominated."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    forall,
    get,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from marketmill.operators.ordering import order_rows
from marketmill.runtime import (
    create_literal_df,
    materialize,
    materialize_and_count,
    register_pickle_by_value,
    get_small_group_rows,
)

# Children per node in the bounding box tree used to find candidate block pairs.
_BRANCHING_FACTOR = 8
_BLOCK = "_block"
_CHUNK_SIZE = 256


def pareto_fronts(
    points: DataFrame, key: str, dimensions: Sequence[str], depth: int
) -> DataFrame:
    """Return the points in the first ``depth`` fronts with their ``front``. Lower is better.

    A point ranked beyond ``depth`` within any block is also beyond it globally. Blocks of bounded
    size are therefore pruned in parallel, and the remaining points are regrouped until they fit
    in one block. If the fronts are too large for that, the remaining points are clustered into
    Z-order blocks of the same size, and each is compared only with blocks that may dominate it.
    """
    dimensions = list(dimensions)
    block_size = get_small_group_rows(points.sparkSession)
    remaining_df, n_remaining = materialize_and_count(
        points.withColumn("front", lit(0))
    )

    def prune_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.assign(
            front=_compute_local_fronts(block[dimensions].to_numpy(), depth)
        )
        return block[block["front"] <= depth]

    while True:
        n_blocks = max(math.ceil(n_remaining / block_size), 1)
        pruned_df = remaining_df.groupBy(_block(key, n_blocks)).applyInPandas(
            prune_block, remaining_df.schema
        )
        if n_blocks == 1:
            return pruned_df
        n_before = n_remaining
        remaining_df, n_remaining = materialize_and_count(pruned_df)
        if n_remaining > max(block_size, 0.75 * n_before):
            blocks = _assign_z_order_blocks(remaining_df, key, dimensions, block_size)
            block_pairs = find_candidate_block_pairs(
                blocks, dimensions, math.ceil(n_remaining / block_size)
            )
            return _compute_distributed_fronts(
                blocks, block_pairs, key, dimensions, depth
            )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key, lit(n_blocks)), lit(n_blocks)).cast("int")


def _assign_z_order_blocks(
    points: DataFrame, key: str, dimensions: list[str], block_size: int
) -> DataFrame:
    """Assign points to blocks of ``block_size`` along a Z-order curve to preserve locality."""
    n_bits = min(10, 62 // len(dimensions))
    lows, highs = points.agg(*_bounding_box_aggs(dimensions)).first()
    bit_terms = []
    for index, (name, low, high) in enumerate(zip(dimensions, lows, highs)):
        bucket_expr = f"width_bucket(`{name}`, {low}, {high + 1}, {2**n_bits}) - 1"
        weights = (2 ** (bit * len(dimensions) + index) for bit in range(n_bits))
        bit_terms += [
            f"getbit({bucket_expr}, {bit}) * {weight}L"
            for bit, weight in enumerate(weights)
        ]
    z_ordered = order_rows(points, [expr(" + ".join(bit_terms)).alias("_curve"), key])
    block_id = expr(f"int(({_BLOCK} - 1) div {block_size})")
    return materialize(
        z_ordered.with_position(_BLOCK).rows().withColumn(_BLOCK, block_id)
    )


def _bounding_box_aggs(dimensions: list[str]) -> list[Column]:
    """Return aggregate expressions for the lower and upper corners of a bounding box."""
    return [array(*map(F.min, dimensions)), array(*map(F.max, dimensions))]


def find_candidate_block_pairs(
    blocks: DataFrame, dimensions: list[str], n_blocks: int
) -> DataFrame:
    """Return block pairs where the lower corner of ``rival`` is below the upper corner of ``own``.

    Consecutive blocks are grouped into a tree of bounding boxes. The tree is traversed from the
    root, expanding only the pairs of boxes that meet this condition in every dimension.
    """
    boxes = materialize(
        blocks.groupBy(_BLOCK)
        .agg(*_bounding_box_aggs(dimensions))
        .toDF(_BLOCK, "low", "high")
    )
    low, high = (
        array(
            *(agg_func(get(corner, index)) for index in range(len(dimensions)))
        ).alias(corner)
        for corner, agg_func in (("low", F.min), ("high", F.max))
    )
    may_dominate = forall(
        zip_with("low", "high", lambda a, b: a < b), lambda is_lower: is_lower
    )

    pairs = create_literal_df(blocks.sparkSession, [(0, 0)], "own int, rival int")
    for level in reversed(range(math.floor(math.log(n_blocks, _BRANCHING_FACTOR)) + 1)):
        box_id = expr(f"int({_BLOCK} div {_BRANCHING_FACTOR**level})")
        for side, corner in (("own", high), ("rival", low)):
            first_child = col(side) * _BRANCHING_FACTOR
            pairs = pairs.withColumn(
                side,
                explode(sequence(first_child, first_child + _BRANCHING_FACTOR - 1)),
            )
            pairs = pairs.join(boxes.groupBy(box_id.alias(side)).agg(corner), side)
        pairs = materialize(pairs.where(may_dominate).select("own", "rival"))
    return pairs


def _compute_distributed_fronts(
    remaining_df: DataFrame,
    block_pairs: DataFrame,
    key: str,
    dimensions: list[str],
    depth: int,
) -> DataFrame:
    """Compute one front per iteration; each task finds the dominated points of a block pair."""

    def group_by_block_pair(points: DataFrame, side: str) -> GroupedData:
        side_df = points.select(key, *dimensions, col(_BLOCK).alias(side)).join(
            block_pairs, side
        )
        # Re-alias the columns so the analyzer treats the cogroup's two sides as distinct relations.
        return side_df.toDF(*side_df.columns).groupBy("own", "rival")

    def find_dominated_keys(
        own_pdf: pd.DataFrame, other_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        is_dominated = _is_dominated(
            own_pdf[dimensions].to_numpy(), other_pdf[dimensions].to_numpy()
        )
        return own_pdf.loc[is_dominated, [key]]

    fronts = []
    for front in range(1, depth + 1):
        own = group_by_block_pair(remaining_df, "own")
        other = group_by_block_pair(remaining_df, "rival")
        dominated_keys = own.cogroup(other).applyInPandas(
            find_dominated_keys, remaining_df.select(key).schema
        )
        dominated_df, n_dominated = materialize_and_count(
            remaining_df.join(dominated_keys, key, "left_semi")
        )
        fronts.append(
            remaining_df.join(dominated_df, key, "left_anti").withColumn(
                "front", lit(front)
            )
        )
        remaining_df = dominated_df
        if not n_dominated:
            break
    return reduce(DataFrame.union, fronts).drop(_BLOCK)


def _compute_local_fronts(points: np.ndarray, depth: int) -> np.ndarray:
    """Return each point's front number within one block, capped at ``depth + 1``."""
    fronts = np.ones(len(points), dtype=np.int32)
    remaining = np.arange(len(points))
    for _ in range(depth):
        remaining = remaining[_is_dominated(points[remaining], points[remaining])]
        fronts[remaining] += 1
    return fronts


def _is_dominated(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Flag points where one of ``others`` is lower in every dimension, checking low sums first."""
    others = others[np.argsort(others.sum(axis=1))]
    is_dominated = np.zeros(len(points), dtype=bool)
    for start in range(0, len(others), _CHUNK_SIZE):
        remaining = np.flatnonzero(~is_dominated)
        pairs = zip(others[start : start + _CHUNK_SIZE].T, points[remaining].T)
        dominates = reduce(
            np.logical_and, (other[:, None] < point for other, point in pairs)
        )
        is_dominated[remaining] = dominates.any(axis=0)
    return is_dominated


register_pickle_by_value(__name__)
