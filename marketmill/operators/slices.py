"""Range-partition large groups by sort key into slices of similar size.

Slice boundaries (``cuts``) are the sort keys of sampled rows. They form one search tree per group,
with a small lookup table per level, so assigning slices takes at most three broadcast joins and the
query plan does not grow with the number of boundaries. Boundaries are fixed once sampled, so a
retried task sees the same slices.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    from_json,
    get,
    isnotnull,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from marketmill.runtime import (
    create_literal_df,
    estimate_size_bytes,
    materialize,
    get_shuffle_partitions,
    get_small_group_rows,
    with_columns_once,
)

MAX_SLICES = 32_768
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 16
# The sampling rate is estimated from the input size in bytes, and the row count from the sample.
# The input is counted and resampled only if the sample size is off by a factor of SAMPLE_TOLERANCE.
ESTIMATED_ROW_BYTES = 8
SAMPLE_TOLERANCE = 4
# Maximum children per node in a group's boundary search tree.
FAN_OUT = 64

SLICE, TASK = "_slice", "_task"
_GROUP, _KEY = "_group", "_key"
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class SliceBoundaries:
    """Range boundaries of the groups that are split, at most ``MAX_SLICES`` in total.

    ``cuts`` maps each group hash to the inclusive upper bounds of its slices, as JSON sort keys.
    Slices are numbered from 1 across these groups, and all other groups get slice 0. Rows are
    distributed over ``n_tasks`` tasks.
    """

    cuts: Mapping[int, Sequence[str]]
    key_type: StructType | None = None
    n_tasks: int = 1

    def assign(self, rows: DataFrame, within: list[str], order_by: list) -> DataFrame:
        """Add each row's slice ID. During the search, that column holds the current tree node."""
        if not self.cuts:
            return rows.withColumn(SLICE, lit(0))
        rows = rows.withColumn(SLICE, _group_hash(within))
        # Rows in groups without boundaries get a null key, so they skip the search.
        sort_key = when(
            isnotnull("_node"), struct(*within, *order_by).cast(self.key_type)
        )
        n_below = col("_n_below")
        for nodes in reversed(list(self._levels())):
            rows = self._with_node(rows, nodes).withColumns(
                {_KEY: sort_key, "_n_below": lit(0)}
            )
            for bit in reversed(
                range(max(len(bounds) for *_, bounds in nodes).bit_length())
            ):
                is_above = col(_KEY) > get("_cuts", n_below + (2**bit - 1))
                rows = rows.withColumn(
                    "_n_below", n_below + when(is_above, 2**bit).otherwise(0)
                )
            rows = rows.withColumn(SLICE, col("_first_child") + n_below)
            rows = rows.drop("_node", "_first_child", "_cuts", _KEY, "_n_below")
        # A filter on a plain column would inline the search expression, which doubles at each step.
        slice_column = {SLICE: zeroifnull("_node").cast("int")}
        return with_columns_once(
            rows.withColumnRenamed(SLICE, "_node"), **slice_column
        ).drop("_node")

    def deal(self, sliced_df: DataFrame, within: list[str]) -> DataFrame:
        """Distribute each group's slices to tasks round-robin, avoiding hash collision skew."""
        if not self.cuts:
            return sliced_df.withColumn(TASK, lit(0))
        first_task = _group_hash(within) % self.n_tasks
        task_id = pmod(first_task + col(SLICE), lit(self.n_tasks)).cast("int")
        return sliced_df.withColumn(TASK, task_id).repartitionById(self.n_tasks, TASK)

    def with_cut_before(self, sliced_df: DataFrame, name: str) -> DataFrame:
        """Add the exclusive lower bound of each row's slice, or null in a group's first slice."""
        lower_bounds = (
            pair for group_slices in self._slices().values() for pair in group_slices
        )
        bounds_df = self._table(
            sliced_df.sparkSession,
            lower_bounds,
            f"_node int, {name} string",
            self.key_type,
        )
        return sliced_df.join(bounds_df, col(SLICE) == col("_node"), "left").drop(
            "_node"
        )

    def _with_node(
        self, rows: DataFrame, nodes: list[tuple[int, int, list[str]]]
    ) -> DataFrame:
        """Add ``_node``, ``_first_child`` and ``_cuts`` for one tree level; null if unmatched."""
        node_rows = [
            (node_id, first_child, f"[{','.join(bounds)}]")
            for node_id, first_child, bounds in nodes
        ]
        bounds_type = ArrayType(self.key_type)
        if len(node_rows) > 1:
            schema = "_node bigint, _first_child bigint, _cuts string"
            level_df = self._table(rows.sparkSession, node_rows, schema, bounds_type)
            return rows.join(level_df, col(SLICE) == col("_node"), "left")
        ((node_id, first_child, bounds),) = node_rows
        return rows.withColumns(
            {
                "_node": when(col(SLICE) == node_id, node_id),
                "_first_child": when(col(SLICE) == node_id, first_child),
                "_cuts": from_json(lit(bounds), bounds_type, _LOSSLESS_JSON_OPTIONS),
            }
        )

    def _slices(self) -> dict[int, list[tuple[int, str | None]]]:
        """Return each group's slices as (slice ID, lower bound) pairs."""
        slices, first_id = {}, 1
        for group, bounds in self.cuts.items():
            slices[group] = list(enumerate([None, *bounds], first_id))
            first_id += len(bounds) + 1
        return slices

    def _levels(self) -> Iterator[list[tuple[int, int, list[str]]]]:
        """Yield tree levels bottom-up as lists of (node ID, first child, bounds between children).

        All trees have the same depth, and each root's ID is its group hash.
        """
        children, is_root_level = self._slices(), False
        while not is_root_level:
            is_root_level = all(
                len(group_children) <= FAN_OUT for group_children in children.values()
            )
            nodes, parents = [], defaultdict(list)
            for group, group_children in children.items():
                for start in range(0, len(group_children), FAN_OUT):
                    (first_child, lower_bound), *siblings = group_children[
                        start : start + FAN_OUT
                    ]
                    node_id = group if is_root_level else len(nodes)
                    nodes.append(
                        (node_id, first_child, [bound for _, bound in siblings])
                    )
                    parents[group].append((node_id, lower_bound))
            children = parents
            yield nodes

    def _table(
        self, spark: SparkSession, rows: Iterable, schema: str, last: DataType
    ) -> DataFrame:
        """Build a broadcast table, parsing its last column from JSON. Materialize unless tiny."""
        table = create_literal_df(spark, rows, schema)
        table = table.withColumn(
            table.columns[-1], from_json(table[-1], last, _LOSSLESS_JSON_OPTIONS)
        )
        is_tiny = sum(map(len, self.cuts.values())) < FAN_OUT
        return broadcast(table if is_tiny else materialize(table))


def _group_hash(within: list[str]) -> Column:
    return xxhash64(lit(0), *within).alias(_GROUP)


def sample_slices(
    rows: DataFrame, within: list[str], order_by: list
) -> SliceBoundaries:
    """Sample boundaries that split large groups evenly. Groups smaller than a slice stay whole."""
    spark = rows.sparkSession
    rows_per_slice = get_small_group_rows(spark)
    n_partitions = get_shuffle_partitions(spark)
    max_slices = min(SLICES_PER_PARTITION * n_partitions, MAX_SLICES)
    max_samples = SAMPLE_TOLERANCE * SAMPLES_PER_SLICE * max_slices

    def get_slice_count(n_rows: int) -> int:
        return min(
            max(math.ceil(n_rows / rows_per_slice), 1 if within else 2),
            n_rows,
            max_slices,
        )

    def get_sample_rate(n_rows: int, min_rows: int = 1) -> float:
        n_rows = max(n_rows, min_rows)
        return min(SAMPLES_PER_SLICE * get_slice_count(n_rows) / n_rows, 1.0)

    key_cols = [_group_hash(within), struct(*within, *order_by).alias(_KEY)]
    rate = get_sample_rate(estimate_size_bytes(rows) // ESTIMATED_ROW_BYTES + 1)
    sampled_keys, key_type = _collect_sorted_keys(
        rows.sample(rate, seed=0).select(*key_cols), max_samples
    )
    n_rows = math.ceil((len(sampled_keys) + 1) / rate)
    if len(sampled_keys) == max_samples or rate * SAMPLE_TOLERANCE < get_sample_rate(
        n_rows, rows_per_slice
    ):
        n_rows = rows.count()
        sample_df = rows.sample(get_sample_rate(n_rows), seed=0)
        sampled_keys, key_type = _collect_sorted_keys(
            sample_df.select(*key_cols), max_samples
        )
    if (n_slices := get_slice_count(n_rows)) < 2:
        return SliceBoundaries({})

    step = math.ceil(len(sampled_keys) / n_slices)
    keys_by_group = defaultdict(list)
    for group, key in sampled_keys:
        keys_by_group[group].append(key)
    bounds = {
        group: keys[step - 1 :: step]
        for group, keys in keys_by_group.items()
        if len(keys) >= step
    }
    return SliceBoundaries(bounds, key_type, min(n_slices, n_partitions))


def _collect_sorted_keys(
    sample_df: DataFrame, most: int
) -> tuple[list[Row], StructType]:
    """Return up to ``most`` (group hash, JSON key) rows in key order, along with the key type."""
    key_type = sample_df.schema[_KEY].dataType.toNullable()
    key_json = to_json(_KEY, _LOSSLESS_JSON_OPTIONS)
    round_trips = from_json(key_json, key_type, _LOSSLESS_JSON_OPTIONS) == col(_KEY)
    sorted_df = sample_df.filter(round_trips).orderBy(_KEY).limit(most)
    return sorted_df.select(_GROUP, key_json).collect(), key_type
