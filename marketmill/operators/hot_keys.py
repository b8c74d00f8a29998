"""Detect hot keys: skewed keys with more rows than a single task should process.

The hot key list has room for at least as many keys as a shuffle has tasks to allocate. Regardless
of table size, a key that does not fit therefore has under a quarter of an average partition's rows.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    ceil,
    coalesce,
    col,
    desc,
    get,
    lit,
    pmod,
    xxhash64,
)

from marketmill.functions.arrays import constant_array
from marketmill.runtime import get_shuffle_partitions, get_small_group_rows

log = logging.getLogger(__name__)

MIN_LIST_LENGTH = 256
SAMPLES_PER_GROUP = 32
TASKS_PER_PARTITION = 4


@dataclass(frozen=True)
class HotKeys:
    """The number of tasks each hot key needs, indexed by ``key_hash``.

    These counts may affect how work is partitioned but never its result. If ``is_complete`` is
    false, only the hottest keys are listed and there may be more. ``n_rows`` is the estimated total
    row count, set only if the input was sampled and exceeds the small-group row limit.
    """

    key_hash: Column
    tasks_by_hash: Mapping[int, int]
    is_complete: bool = True
    n_rows: int = 0

    def __bool__(self) -> bool:
        return bool(self.tasks_by_hash)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key."""
        return array_contains(self._in_slot(self.tasks_by_hash.keys()), self.key_hash)

    def n_tasks(self) -> Column:
        """Return the number of tasks for a row's key, or 1 if the key is not hot."""
        position = array_position(
            self._in_slot(self.tasks_by_hash.keys()), self.key_hash
        )
        task_count = get(
            self._in_slot(self.tasks_by_hash.values()), position.cast("int") - 1
        )
        return coalesce(task_count.cast("int"), lit(1))

    def _in_slot(self, values: Iterable[int]) -> Column:
        """Return the per-key ``values`` in a row's hash bucket, to avoid scanning every key."""
        buckets = [[] for _ in range(len(self.tasks_by_hash) + 1)]
        for key_hash, value in zip(self.tasks_by_hash, values):
            buckets[key_hash % len(buckets)].append(value)
        bucket_id = pmod(self.key_hash, lit(len(buckets))).cast("int")
        return get(constant_array(buckets, "array<bigint>"), bucket_id)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling ``df``, which should be a scan or a materialized table."""
    key_hash = _key_hash(df, keys)
    max_tasks = _get_max_tasks(df)
    max_keys = max(max_tasks, MIN_LIST_LENGTH)
    group_rows = get_small_group_rows(df.sparkSession)
    fraction = min(SAMPLES_PER_GROUP / group_rows, 1.0)
    top_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(fraction, seed=0)
        .rollup("key_hash")
        .agg(ceil(F.count("*") / (fraction * group_rows)).alias("tasks"))
        .filter("tasks > 1")
        .orderBy(desc("tasks"))
        .limit(max_keys + 1)
    )
    required_tasks = dict(top_keys.collect())
    # Hashes are never null, so the null entry is the rollup's grand total.
    n_rows = required_tasks.pop(None, 0) * group_rows
    tasks_by_hash = {
        key: min(n_tasks, max_tasks) for key, n_tasks in required_tasks.items()
    }
    if tasks_by_hash:
        log.info("Found %d frequent values of %s", len(tasks_by_hash), ", ".join(keys))
    return HotKeys(key_hash, tasks_by_hash, len(tasks_by_hash) < max_keys, n_rows)


def allocate_tasks(df: DataFrame, keys: Sequence[str], counts: DataFrame) -> HotKeys:
    """Allocate tasks to the largest keys in proportion to ``count``, without scanning ``df``."""
    key_hash = _key_hash(df, keys)
    max_tasks = _get_max_tasks(df)
    top_keys = (
        counts.select(key_hash, "count")
        .orderBy(desc("count"))
        .limit(max_tasks)
        .collect()
    )
    rows_per_task = max(sum(count for _, count in top_keys) / max_tasks, 1)
    tasks_by_hash = {
        key: math.ceil(count / rows_per_task)
        for key, count in top_keys
        if count > rows_per_task
    }
    return HotKeys(key_hash, tasks_by_hash)


def _key_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so that a same-named column with a narrower type in another table hashes identically.
    schema = df.schema.toNullable()
    return xxhash64(*(col(key).try_cast(schema[key].dataType) for key in keys))


def _get_max_tasks(df: DataFrame) -> int:
    return TASKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
