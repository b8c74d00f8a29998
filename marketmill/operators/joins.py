"""A skew-aware equi-join that salts hot keys to spread their rows across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from marketmill.operators.hot_keys import HotKeys, find_hot_keys, allocate_tasks
from marketmill.runtime import fits_broadcast_threshold

_SALT = "_salt"


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``rows.join(table, on, how)``, handling skewed join keys in ``rows``.

    If ``table`` is under Spark's broadcast threshold, ``rows`` is not shuffled. Otherwise rows with
    hot keys are spread over several salts, and the matching rows of ``table`` are replicated once
    per salt; all other keys join as usual, with adaptive query execution as the fallback. Detecting
    hot keys reads ``rows`` a second time, so either pass a scan or a materialized table, or provide
    ``counts``, a table of the keys and their row ``count``.

    ``condition`` is an additional join predicate that may use the non-key columns of both sides.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated rows of the table")
    keys = [on] if isinstance(on, str) else list(on)
    if not fits_broadcast_threshold(table):
        hot_keys = (
            find_hot_keys(rows, keys)
            if counts is None
            else allocate_tasks(rows, keys, counts)
        )
        if hot_keys:
            rows, table = _salt_join_inputs(rows, table, hot_keys)
            keys.append(_SALT)
    if condition is None:
        return rows.join(table, keys, how).drop(_SALT)

    key_aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    joined = rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined.drop(_SALT, *key_aliases.values())


def _salt_join_inputs(
    rows: DataFrame, table: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each of ``rows`` and replicate each ``table`` row per salt of its key."""
    n_salts = hot_keys.n_tasks()
    # Spark cannot hash map or variant columns, so cast them to strings.
    hashable_cols = (
        col(name).cast("string") if "map<" in dtype or "variant" in dtype else name
        for name, dtype in rows.dtypes
    )
    # The salt is deterministic across task retries; the partition ID spreads exact duplicates.
    salt = pmod(xxhash64(spark_partition_id(), *hashable_cols), n_salts).cast("int")
    return (
        rows.withColumn(_SALT, when(n_salts > 1, salt).otherwise(0)),
        table.withColumn(_SALT, explode(sequence(lit(0), n_salts - 1))),
    )
