"""Iterative outlier removal (sigma clipping) for groups of any size.

A small group runs all its passes in a single task. For a large group, the retained values always
form an interval, so its state is a pair of bounds and each pass is one Spark aggregation.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit, sqrt

from marketmill.functions.moments import MIN_STDDEV, summarize
from marketmill.functions.numbers import finite
from marketmill.operators.joins import salted_join
from marketmill.runtime import (
    materialize,
    materialize_and_count,
    register_pickle_by_value,
    get_small_group_rows,
)

# A single numeric column needs far less memory than full rows, so one task can hold several times
# the small-group row limit.
GROUPS_PER_TASK = 4

_RESULT_SCHEMA = "n_rows bigint, n_passes int, n_values bigint, mean double, m2 double"


def clip_outliers(
    df: DataFrame, key_col: str, value_col: str, n_sigma: float
) -> DataFrame:
    """Remove values over ``n_sigma`` standard deviations from their group mean until convergence.

    Returns one row per key with ``n_rows`` (the count of finite values), ``n_passes`` (the passes
    that removed a value) and the ``n_values``, ``mean`` and ``m2`` of the retained values.
    """
    if n_sigma <= 1:
        raise ValueError("one deviation or less could remove a whole group")
    values = materialize(
        df.select(key_col, finite(col(value_col)).alias("value")).dropna()
    )
    sizes = values.groupBy(key_col).agg(count("*").alias("n_rows"))
    is_large = col("n_rows") > GROUPS_PER_TASK * get_small_group_rows(df.sparkSession)
    large_groups, n_large = materialize_and_count(sizes.filter(is_large))
    if not n_large:
        return _clip_in_memory(values, key_col, n_sigma)
    small_stats = _clip_in_memory(
        salted_join(values, large_groups, key_col, "left_anti"), key_col, n_sigma
    )
    large_values = materialize(salted_join(values, large_groups, key_col, "left_semi"))
    return small_stats.unionByName(
        _clip_distributed(large_values, large_groups, key_col, n_sigma)
    )


def _clip_in_memory(values: DataFrame, key_col: str, n_sigma: float) -> DataFrame:
    def clip_group(group: pa.Table) -> pa.Table:
        inliers, n_passes = group["value"].to_numpy(), 0
        while (
            is_outlier := abs(inliers - inliers.mean())
            > n_sigma * inliers.std() + MIN_STDDEV
        ).any():
            inliers = inliers[~is_outlier]
            n_passes = n_passes + 1
        return pa.table(
            {
                key_col: group[key_col][:1],
                "n_rows": [len(group)],
                "n_passes": pa.array([n_passes], pa.int32()),
                "n_values": [len(inliers)],
                "mean": [inliers.mean()],
                "m2": [inliers.var() * len(inliers)],
            }
        )

    key_type = values.schema[key_col].dataType.simpleString()
    return values.groupBy(key_col).applyInArrow(
        clip_group, f"{key_col} {key_type}, {_RESULT_SCHEMA}"
    )


def _clip_distributed(
    values: DataFrame, sizes: DataFrame, key_col: str, n_sigma: float
) -> DataFrame:
    # The first pass only computes the initial statistics, so the pass count starts at -1.
    initial_state = {
        "low": -math.inf,
        "high": math.inf,
        "n_passes": -1,
        "n_values": -1,
        "is_done": False,
    }
    states = sizes.withColumns(
        {name: lit(value) for name, value in initial_state.items()}
    )
    n_active = 1

    is_done = col("n_values") == col("n_before")
    max_deviation = n_sigma * sqrt(col("m2") / col("n_values")) + MIN_STDDEV
    state_updates = {
        "low": greatest("low", finite(col("mean") - max_deviation)),
        "high": least("high", finite(col("mean") + max_deviation)),
        "n_passes": col("n_passes") + (~is_done).cast("int"),
        "is_done": is_done,
    }
    is_inlier = col("value").between(col("low"), col("high"))
    while n_active:
        active_states = states.filter(~col("is_done")).withColumnRenamed(
            "n_values", "n_before"
        )
        next_states = (
            salted_join(values, active_states, key_col)
            .filter(is_inlier)
            .groupBy(key_col, "n_rows", "low", "high", "n_passes", "n_before")
            .agg(*summarize("value")[1:])
            .withColumns(state_updates)
            .drop("n_before")
            .unionByName(states.filter("is_done"), allowMissingColumns=True)
        )
        states, n_active = materialize_and_count(next_states, ~col("is_done"))
    return states.drop("low", "high", "is_done")


register_pickle_by_value(__name__)
