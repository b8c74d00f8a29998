"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull

from marketmill.operators.ordering import order_rows
from marketmill.runtime import materialize


def exact_medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the ``median`` of each key's non-null values: the mean of the middle one or two.

    Spark's ``median`` holds a group's distinct values in a single task's memory. This instead
    counts each value and locates the middle with a running sum of the counts.
    """
    counts = materialize(
        df.filter(isnotnull(value_col)).groupBy(key_col, value_col).count()
    )
    ordered_counts = order_rows(counts, [value_col], within=[key_col])
    running_counts = ordered_counts.with_running_sum(
        "up_to", col("count"), total="total"
    ).rows()
    n_before = col("up_to") - col("count")
    is_middle = (2 * n_before <= col("total")) & (2 * col("up_to") >= col("total"))
    return (
        running_counts.filter(is_middle)
        .groupBy(key_col)
        .agg(avg(value_col).cast("double").alias("median"))
    )
