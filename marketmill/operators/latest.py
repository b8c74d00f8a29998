"""Deduplicate to the latest record per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, struct

from marketmill.operators.hot_keys import find_hot_keys
from marketmill.runtime import get_shuffle_partitions, get_small_group_rows

# Target rows per task when partitioning by series, as a multiple of the small-group row limit.
GROUPS_PER_TASK = 32


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` for each key, with nulls ranked lowest.

    The remaining columns break ties. This is an aggregation, so each task emits one row per key
    regardless of how often the key occurs, and it also works on streaming DataFrames.
    """
    sort_cols = _get_ordering_columns(df, key_cols, order_cols)
    if not sort_cols:
        return df.distinct()
    latest = df.groupBy(*key_cols).agg(F.max(struct(*sort_cols)).alias("_winner"))
    return latest.select(*key_cols, "_winner.*").select(*df.columns)


def get_latest_by_series(
    df: DataFrame, series_col: str, time_col: str, order_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`get_latest_records` per series and time, partitioning the result by series.

    Downstream per-series windows and aggregations reuse this partitioning, so most rows are
    shuffled only once. Only hot series are deduplicated beforehand, in a shuffle that spreads them
    by time. That reads ``df`` again, so pass a scan or a materialized table.
    """
    key_cols = [series_col, time_col]
    hot_keys = find_hot_keys(df, [series_col])
    if not hot_keys.is_complete:
        return _repartition_by_series(
            get_latest_records(df, key_cols, order_cols), series_col, hot_keys.n_rows
        )
    if hot_keys:
        is_hot = hot_keys.is_hot()
        df = df.filter(~is_hot).union(
            get_latest_records(df.filter(is_hot), key_cols, order_cols)
        )
    # A single sort finds the latest records and leaves them ordered for downstream time windows.
    window = Window.partitionBy(series_col).orderBy(
        time_col, *_get_ordering_columns(df, key_cols, order_cols)
    )
    has_next, next_time = (lead(value).over(window) for value in (lit(True), time_col))
    is_latest = has_next.isNull() | ~next_time.eqNullSafe(col(time_col))
    flagged = _repartition_by_series(df, series_col, hot_keys.n_rows).withColumn(
        "_wins", is_latest
    )
    return flagged.filter("_wins").drop("_wins")


def _get_ordering_columns(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> list[str]:
    return [*order_cols, *(c for c in df.columns if c not in (*key_cols, *order_cols))]


def _repartition_by_series(df: DataFrame, series_col: str, n_rows: int) -> DataFrame:
    """Repartition by series, using enough partitions to bound the rows per task.

    Spark sizes partitions by compressed bytes, which for narrow rows are a small fraction of the
    memory needed to group and sort them, and never exceeds the session's shuffle partition count.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(n_rows / (GROUPS_PER_TASK * get_small_group_rows(spark)))
    parallelism = min(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return (
        df.repartition(n_tasks, series_col)
        if n_tasks > parallelism
        else df.repartition(series_col)
    )
