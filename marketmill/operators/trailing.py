"""Summary statistics over a trailing window of days.

Spark evaluates a sliding frame by re-aggregating the whole frame for every row, which costs tens
of microseconds per row for a numerically stable variance. This module instead treats all windows
of a series as the rows of one matrix. A series has about one row per calendar day, so it stays
small regardless of the table size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from marketmill.functions.moments import SUMMARY_COLUMNS
from marketmill.runtime import register_pickle_by_value


def aggregate_trailing_days(
    daily_df: DataFrame, key: str, date_col: str, window_days: int
) -> DataFrame:
    """Aggregate each key's daily summaries over the ``window_days`` days ending on each date.

    The input may have a few partial summaries per key and date; they are merged into one row.
    """

    def aggregate_series(series: pa.Table) -> pa.Table:
        series = series.sort_by(date_col)
        epoch_days = series[date_col].cast(pa.int32()).to_numpy()
        # Cap gaps at the window length, since longer gaps give the same result.
        starts = np.minimum(
            np.diff(epoch_days, prepend=epoch_days[0]), window_days
        ).cumsum()
        daily_stats = _merge_summaries_by_slot(
            starts + window_days - 1, *(series[c].to_numpy() for c in SUMMARY_COLUMNS)
        )
        window_stats = _merge_summaries_by_row(
            *(sliding_window_view(stat, window_days) for stat in daily_stats)
        )

        unique_starts, first_indices = np.unique(starts, return_index=True)
        key_cols = series.select([key, date_col]).take(first_indices).columns
        summary_cols = (column.take(unique_starts) for column in window_stats)
        return pa.table([*key_cols, *summary_cols], names=series.column_names)

    summaries = daily_df.select(key, date_col, *SUMMARY_COLUMNS).fillna(
        0, list(SUMMARY_COLUMNS)
    )
    return summaries.groupBy(key).applyInArrow(
        aggregate_series, summaries.schema.toNullable()
    )


def _merge_summaries_by_slot(
    slots: np.ndarray,
    n_rows: np.ndarray,
    n_values: np.ndarray,
    means: np.ndarray,
    m2: np.ndarray,
) -> list[np.ndarray]:
    """Merge summaries by slot index, returning dense arrays from slot 0 to the highest slot."""
    count = np.bincount(slots, n_values)
    mean = np.bincount(slots, n_values * means) / np.maximum(count, 1)
    merged_m2 = np.bincount(slots, m2 + n_values * (means - mean[slots]) ** 2)
    return [np.bincount(slots, n_rows), count, mean, merged_m2]


def _merge_summaries_by_row(
    n_rows: np.ndarray, n_values: np.ndarray, means: np.ndarray, m2: np.ndarray
) -> list[pa.Array]:
    """Merge the summaries along each row of the matrices."""
    count = n_values.sum(axis=1)
    mean = np.einsum("ij,ij->i", n_values, means) / np.maximum(count, 1)
    deviations = means - mean[:, None]
    merged_m2 = m2.sum(axis=1) + np.einsum(
        "ij,ij,ij->i", n_values, deviations, deviations
    )
    counts = (pa.array(n_rows.sum(axis=1), pa.int64()), pa.array(count, pa.int64()))
    return [
        *counts,
        pa.array(mean, mask=count == 0),
        pa.array(merged_m2, mask=count == 0),
    ]


register_pickle_by_value(__name__)
