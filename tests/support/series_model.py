"""In-memory reference implementations used to verify the distributed series calculations."""

import statistics
from collections import defaultdict

import numpy as np


def sigma_clip(values, n_sigma):
    """Remove outliers until none remain and return the inliers and number of clipping passes."""
    for n_passes in range(len(values)):
        mean, threshold = (
            statistics.fmean(values),
            n_sigma * statistics.pstdev(values) + 1e-12,
        )
        inliers = [x for x in values if abs(x - mean) <= threshold]
        if len(inliers) == len(values):
            return inliers, n_passes
        values = inliers


def group_values_by_key(pairs):
    """Group the non-null values by key."""
    groups = defaultdict(list)
    for key, value in pairs:
        if value is not None:
            groups[key].append(value)
    return groups


def pivot_to_matrix(entries):
    """Pivot (row, column, value) entries into sorted row and column labels and a dense matrix."""
    row_index, column_index = (
        {key: n for n, key in enumerate(sorted({e[i] for e in entries}))}
        for i in (0, 1)
    )
    matrix = np.zeros((len(row_index), len(column_index)))
    for row, column, value in entries:
        matrix[row_index[row], column_index[column]] = value
    return list(row_index), list(column_index), matrix
