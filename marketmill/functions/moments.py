"""Compute Sharpe ratios (mean / standard deviation) from mergeable summary statistics.

A summary has four columns: ``n_rows``, ``n_values`` (the non-null count), ``mean`` and ``m2`` (the
sum of squared deviations from the mean). Daily or monthly summaries can be rolled up to any longer
period without rescanning the rows.
"""

from __future__ import annotations

import enum

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from marketmill.functions.numbers import finite

SUMMARY_COLUMNS = ("n_rows", "n_values", "mean", "m2")
MIN_STDDEV = 1e-12


class NullPolicy(enum.Enum):
    """How nulls are handled in the standard deviation. The mean always ignores them."""

    SKIP = "leave them out"
    ZERO = "count them as values of 0"
    SCALE = "multiply the variance by the share of non-null values"


def summarize(value: Column | str) -> list[Column]:
    """Return aggregate expressions that compute a group's summary statistics."""
    return [
        count(lit(1)).alias("n_rows"),
        count(value).alias("n_values"),
        avg(value).alias("mean"),
        (var_pop(value) * count(value)).alias("m2"),
    ]


def merge_summaries(window: WindowSpec | None = None) -> list[Column]:
    """Return aggregate expressions that merge the summaries in a group or window.

    The between-group sum of squares is the sum of n * (mean - pooled mean)^2. It is derived from
    two covariances because the textbook difference of squares suffers catastrophic cancellation on
    low-variance series.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    total = col("n_values") * col("mean")
    n_values = apply_window(F.sum("n_values"))
    pooled_mean = try_divide(apply_window(F.sum(total)), n_values)
    between_group_m2 = apply_window(count("mean")) * (
        apply_window(covar_pop(total, "mean"))
        - pooled_mean * apply_window(covar_pop("n_values", "mean"))
    )
    return [
        apply_window(F.sum("n_rows")).alias("n_rows"),
        n_values.alias("n_values"),
        pooled_mean.alias("mean"),
        (apply_window(F.sum("m2")) + greatest(between_group_m2, lit(0.0))).alias("m2"),
    ]


def deviation(nulls: NullPolicy = NullPolicy.SKIP) -> Column:
    """Compute the population standard deviation from the summary columns."""
    n_rows, n_values, mean, m2 = map(col, SUMMARY_COLUMNS)
    if nulls is NullPolicy.ZERO:
        m2 = m2 + try_divide(mean * mean * n_values * (n_rows - n_values), n_rows)
    return sqrt(try_divide(m2, n_values if nulls is NullPolicy.SKIP else n_rows))


def sharpe(nulls: NullPolicy = NullPolicy.SKIP) -> Column:
    """Compute mean / standard deviation from the summary columns; null for a constant series."""
    stddev = finite(deviation(nulls))
    return when(stddev >= MIN_STDDEV, try_divide("mean", stddev))
