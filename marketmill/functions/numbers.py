"""Numeric helpers shared by the rankings."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import sqrt, try_divide, when

SCORE_DECIMALS = 9


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change relative to ``previous``; null if either is null or ``previous`` is 0."""
    return try_divide(current - previous, previous)


def round_score(score: Column | str) -> Column:
    """Round a score so that floating-point error from summation order does not break ties."""
    return F.round(score, SCORE_DECIMALS)


def squared_norm(*ranks: Column) -> Column:
    """Sum the squared ranks, using double precision to avoid overflow on large ranks."""
    return reduce(operator.add, (rank.cast("double") * rank for rank in ranks))


def euclidean_norm(*ranks: Column) -> Column:
    """Return the Euclidean (L2) norm of a vector of ranks."""
    return sqrt(squared_norm(*ranks))
