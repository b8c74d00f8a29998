"""Helpers for composing column expressions."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, get, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is referenced repeatedly."""
    return get(transform(array(value), body), 0)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from JSON to avoid the per-element JVM calls made by ``lit``."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def is_any_of(column: Column, values: Sequence) -> Column:
    """Build an ``isin`` predicate as a balanced OR tree of equality comparisons.

    Parquet predicate pushdown compares only the min and max of a long IN list against column
    statistics, which prunes little data. Equality predicates are checked individually.
    """
    if mid := len(values) // 2:
        return is_any_of(column, values[:mid]) | is_any_of(column, values[mid:])
    return column == values[0] if values else lit(False)
