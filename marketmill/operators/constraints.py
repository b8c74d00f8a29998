"""Validate a table against the primary key and length constraints a database would enforce."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnull,
    length,
    struct,
    when,
)

from marketmill.operators.joins import salted_join


def find_key_violations(
    df: DataFrame,
    key_cols: Sequence[str],
    length_rules: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Return the key columns, ``violation`` and ``n_rows`` for each key value and violated rule.

    The rules are ``null_key``, ``repeated_key`` and those in ``length_rules``, which maps each rule
    name to a key column and its maximum length in characters.
    """
    has_null = reduce(operator.or_, map(isnull, key_cols))
    rules = {"null_key": has_null, "repeated_key": ~has_null & (col("n_rows") > 1)}
    for rule, (column, max_length) in (length_rules or {}).items():
        rules[rule] = length(column) > max_length
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    key_counts = df.groupBy(*key_cols).agg(count("*").alias("n_rows"))
    return key_counts.filter(reduce(operator.or_, rules.values())).select(
        *key_cols, explode(array_compact(violated_rules)).alias("violation"), "n_rows"
    )


def find_violating_rows(
    df: DataFrame, violations: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys :func:`find_key_violations` reported, once per violated rule."""
    # Joining on a struct makes the comparison of the key columns null-safe.
    join_key = struct(*key_cols).alias("_key")
    violations_by_key = violations.select(join_key, "violation")
    return salted_join(df.select("*", join_key), violations_by_key, "_key").drop("_key")
