"""DataFrame helpers that add columns without colliding with the caller's other column names."""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketmill.operators.joins import salted_join


def apply_row_udf(func: Callable, return_type: str, *columns: Column | str) -> Column:
    """Apply a Python function to the values of each row.

    Data is transferred in Arrow batches, but converted to Python objects one row at a time.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.array([func(*row) for row in rows], arrow_type)

    return arrow_udf(apply_to_batch, return_type)(*columns)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def all_finite(vector: Column) -> Column:
    """Return true for a non-empty array of finite numbers, and false or null otherwise.

    Unlike ``forall``, these functions support codegen. ``array_contains`` returns null if it finds
    no match and an element is null, and Spark sorts NaN above infinity.
    """
    has_no_null = ~array_contains(vector, math.inf)
    return (
        has_no_null & (array_max(vector) < math.inf) & (array_min(vector) > -math.inf)
    )


def with_struct_fields(
    df: DataFrame, struct: Column, kept: Column | None = None
) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if a later filter references one of its fields. If
    the struct ``kept`` is given, its fields are passed through instead of the columns of ``df``.
    """
    old = F.struct("*") if kept is None else kept
    return _flatten_struct(
        df.select(old.alias("old"), explode(array(struct)).alias("new"))
    )


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, keys_df: DataFrame | None = None
) -> DataFrame:
    """Left join ``lookup`` where its first column equals ``key``, adding its other columns.

    Added columns replace existing ones with the same names. The join is null-safe and salts skewed
    keys, which may scan ``df`` twice. If given, ``keys_df`` is used for the key counts instead; it
    should have the same keys and be cheaper to scan.
    """
    lookup_key, *values = lookup.columns
    join_key = F.struct(key.alias("value")).alias("key")
    joined = salted_join(
        df.select(join_key, F.struct("*").alias("old")),
        lookup.select(
            F.struct(col(lookup_key).alias("value")).alias("key"),
            F.struct(*values).alias("new"),
        ),
        "key",
        "left",
        counts=(
            None if keys_df is None else keys_df.select(join_key).groupBy("key").count()
        ),
    )
    return _flatten_struct(joined)


def _flatten_struct(packed: DataFrame) -> DataFrame:
    old, new = (packed.schema[name].dataType.names for name in ("old", "new"))
    replaced = {name.lower() for name in new}
    passthrough = (
        packed["old"][name].alias(name) for name in old if name.lower() not in replaced
    )
    return packed.select(*passthrough, "new.*")
