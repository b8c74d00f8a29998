"""Parse JSON while preserving the original formatting of its values.

Each document is parsed once into Spark's variant type, which distinguishes a missing key from a
null and the string ``"[]"`` from an array. The input is preprocessed because that parser would
otherwise normalize ``27000000.0`` to ``27000000`` and ignore any content after the first value.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    concat,
    isnotnull,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from marketmill.functions.arrays import let

_STRING = r'"(?:[^"\\]+|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_PLAIN_INTEGER = r"(?:0|-?[1-9][0-9]{0,17}+)(?![0-9.eE])"
_NEXT_NUMBER_TO_BOX = rf'(?s)\G((?:[^"0-9-]+|{_STRING}|{_PLAIN_INTEGER})*+)({_NUMBER})'
# Numbers other than plain integers are boxed as strings in this object before parsing. Its key is
# a Unicode noncharacter, reserved for internal use by applications.
_BOXED_NUMBER_TEMPLATE = '{"\ufdd0":"%s"}'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. By default Spark rejects the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse exactly one well-formed JSON object into a variant; return null for any other input."""
    boxed = regexp_replace(
        text, _NEXT_NUMBER_TO_BOX, "$1" + _BOXED_NUMBER_TEMPLATE % "$2"
    )
    # The sentinel is parsed as the second element only if the input is a single value. The input
    # cannot spoof it, as it would have to contain its own hash.
    sentinel = xxhash64(text)
    parsed_pair = try_parse_json(concat(lit("["), boxed, lit(","), sentinel, lit("]")))

    def unwrap_if_valid(pair: Column) -> Column:
        is_single_value = try_variant_get(pair, "$[1]", "bigint") == sentinel
        return when(is_single_value, try_variant_get(pair, "$[0]", "variant"))

    return when(text.rlike(r"\A\s*+\{"), let(parsed_pair, unwrap_if_valid))


def get_member(value: Column, key: str) -> Column:
    """Return the value for ``key``, which may be JSON null, or SQL null if the key is missing."""
    return try_variant_get(value, f"$['{key}']", "variant")


def has_keys(value: Column, keys: Iterable[str]) -> Column:
    """Return whether ``value`` is an object containing all ``keys``, even if they map to null."""
    return reduce(operator.and_, (isnotnull(get_member(value, key)) for key in keys))


def as_array(value: Column) -> Column:
    """Return the elements of a JSON array, or null if ``value`` is not an array."""
    return try_variant_get(value, "$", "array<variant>")


def as_text(value: Column) -> Column:
    """Convert a JSON value to text.

    Strings are decoded, numbers and booleans keep their original formatting, and objects and arrays
    are serialized as compact JSON.
    """
    return _get_text_at_path(value, "$")


def get_member_text(value: Column, key: str) -> Column:
    """Return the value for ``key`` as text, following the rules of :func:`as_text`."""
    return _get_text_at_path(value, f"$['{key}']")


def _get_text_at_path(value: Column, path: str) -> Column:
    text = try_variant_get(value, path, "string")
    return regexp_replace(text, "\\" + _BOXED_NUMBER_TEMPLATE % '([^"]++)', "$1")
