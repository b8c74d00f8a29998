"""Render typed values as strings for export."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get_json_object,
    lit,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimeType,
    TimestampNTZType,
    TimestampType,
)

Renderer = Callable[[Column], Column]

# Default export formats for dates and timestamps, e.g. 05-Dec-2009 17:03:09.
DATE_FORMAT = "dd-MMM-yyyy"
TIMESTAMP_FORMAT = "dd-MMM-yyyy HH:mm:ss"


def make_datetime_renderer(pattern: str) -> Renderer:
    """Create a date or timestamp renderer for a Spark datetime pattern, with English month names.

    ``date_format`` converts timezone-naive values through the session time zone, which shifts
    times in a daylight saving gap. The JSON writer formats each type without that conversion.
    """
    options = dict.fromkeys(
        ("dateFormat", "timestampFormat", "timestampNTZFormat"), pattern
    )
    return lambda value: get_json_object(
        to_json(struct(value.alias("v")), options), "$.v"
    )


def as_text(value: Column) -> Column:
    """Render a value using Spark's default string cast."""
    return value.cast("string")


DEFAULT_RENDERERS: Mapping[type[DataType], Renderer] = {
    StringType: as_text,
    NumericType: as_text,
    BooleanType: lambda value: when(value, "true").otherwise("false"),
    DateType: make_datetime_renderer(DATE_FORMAT),
    TimestampType: make_datetime_renderer(TIMESTAMP_FORMAT),
    TimestampNTZType: make_datetime_renderer(TIMESTAMP_FORMAT),
    TimeType: lambda value: substring_index(as_text(value), ".", 1),
}


def render(
    value: Column,
    data_type: DataType,
    renderers: Mapping[type[DataType], Renderer] | None = None,
) -> Column:
    """Render a value with the custom renderer for its type, falling back to the default.

    Return an empty string if the type has no renderer, as with arrays and binary values, or if the
    renderer returns null.
    """
    for renderers_by_type in (renderers or {}, DEFAULT_RENDERERS):
        for supported_type, renderer in renderers_by_type.items():
            if isinstance(data_type, supported_type):
                return coalesce(renderer(value), lit(""))
    return lit("")
