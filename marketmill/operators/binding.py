"""Bind record fields to typed columns, by position or by header."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_remove,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from marketmill.functions.arrays import let
from marketmill.functions.convert import Converter, get_default_converter
from marketmill.functions.text import trim
from marketmill.operators.records import file_records
from marketmill.runtime import with_columns_once

FieldMapping = Callable[[Column, Column], Column]
"""Maps a field's 1-based position and header to its target column name, or null if unmapped."""


@dataclass(frozen=True)
class SchemaBinding:
    """The target schema for records, with its converters and default values.

    ``converters`` is keyed by column name or data type; column names take precedence. Fields are
    trimmed before conversion unless their column is a string. A column with no source field takes
    its value from ``defaults`` or is null.
    """

    schema: str
    converters: Mapping[str | type[DataType], Converter] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        """The parsed schema."""
        return StructType.fromDDL(self.schema)

    def converter(self, column: StructField) -> Converter | None:
        """Return a column's converter, or ``None`` for a string column without a custom one."""
        by_type = (
            self.converters.get(data_type)
            for data_type in type(column.dataType).__mro__
        )
        custom_converter = self.converters.get(column.name) or next(
            filter(None, by_type), None
        )
        if custom_converter or isinstance(column.dataType, StringType):
            return custom_converter
        return get_default_converter(column.dataType)

    def apply(
        self,
        df: DataFrame,
        raw_values: Mapping[str, Column],
        overridden: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add the typed columns and ``bad_column``, which names the first with an invalid value.

        ``overridden`` maps a column to an array of source fields superseded by a later field.
        These must also convert successfully.
        """
        null_string = lit(None).cast("string")
        prepared = {
            f"_{c.name}": _trim_unless_string(raw_values.get(c.name, null_string), c)
            for c in self.columns
        }
        values, errors = {}, []
        for column in self.columns:
            name = column.name
            converter = self.converter(column)
            text = col(f"_{name}")
            values[name] = (
                converter.value(text).cast(column.dataType) if converter else text
            )
            if name in self.defaults:
                default = lit(self.defaults[name]).cast(column.dataType)
                values[name] = when(text.isNull(), default).otherwise(values[name])
            if converter:
                is_invalid = converter.is_bad(text, col(name))
                if overridden and name in overridden:
                    is_invalid |= _has_invalid_value(
                        overridden[name], column, converter
                    )
                errors.append(when(is_invalid, name))
        typed_df = with_columns_once(with_columns_once(df, **prepared), **values)
        return typed_df.withColumn("bad_column", coalesce(*errors, null_string)).drop(
            *prepared
        )


def _trim_unless_string(text: Column, column: StructField) -> Column:
    return text if isinstance(column.dataType, StringType) else trim(text)


def _has_invalid_value(
    raw_values: Column, column: StructField, converter: Converter
) -> Column:
    prepared = transform(raw_values, lambda text: _trim_unless_string(text, column))
    return exists(prepared, lambda text: converter.is_bad(text, converter.value(text)))


def map_headers(columns_by_header: Mapping[str, str]) -> FieldMapping:
    """Build a case-insensitive mapping from headers to columns. Whitespace must match exactly."""

    def map_field(_: Column, header: Column) -> Column:
        columns_by_pattern = {
            "".join(rf"\x{{{ord(character):x}}}" for character in header_name): column
            for header_name, column in columns_by_header.items()
        }
        matches = (
            when(header.rlike(rf"(?iu)\A{p}\z"), column)
            for p, column in columns_by_pattern.items()
        )
        return coalesce(*matches)

    return map_field


def with_trimmed_headers(mapping: FieldMapping) -> FieldMapping:
    """Wrap a mapping so that headers are trimmed before matching."""
    return lambda position, header: mapping(position, trim(header))


def bind_by_position(
    records: DataFrame, names: Sequence[str | None], binding: SchemaBinding
) -> DataFrame:
    """Bind the ``fields`` of each row to the columns ``names``. ``None`` skips a field."""
    raw_values = {
        name: get("fields", index) for index, name in enumerate(names) if name
    }
    if unknown := raw_values.keys() - set(binding.columns.names):
        raise ValueError(f"the schema has no columns {sorted(unknown)}")
    return binding.apply(records, raw_values)


def bind_by_header(
    files: DataFrame,
    binding: SchemaBinding,
    mapping: FieldMapping | None = None,
    repeating: str | None = None,
    with_faults: bool = False,
) -> DataFrame:
    """Bind each file's records to the schema using that file's header.

    Without a ``mapping``, trimmed headers are matched to column names case-insensitively. If
    several fields map to one column, the last one present in the record is used. The ``repeating``
    column is instead exploded into one row per field, with its ``field_no`` and ``field_header``.
    For ``with_faults`` see :func:`~marketmill.operators.records.file_records`.
    """
    names = binding.columns.names
    mapping = mapping or with_trimmed_headers(
        map_headers({name: name for name in names})
    )

    def parse_header(headers: Column) -> Column:
        def find_source_indices(targets: Column, name: str) -> Column:
            matches = transform(
                targets, lambda target, index: when(target == name, index)
            )
            return array_compact(matches).alias(name)

        targets = transform(headers, lambda header, index: mapping(index + 1, header))
        sources = let(
            targets,
            lambda resolved: struct(
                *(find_source_indices(resolved, name) for name in names)
            ),
        )
        return struct(sources.alias("sources"), headers.alias("texts"))

    def get_present_indices(name: str) -> Column:
        return F.filter(f"header.sources.{name}", lambda index: index < size("fields"))

    def get_overridden_values(name: str) -> Column:
        indices = array_remove(
            get_present_indices(name), array_max(get_present_indices(name))
        )
        raw_values = transform(indices, lambda index: get("fields", index))
        return when(size(f"header.sources.{name}") > 1, raw_values)

    records = file_records(files, parse_header, with_faults)
    non_repeating = [name for name in names if name != repeating]
    raw_values = {
        name: get("fields", array_max(get_present_indices(name)))
        for name in non_repeating
    }
    if repeating:
        indices = when(isnull("fields"), array(lit(None))).otherwise(
            get_present_indices(repeating)
        )
        records = records.withColumn("index", explode(indices)).withColumns(
            {"field_no": col("index") + 1, "field_header": get("header.texts", "index")}
        )
        raw_values[repeating] = get("fields", "index")
    to_validate = [
        c.name
        for c in binding.columns
        if c.name in non_repeating and binding.converter(c)
    ]
    bound_df = binding.apply(
        records, raw_values, {name: get_overridden_values(name) for name in to_validate}
    )
    return bound_df.drop("header", "fields", "index")
