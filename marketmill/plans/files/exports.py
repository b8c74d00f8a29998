"""Export typed tables as delimited text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, get, lit, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    TimestampNTZType,
)

from marketmill.functions.charsets import Charset
from marketmill.functions.delimited import Dialect, OutputDialect, format_record
from marketmill.functions.render import Renderer, make_datetime_renderer
from marketmill.functions.text import ascii_lower
from marketmill.operators.records import file_records
from marketmill.runtime import run_concurrently, create_literal_df
from marketmill.sources.delimited import read_csv, read_files
from marketmill.sources.export import export_table, write_records
from marketmill.sources.output import OutputFolder

UNESCAPED = OutputDialect(escape=None)
UNQUOTED = OutputDialect(quote=None, escape=None)
HEADER_KEY = "header"


def _with_null_as_na(renderer: Renderer) -> Renderer:
    return lambda value: when(value.isNull(), "NA").otherwise(renderer(value))


INTERCHANGE_RENDERERS: Mapping[type[DataType], Renderer] = {
    BooleanType: _with_null_as_na(lambda value: when(value, "Y").otherwise("N")),
    DateType: _with_null_as_na(make_datetime_renderer("yyyy-MM-dd")),
    TimestampNTZType: _with_null_as_na(
        make_datetime_renderer("yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    ),
    ArrayType: _with_null_as_na(lambda value: array_join(value, "|")),
    BinaryType: _with_null_as_na(lambda value: ascii_lower(F.hex(value))),
}
"""Machine-readable formats: ISO dates, pipe-delimited arrays, hex-encoded binary, NA for null."""


def write_in_dialects(
    df: DataFrame,
    key_column: str,
    dialects: Mapping[str, OutputDialect],
    output: OutputFolder,
) -> DataFrame:
    """Overwrite one folder per dialect, and return each row's key and its record in each dialect."""
    write_tasks = (
        partial(write_records, df, output, *dialect_entry)
        for dialect_entry in dialects.items()
    )
    run_concurrently(output.spark, *write_tasks)
    fields = [col(column) for column in df.columns]
    record_columns = (
        format_record(*fields, dialect=d).alias(f"{n}_record")
        for n, d in dialects.items()
    )
    return df.select(key_column, *record_columns)


def write_and_read_back(df: DataFrame, output: OutputFolder, name: str) -> DataFrame:
    """Export rows with quotes escaped by doubling, then read the files back.

    Null strings are read back as empty strings, and CRLF or CR within a value is normalized to LF.
    """
    write_records(df, output, name)
    path = output.path_of(name)
    schema = df.schema.toNullable().toDDL()
    return read_csv(output.spark, path, schema, Dialect(escape=None), multiline=True)


def render_export_records(rendered_df: DataFrame, dialect: OutputDialect) -> DataFrame:
    """Format the header and each rendered row as ``out_record``, including the line terminator.

    ``record_key`` is the row's first field, or "header" for the header.
    """
    header_rows = [
        (HEADER_KEY, dialect.record_of(rendered_df.columns) + dialect.line_end)
    ]
    fields_df = rendered_df.toDF(
        *(f"field_{index}" for index in range(len(rendered_df.columns)))
    )
    record = format_record(*map(col, fields_df.columns), dialect=dialect)
    records_df = fields_df.select("field_0", concat(record, lit(dialect.line_end)))
    schema = "record_key string, out_record string"
    return create_literal_df(rendered_df.sparkSession, header_rows, schema).union(
        records_df
    )


def export_in_encodings(
    df: DataFrame, encodings: Sequence[str], output: OutputFolder
) -> DataFrame:
    """Export ``df`` in each encoding, overwriting one folder per encoding, and read it back.

    The first column of ``df`` must be a unique key. Returns one row per ``charset_name`` and record
    from :func:`render_export_records`, with the bytes written (``out_hex``), the number of code
    points replaced with question marks (``n_replaced``) and the ``fields`` parsed from the files.
    """

    def run_round_trip(encoding: str) -> DataFrame:
        dialect = OutputDialect(encoding=encoding)
        records_df = render_export_records(
            export_table(df, output, encoding, dialect=dialect), dialect
        )
        sent_df = records_df.select(
            "record_key", Charset.named(encoding).encoded(records_df[1]).alias("sent")
        )

        files = read_files(
            output.spark,
            output.path_of(encoding),
            Dialect(escape=None),
            encoding=encoding,
        )
        record_key = when(col("record_no") == 1, HEADER_KEY).otherwise(get("fields", 0))
        # Every file repeats the header; partial aggregation deduplicates it before the shuffle.
        grouped_records = file_records(files).groupBy(record_key.alias("record_key"))
        # Force a sort-merge join: Spark estimates size from the file listing and would broadcast.
        received_df = grouped_records.agg(F.min("fields").alias("fields")).hint("merge")
        return sent_df.join(received_df, "record_key", "left").select(
            lit(encoding).alias("charset_name"),
            "record_key",
            F.hex("sent.data").alias("out_hex"),
            "sent.n_replaced",
            "fields",
        )

    result_dfs = run_concurrently(
        output.spark, *(partial(run_round_trip, encoding) for encoding in encodings)
    )
    return reduce(DataFrame.union, result_dfs)
