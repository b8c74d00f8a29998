"""Parse delimited files into records.

The input DataFrame has one row per file: ``file_id``, the dialect in ``sep_char``, ``quote_char``
and ``escape_char``, the number of preamble lines in ``skip_lines`` and the text in ``body``. It may
also have a ``quote_mode``, and a ``fault`` explaining why a body is null. Parsing needs no shuffle.

A large file may be split at record boundaries into parts, one per row. Each part also carries its
record offset in ``records_before`` and the file's ``first_record``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    size,
    split,
    when,
    zeroifnull,
)

from marketmill.functions import delimited, encodings
from marketmill.functions.arrays import let
from marketmill.runtime import materialize, spread, with_columns_once

DIALECT_COLUMNS = ("sep_char", "quote_char", "escape_char", "quote_mode")
PART_COLUMNS = ("records_before", "first_record")
VALID_STATUSES = ("ok", "empty")

_CONTENT_COLUMNS = ("body", "fault", "skip_lines", *DIALECT_COLUMNS)


def decode_files(files: DataFrame) -> DataFrame:
    """Replace ``body_bytes`` and ``charset_name`` with the decoded ``body``, stripping any BOM.

    If the bytes cannot be decoded, ``fault`` is set to ``unknown_charset`` or ``undecodable``.
    """
    body_bytes = col("body_bytes")
    charset = col("charset_name")
    body = encodings.strip_byte_order_mark(encodings.try_decode(body_bytes, charset))
    fault = when(encodings.is_known_encoding(charset), "undecodable").otherwise(
        "unknown_charset"
    )
    return (
        with_columns_once(files, body=body)
        .withColumn("fault", when(body_bytes.isNotNull() & isnull("body"), fault))
        .drop("body_bytes", "charset_name")
    )


def split_files(files: DataFrame) -> DataFrame:
    """Replace each file's text and dialect with its ``records``, field ``rules`` and ``status``.

    Lines end with LF, CRLF or CR, and a quoted field may span several lines. The status is the
    file's existing fault, ``no_body``, ``bad_dialect``, ``cut_off`` (the last record is
    unterminated and is dropped), ``empty`` or ``ok``.
    """
    *dialect_chars, quote_mode = (
        _column_or_null(files, name) for name in DIALECT_COLUMNS
    )
    lines = drop_leading_lines(col("body"), col("skip_lines"))
    lines = when(delimited.is_valid_dialect(*dialect_chars), lines)
    split_df = with_columns_once(
        with_columns_once(files if has_parts(files) else spread(files), lines=lines),
        records=coalesce(
            delimited.split_records(col("lines"), *dialect_chars, quote_mode), array()
        ),
        rules=delimited.build_field_rules(*dialect_chars, quote_mode),
    )
    n_bytes_read = octet_length(array_join("records", "")) + size("records")
    status = (
        when(isnull("body"), coalesce(_column_or_null(files, "fault"), lit("no_body")))
        .when(isnull("lines"), "bad_dialect")
        .when(n_bytes_read < octet_length("lines"), "cut_off")
        .when(size("records") == 0, "empty")
        .otherwise("ok")
    )
    return split_df.withColumn("status", status).drop("lines", *_CONTENT_COLUMNS)


def _column_or_null(files: DataFrame, name: str) -> Column:
    return col(name) if name in files.columns else lit(None).cast("string")


def drop_leading_lines(text: Column, n_lines: Column) -> Column:
    """Drop the first ``n_lines`` lines of ``text`` and terminate every remaining line with LF."""

    def skip_preamble(lines: Column) -> Column:
        n_skipped = least(greatest(n_lines, lit(0)), octet_length(lines)).cast("int")
        return coalesce(get(split(lines, "\n", n_skipped + 1), n_skipped), lit(""))

    def ensure_trailing_newline(lines: Column) -> Column:
        is_terminated = (lines == "") | lines.endswith("\n")
        return when(is_terminated, lines).otherwise(concat(lines, lit("\n")))

    return let(
        let(regexp_replace(text, r"\r\n?", "\n"), skip_preamble),
        ensure_trailing_newline,
    )


def parse_record_fields(record: Column) -> Column:
    """Split one of the ``records`` returned by :func:`split_files` into fields."""
    return delimited.split_complete_record(record, col("rules"))


def first_record(files: DataFrame) -> Column:
    """Return the first record of the source file for each row of :func:`split_files`."""
    return coalesce(_column_or_null(files, "first_record"), get("records", 0))


def file_records(
    files: DataFrame,
    read_header: Callable[[Column], Column] | None = None,
    with_faults: bool = False,
) -> DataFrame:
    """Return one row per record with ``record_no``, ``fields`` and the file's metadata columns.

    If ``read_header`` is given, it is applied once per file to the fields of the first record.
    That record is dropped, and the result is added to the remaining records as ``header``.

    ``with_faults`` adds a row without fields for each unreadable or truncated file. For a truncated
    file, it holds the number of the unterminated record. Only these rows have a ``status``, so a
    single pass over the files yields both records and faults; see :func:`split_rows_and_faults`.
    """
    split_df = split_files(files)
    output_cols = file_columns(files)
    if read_header:
        split_df = with_columns_once(
            split_df, header=let(parse_record_fields(first_record(files)), read_header)
        )
        output_cols.append("header")
    records = col("records")
    status = col("status")
    if with_faults:
        records = when(status.isin(*VALID_STATUSES), records).otherwise(
            array_append(records, None)
        )
    is_record = isnotnull("record")
    record_no = records_before(files) + col("index") + 1
    records_df = split_df.select("*", posexplode(records).alias("index", "record"))
    if read_header:
        records_df = records_df.filter((record_no > 1) | ~is_record)
    return records_df.select(
        *output_cols,
        when(is_record | (status == "cut_off"), record_no).alias("record_no"),
        parse_record_fields(col("record")).alias("fields"),
        *([when(~is_record, status).alias("status")] if with_faults else []),
    )


def split_rows_and_faults(
    rows: DataFrame, files: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Materialize the rows parsed from ``files`` and split them into valid rows and faults."""
    materialized_df = materialize(rows)
    faults_df = materialized_df.filter(isnotnull("status")).select(
        *file_columns(files), "status", "record_no"
    )
    return materialized_df.filter(isnull("status")).drop("status"), faults_df


def file_columns(files: DataFrame) -> list[str]:
    """Return the file metadata columns, excluding the content and part columns."""
    return [
        name for name in files.columns if name not in (*_CONTENT_COLUMNS, *PART_COLUMNS)
    ]


def has_parts(files: DataFrame) -> bool:
    """Return whether the part columns are present, meaning a file may span several rows."""
    return set(PART_COLUMNS) <= set(files.columns)


def records_before(files: DataFrame) -> Column:
    """Return the number of records in the same file that precede each row of ``files``."""
    return zeroifnull("records_before") if has_parts(files) else lit(0)
