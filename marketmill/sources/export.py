"""Write DataFrames as delimited files in any dialect and character encoding."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    replace,
    url_decode,
)
from pyspark.sql.types import DataType

from marketmill.functions.charsets import Charset
from marketmill.functions.delimited import OutputDialect, format_record
from marketmill.functions.encodings import UTF_8
from marketmill.functions.render import Renderer, render
from marketmill.runtime import create_literal_df
from marketmill.sources.output import OutputFolder

_PLAIN_CHARACTERS = frozenset(string.punctuation + "\t")
# Spark's directory name placeholder for a null or empty partition value.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_records(
    rows: DataFrame,
    output: OutputFolder,
    name: str,
    dialect: OutputDialect = OutputDialect(),
) -> None:
    """Overwrite ``name`` with headerless files, leaving nulls blank and quoting empty strings.

    Spark's CSV writer cannot quote every field while keeping nulls distinct, so the lines are built
    with column expressions.
    """
    write_lines(format_records(rows, dialect), output, name, dialect)


def render_table(
    rows: DataFrame,
    names: Mapping[str, str] | None = None,
    renderers: Mapping[type[DataType], Renderer] | None = None,
    folder_by: Sequence[str] = (),
) -> DataFrame:
    """Render each column as a string for export, renaming columns according to ``names``.

    The ``folder_by`` partition columns come first and hold their partition values instead.
    """
    aliased_df, partition_cols, data_cols = _alias_columns_by_position(rows, folder_by)
    partition_exprs = (
        nullif(col(alias).cast("string"), lit("")) for alias in partition_cols
    )
    data_exprs = (
        render(col(alias), aliased_df.schema[alias].dataType, renderers)
        for alias in data_cols
    )
    output_names = ((names or {}).get(name, name) for name in data_cols.values())
    return aliased_df.select(*partition_exprs, *data_exprs).toDF(
        *folder_by, *output_names
    )


def export_table(
    rows: DataFrame,
    output: OutputFolder,
    name: str,
    header: bool = True,
    names: Mapping[str, str] | None = None,
    renderers: Mapping[type[DataType], Renderer] | None = None,
    dialect: OutputDialect = OutputDialect(),
    compression: str | None = None,
    folder_by: Sequence[str] = (),
    rows_per_file: int | None = None,
) -> DataFrame:
    """Overwrite ``name`` with a delimited export of ``rows`` and return the rendered DataFrame.

    Every field is quoted unless the dialect has no quote character. The header is written to every
    file, so each is self-contained, and an empty DataFrame produces a single header-only file.
    ``compression`` is a Spark codec name, such as gzip. The export does not shuffle.

    The ``folder_by`` columns become ``column=value`` partition directories instead of fields; null
    and the empty string share a directory. Each task writes a file to every directory it has rows
    for. For consumers that limit file length, it rolls over to a new file after ``rows_per_file``
    rows, excluding the header.
    """
    if rows_per_file is not None and rows_per_file < 1:
        raise ValueError("a file must be allowed at least one row")
    rendered_df = render_table(rows, names, renderers, folder_by)
    if _csv_writer_supports(dialect) and all(rendered_df.columns):
        output.replace_files(
            name,
            _stable_sort_within_partitions(rendered_df, folder_by),
            "csv",
            folder_by,
            rows_per_file,
            header=header,
            compression=compression,
            sep=dialect.separator.replace("\\", "\\\\"),
            quote=dialect.quote,
            escape=dialect.escape,
            lineSep=dialect.line_end,
            quoteAll=True,
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
    else:
        header_line = (
            dialect.record_of(rendered_df.columns[len(folder_by) :]) if header else None
        )
        lines = format_records(rendered_df, dialect, folder_by)
        write_lines(
            lines, output, name, dialect, header_line, compression, rows_per_file
        )
    return rendered_df


def write_lines(
    lines: DataFrame,
    output: OutputFolder,
    name: str,
    dialect: OutputDialect = OutputDialect(),
    header: str | None = None,
    compression: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Overwrite ``name`` with the last column as text, in the dialect's encoding and line ending.

    All preceding columns are partition columns. Each task writes one file per partition directory,
    rolling over after every ``rows_per_file`` lines if set. Each file starts with the byte order
    mark and ``header``, if any, and preserves row order.
    """
    *partition_cols, text_col = lines.columns
    charset = Charset.named(dialect.encoding)
    bom = charset.byte_order_mark if dialect.has_byte_order_mark else b""

    def write_text(df: DataFrame) -> None:
        line_end = charset.encode(dialect.line_end)
        # Spark's text writer counts the header as a regular row.
        max_rows = rows_per_file and rows_per_file + (header is not None)
        sorted_df = _stable_sort_within_partitions(df, partition_cols)
        output.replace_text(
            name, sorted_df, line_end, partition_cols, compression, max_rows
        )

    if charset.codec == UTF_8 and not bom and header is None:
        write_text(lines)
        return
    sanitized_df = _stable_sort_within_partitions(
        lines.withColumn(text_col, make_valid_utf8(lines[text_col])), partition_cols
    )
    encoded_df = _encode_lines(sanitized_df, charset, bom, header, rows_per_file)
    observation = Observation()
    if partition_cols or header is None:
        write_text(encoded_df)
        return
    write_text(encoded_df.observe(observation, count("*").alias("n_lines")))
    if not observation.get["n_lines"]:
        # A plan known to be empty has no partitions, so no task has written the header.
        write_text(
            _encode_lines(
                create_literal_df(output.spark, [(header,)], "line string"),
                charset,
                bom,
            )
        )


def format_records(
    rows: DataFrame,
    dialect: OutputDialect = OutputDialect(),
    folder_by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``folder_by`` columns, then the rest as a delimited record with no line ending."""
    aliased_df, partition_cols, data_cols = _alias_columns_by_position(rows, folder_by)
    record = format_record(*map(col, data_cols), dialect=dialect)
    return aliased_df.select(*partition_cols, record).toDF(*folder_by, "_record")


def extract_partition_value(path: Column, partition_col: str) -> Column:
    """Extract the value of a ``folder_by`` partition column from an exported file's path."""
    escaped = regexp_extract(path, f"(?s).*/{re.escape(partition_col)}=([^/]*)/", 1)
    return nullif(
        url_decode(replace(escaped, lit("+"), lit("%2B"))), lit(_NULL_PARTITION_VALUE)
    )


def _csv_writer_supports(dialect: OutputDialect) -> bool:
    """Return whether Spark's CSV writer supports ``dialect``. It rewrites newlines in fields too."""
    has_plain_chars = _PLAIN_CHARACTERS.issuperset(
        [dialect.separator, dialect.quote, dialect.escape]
    )
    is_utf_8 = (
        Charset.named(dialect.encoding).codec == UTF_8
        and not dialect.has_byte_order_mark
    )
    return has_plain_chars and is_utf_8 and dialect.line_end == "\n"


def _encode_lines(
    lines: DataFrame,
    charset: Charset,
    bom: bytes,
    header: str | None = None,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Encode lines and cast the bytes to strings, which Spark's text writer emits unvalidated."""
    *partition_cols, text_col = lines.columns

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_partition, n_file_rows = None, 0
        if header is not None and not partition_cols:
            current_partition = []
            yield pa.record_batch({text_col: [bom + charset.encode(header)]})
        for batch in batches:
            row_indices, encoded_lines = [], []
            for row_index, (*partition, line) in enumerate(
                zip(*batch.to_pydict().values())
            ):
                is_same_file = (
                    partition == current_partition and n_file_rows != rows_per_file
                )
                if is_same_file:
                    row_lines = [charset.encode(line)]
                elif header is None:
                    row_lines = [bom + charset.encode(line)]
                else:
                    row_lines = [bom + charset.encode(header), charset.encode(line)]
                current_partition = partition
                n_file_rows = n_file_rows + 1 if is_same_file else 1
                row_indices += [row_index] * len(row_lines)
                encoded_lines += row_lines
            expanded_batch = batch.take(pa.array(row_indices, pa.int32()))
            yield expanded_batch.set_column(
                len(partition_cols), text_col, pa.array(encoded_lines, pa.binary())
            )

    schema = lines.withColumn(
        text_col, lines[text_col].cast("binary")
    ).schema.toNullable()
    return lines.mapInArrow(encode_batches, schema).withColumn(
        text_col, col(text_col).cast("string")
    )


def _stable_sort_within_partitions(
    rows: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Sort each partition by ``partition_cols``, keeping ties in order; Spark's sort is unstable."""
    if not partition_cols:
        return rows
    partition_exprs = {
        name: nullif(col(name).cast("string"), lit("")) for name in partition_cols
    }
    indexed_df = rows.withColumns(partition_exprs).withColumn(
        "_serial", monotonically_increasing_id()
    )
    return indexed_df.sortWithinPartitions(*partition_cols, "_serial").drop("_serial")


def _alias_columns_by_position(
    rows: DataFrame, folder_by: Sequence[str]
) -> tuple[DataFrame, list[str], dict[str, str]]:
    """Rename columns to unique positional aliases that need no quoting.

    Returns the DataFrame, the ``folder_by`` aliases, and an alias-to-name map of the other columns.
    """
    alias_to_name = {f"_{index}": name for index, name in enumerate(rows.columns)}
    partition_cols = [f"_{rows.columns.index(name)}" for name in folder_by]
    data_cols = {
        alias: name
        for alias, name in alias_to_name.items()
        if alias not in partition_cols
    }
    return rows.toDF(*alias_to_name), partition_cols, data_cols
