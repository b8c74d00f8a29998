"""Readers for delimited files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)

from marketmill.functions import encodings
from marketmill.functions.charsets import Charset
from marketmill.functions.delimited import Dialect
from marketmill.operators.ordering import order_rows
from marketmill.operators.records import DIALECT_COLUMNS
from marketmill.runtime import materialize
from marketmill.sources.byte_ranges import can_open, list_files
from marketmill.sources.file_parts import read_in_parts

WHOLE_FILE_BYTES = 16 * 2**20

# Extensions of unsupported compression formats, which must not be read as plain text.
_UNSUPPORTED_CODEC_PATTERN = r"\.(?:lz4|lzo|snappy|xz|zip)\z"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    dialect: Dialect = Dialect(),
    header: bool = False,
    multiline: bool = False,
    line_end: str = "\n",
    encoding: str = encodings.UTF_8,
) -> DataFrame:
    """Read well-formed files with Spark's CSV reader, failing on records that violate the schema.

    Quotes within a field are escaped, or doubled if the dialect has no escape character. Empty
    string fields are read as empty strings, and embedded line endings are normalized to LF. With
    ``multiline``, records end at ``line_end`` and each file is read by a single task. UTF-16 files
    are always read this way.

    Spark skips whitespace-only lines, even if the whitespace is the separator. Use
    :func:`read_files` when those lines matter, or for files that are too large for one task, mix
    escaped and doubled quotes, or have a preamble or ragged records. It also supports more
    encodings and rejects invalid bytes, which this function replaces.
    """
    encoding = _validate_encoding(encoding)
    multiline = multiline or encoding in encodings.UTF_16
    is_windows_1252 = encoding == encodings.WINDOWS_1252
    escape = dialect.escape or dialect.quote or ""
    df = spark.read.csv(
        path,
        schema,
        sep=dialect.separator.replace("\\", "\\\\"),
        quote=dialect.quote or "",
        escape=escape,
        charToEscapeQuoteEscaping=escape,
        encoding=encodings.LATIN_1 if is_windows_1252 else encoding,
        header=header,
        multiLine=multiline,
        # Auto-detection uses the first line ending it finds, even one inside a field.
        lineSep=line_end if multiline else None,
        mode="FAILFAST",
    )
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    if is_windows_1252:
        df = df.withColumns(
            {name: encodings.remap_windows_1252(df[name]) for name in string_cols}
        )
    if multiline:
        df = df.withColumns(
            {name: regexp_replace(name, r"\r\n?", "\n") for name in string_cols}
        )
    return df.fillna("", string_cols)


def _validate_encoding(encoding: str) -> str:
    if encoding.lower() not in encodings.ENCODINGS:
        raise ValueError(
            f"the encoding must be one of {', '.join(encodings.ENCODINGS)}"
        )
    return encoding.lower()


def read_files(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    skip_lines: int = 0,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    encoding: str = encodings.UTF_8,
) -> DataFrame:
    """Read a path or glob into a DataFrame of file contents with ``path`` and ``received_at``.

    ``file_id`` is a hash of the path, so it is stable as more files arrive. Files ending in .gz,
    .deflate, .bz2 or .zst are decompressed; other compressed files get the fault ``unknown_codec``.
    ``encoding`` can be any encoding Python supports, and one leading byte order mark of that
    encoding is stripped. Files that fail to decode or decompress get the fault ``undecodable``.
    Names starting with a dot or an underscore are reserved for metadata: dotfiles and empty markers
    such as _SUCCESS are skipped, and the rest get the fault ``hidden``.

    Partition directories (``column=value``), such as those written by an export, are also read.

    A file larger than ``whole_file_bytes`` is split into ordered parts, which are read in place and
    in parallel unless the file is compressed. A compressed file that would cause a straggler task
    is decompressed to scratch space and read in parallel from there. Neither step affects a file's
    records, record numbers, faults or audit. No other text is materialized and none is shuffled, so
    the source files must remain available until the result is consumed.

    All of this requires a filesystem Arrow can open; see :mod:`~marketmill.sources.byte_ranges`.
    Otherwise, Spark lists the files, skips empty and hidden ones, and reads each file whole.
    """
    charset = Charset.named(encoding)
    if can_open(spark, path):
        file_metadata = _list_file_metadata(spark, path)
        files = read_in_parts(
            file_metadata, dialect, charset, skip_lines, whole_file_bytes
        )
    else:
        files = _read_with_spark(spark, path, charset).withColumn(
            "skip_lines", lit(skip_lines)
        )
    return files.withColumns(dict(zip(DIALECT_COLUMNS, dialect.columns())))


def _file_metadata_columns(path_col: str, timestamp_col: str) -> list[Column]:
    return [
        xxhash64(path_col).alias("file_id"),
        col(path_col).alias("path"),
        col(timestamp_col).cast("timestamp_ntz").alias("received_at"),
    ]


def _list_file_metadata(spark: SparkSession, path: str) -> DataFrame:
    name = substring_index("path", "/", -1)
    is_marker = name.startswith(".") | (name.startswith("_") & (col("size") == 0))
    fault = when(name.startswith("_"), "hidden").when(
        name.rlike(_UNSUPPORTED_CODEC_PATTERN), "unknown_codec"
    )
    files = list_files(spark, path).filter(~is_marker)
    return files.select(
        *_file_metadata_columns("path", "modified"), "size", fault.alias("fault")
    )


def _read_with_spark(spark: SparkSession, path: str, charset: Charset) -> DataFrame:
    files = spark.read.text(path, wholetext=True).select(
        *_file_metadata_columns(
            "_metadata.file_path", "_metadata.file_modification_time"
        ),
        charset.decoded(col("value").cast("binary")).alias("body"),
    )
    return files.withColumns(
        {
            "fault": when(isnull("body"), "undecodable"),
            "records_before": lit(None).cast("int"),
            "first_record": lit(None).cast("string"),
        }
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as rows of ``line_id`` (1-based, in file order) and ``line_text``."""
    sort_cols = ["file_path", "file_block_start", "serial"]
    sort_exprs = (
        *(f"_metadata.{name}" for name in sort_cols[:2]),
        monotonically_increasing_id(),
    )
    lines = materialize(
        spark.read.text(path).select(*sort_exprs, "value").toDF(*sort_cols, "line_text")
    )
    return (
        order_rows(lines, sort_cols)
        .with_position("line_id")
        .rows()
        .select("line_id", "line_text")
    )
