"""Declared schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marketmill.runtime import run_concurrently

_FETCH_SCHEMA = "fetch_id bigint, url string, html string, redirect_url string, fetched_at timestamp_ntz"
SCHEMAS = {
    "eod_prices": (
        "eod_date date, ticker_symbol string, close double, adj_close double,"
        " loaded_at timestamp_ntz"
    ),
    "fiscal_revenue": "ticker_symbol string, period string, revenue double",
    "fiscal_fcf": "ticker_symbol string, period string, free_cash_flow double",
    "fiscal_eps": "ticker_symbol string, period string, diluted_eps double",
    "fiscal_net_margin": "ticker_symbol string, period string, net_margin double",
    "crawl_pages": _FETCH_SCHEMA,
    "recrawl_pages": _FETCH_SCHEMA,
    "link_lines": "line_id bigint, line_text string",
    "csv_files": (
        "file_id bigint, feed string, sep_char string, quote_char string, escape_char string,"
        " skip_lines int, body string, received_at timestamp_ntz"
    ),
    "statement_files": (
        "file_id bigint, charset_name string, sep_char string, quote_char string,"
        " escape_char string, skip_lines int, body_bytes binary, received_at timestamp_ntz"
    ),
    "large_file_blocks": "block_id bigint, block_text string",
    "csv_records": "record_id bigint, sender string, record_text string, sent_at timestamp_ntz",
    "account_entries": (
        "entry_id bigint, account_name string, is_cleared boolean, risk_grade tinyint,"
        " branch_no smallint, quantity int, amount decimal(18,2), currency_code string,"
        " fx_rate double, booked_on date, booked_time string, updated_at timestamp_ntz,"
        " remarks string, tag_list array<string>, seal binary"
    ),
    "key_inserts": "insert_id bigint, batch_no int, name string, i int",
    "key_lookups": "request_id bigint, name string, requested_at timestamp_ntz",
    "documents": "doc_id bigint, lang string, source string, text string",
    "pages": "page_id bigint, url string, html string",
}
FISCAL_TABLES = ("fiscal_revenue", "fiscal_fcf", "fiscal_eps", "fiscal_net_margin")

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or cannot be safely cast."""


def _can_safely_cast(actual: DataType, expected: DataType) -> bool:
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    if isinstance(actual, NumericType) and expected == DoubleType():
        return True
    if (actual, expected) == (TimestampType(), TimestampNTZType()):
        return True
    return actual.simpleString() == expected.simpleString()


def conform_to_schema(df: DataFrame, schema: str, name: str) -> DataFrame:
    """Select the declared columns of ``df``, cast to their declared types, or raise SchemaError.

    Numeric types are widened, and timezone-aware timestamps are converted to session local time.
    """
    expected_schema = StructType.fromDDL(schema)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif not _can_safely_cast(actual_type, field.dataType):
            expected_type = field.dataType.simpleString()
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{name}: {'; '.join(errors)}")
    if df.schema == expected_schema:
        return df
    return df.select(
        *(col(f.name).cast(f.dataType).alias(f.name) for f in expected_schema)
    )


def rename_columns_by_position(df: DataFrame, schema: str) -> DataFrame:
    """Apply the declared column names by position if the count matches but the names differ."""
    expected_names = StructType.fromDDL(schema).names
    if len(df.columns) == len(expected_names) and {
        c.lower() for c in df.columns
    } != set(expected_names):
        return df.toDF(*expected_names)
    return df


def read_validated_parquet(
    spark: SparkSession, path: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or directory and validate it against the schema of table ``name``.

    A job that needs only a subset of the columns can pass its own ``schema``. A three-column fiscal
    table with different column names is read positionally as ticker, period and value.
    """
    df = spark.read.parquet(path)
    schema = schema or SCHEMAS[name]
    return conform_to_schema(
        rename_columns_by_position(df, schema) if name in FISCAL_TABLES else df,
        schema,
        name,
    )


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` and validate its schema."""
    return read_validated_parquet(spark, f"{folder}/{name}.parquet", name, schema)


def read_tables(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    schemas: Mapping[str, str] = SCHEMAS,
) -> dict[str, DataFrame]:
    """Read several tables with :func:`read_table`, listing and validating them concurrently."""
    readers = (
        partial(read_table, spark, folder, name, schemas[name]) for name in names
    )
    return dict(zip(names, run_concurrently(spark, *readers)))


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read the rows of ``csv_files`` that belong to ``feed``."""
    return read_table(spark, folder, "csv_files").filter(col("feed") == feed)


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a stream that picks up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # A streaming source accepts a single file only via a glob; this glob also matches a directory.
    return reader.parquet(f"{folder}/{{{name}.parquet}}")
