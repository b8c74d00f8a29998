"""Import the order, price, statement and address feeds into typed tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnotnull, isnull, lit, min_by, when
from pyspark.sql.types import DoubleType

from marketmill.functions.convert import (
    ACCOUNTING_NUMBER_CONVERTER,
    PLAIN_NUMBER_CONVERTER,
)
from marketmill.functions.delimited import Dialect, split_fields
from marketmill.functions.text import trim
from marketmill.operators.binding import (
    SchemaBinding,
    FieldMapping,
    bind_by_header,
    bind_by_position,
    map_headers,
    with_trimmed_headers,
)
from marketmill.operators.joins import salted_join
from marketmill.operators.records import file_records, split_rows_and_faults
from marketmill.plans.factors import TRAILING_PERIOD, YEAR_END
from marketmill.runtime import materialize, with_columns_once
from marketmill.sources.output import OutputFolder

ORDER_BINDING = SchemaBinding("name string, id string, order_number string, num int")
ORDER_HEADERS = with_trimmed_headers(
    map_headers(
        {"name": "name", "id": "id", "orderNumber": "order_number", "num": "num"}
    )
)

ORDER_MESSAGE_BINDING = SchemaBinding("name string, id string, num int")
ORDER_MESSAGE_FIELDS = ("name", None, "id", "num")

PRICE_BINDING = SchemaBinding(
    "ticker_symbol string, eod_date date, close double, adj_close double",
    converters={DoubleType: PLAIN_NUMBER_CONVERTER},
)
PRICE_HEADERS = map_headers(
    {
        "Symbol": "ticker_symbol",
        "Date": "eod_date",
        "Close": "close",
        "Adj Close": "adj_close",
    }
)

STATEMENT_BINDING = SchemaBinding(
    "ticker_symbol string, item string, amount double",
    converters={"amount": ACCOUNTING_NUMBER_CONVERTER},
)

ADDRESS_BINDING = SchemaBinding("name string, address string, email string")


class BadRecordError(ValueError):
    """Raised when a record cannot be converted and the import is configured to fail fast."""


def bind_and_validate_files(
    files: DataFrame, binding: SchemaBinding, mapping: FieldMapping | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Bind files to a schema by header, parsing each file only once.

    Returns the rows from files with no invalid values, the first bad record of each rejected file,
    and the unreadable or truncated files.
    """
    parsed_df = bind_by_header(files, binding, mapping, with_faults=True)
    typed_df, faults_df = split_rows_and_faults(parsed_df, files)
    rejected_df = (
        typed_df.filter(isnotnull("bad_column"))
        .groupBy(
            *(column for column in ("file_id", "path") if column in typed_df.columns)
        )
        .agg(
            F.min("record_no").alias("record_no"),
            min_by("bad_column", "record_no").alias("bad_column"),
        )
    )
    rejected_df = materialize(rejected_df)
    return (
        salted_join(typed_df.drop("bad_column"), rejected_df, "file_id", "left_anti"),
        rejected_df,
        faults_df,
    )


def import_files(
    files: DataFrame,
    binding: SchemaBinding,
    mapping: FieldMapping | None,
    output: OutputFolder,
    name: str,
) -> DataFrame:
    """Import files by header, rejecting an entire file if any of its values is invalid.

    Overwrites three tables: ``name`` with the typed rows, ``<name>_refused`` with the first bad
    record of each rejected file, and ``<name>_faults`` with the unreadable or truncated files.
    """
    table_names = (name, f"{name}_refused", f"{name}_faults")
    return output.replace_tables(
        dict(zip(table_names, bind_and_validate_files(files, binding, mapping)))
    )[name]


def import_orders(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Import order files, matching headers regardless of order, case and surrounding whitespace."""
    return import_files(files, ORDER_BINDING, ORDER_HEADERS, output, "orders")


def import_prices(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Import price files from a secondary source into the price schema."""
    return import_files(files, PRICE_BINDING, PRICE_HEADERS, output, "imported_prices")


def bind_order_messages(
    messages_df: DataFrame, dialect: Dialect = Dialect()
) -> DataFrame:
    """Parse ``record_text`` into typed columns, adding a rejection ``reason`` to invalid records."""
    split_df = with_columns_once(
        messages_df, fields=split_fields(col("record_text"), dialect)
    )
    rejection_reason = (
        when(isnull("record_text"), "no_text")
        .when(isnull("fields"), "open_quote")
        .otherwise(concat(lit("bad_"), "bad_column"))
    )
    typed_df = bind_by_position(split_df, ORDER_MESSAGE_FIELDS, ORDER_MESSAGE_BINDING)
    return typed_df.withColumn("reason", rejection_reason).drop("fields", "bad_column")


def import_order_messages(
    messages_df: DataFrame,
    output: OutputFolder,
    stop_at_bad_record: bool = False,
    dialect: Dialect = Dialect(),
) -> DataFrame:
    """Import headerless order messages into ``orders`` and quarantine invalid records.

    Their raw text and rejection reason are written to ``rejected_orders``. If
    ``stop_at_bad_record`` is set, any invalid record raises BadRecordError instead, leaving
    ``orders`` unchanged.
    """
    typed_df = bind_order_messages(messages_df, dialect)
    order_columns = ORDER_MESSAGE_BINDING.columns.names
    orders_df = typed_df.filter(isnull("reason")).select("record_id", *order_columns)
    rejected_df = typed_df.filter(isnotnull("reason")).drop(*order_columns)
    if stop_at_bad_record and (
        first_rejected := rejected_df.orderBy("record_id").first()
    ):
        raise BadRecordError(
            f"record {first_rejected.record_id}: {first_rejected.reason}"
        )
    return output.replace_tables({"orders": orders_df, "rejected_orders": rejected_df})[
        "orders"
    ]


def statement_fields(position: Column, header: Column) -> Column:
    """Map the first two statement fields to ticker and item, and each period column to amount."""
    label = trim(header)
    return (
        when(position == 1, "ticker_symbol")
        .when(position == 2, "item")
        .when((label == TRAILING_PERIOD) | label.rlike(YEAR_END), "amount")
    )


def statement_figures(
    files: DataFrame,
    mapping: FieldMapping = statement_fields,
    binding: SchemaBinding = STATEMENT_BINDING,
    with_faults: bool = False,
) -> DataFrame:
    """Unpivot wide statement files into one row per item and period, flagging invalid amounts."""
    unpivoted_df = bind_by_header(
        files, binding, mapping, repeating="amount", with_faults=with_faults
    )
    derived_columns = {
        "period": trim("field_header"),
        "is_bad": isnotnull("bad_column"),
    }
    return unpivoted_df.withColumns(derived_columns).drop("field_header", "bad_column")


def addresses(files: DataFrame, with_faults: bool = False) -> DataFrame:
    """Parse headerless address files with multiline address fields."""
    records_df = file_records(files, with_faults=with_faults)
    typed_df = bind_by_position(
        records_df, ADDRESS_BINDING.columns.names, ADDRESS_BINDING
    )
    return typed_df.drop("fields", "bad_column")


def _import_permissive(
    name: str, read: Callable[..., DataFrame], files: DataFrame, output: OutputFolder
) -> DataFrame:
    """Import files without rejecting any, overwriting ``name`` and ``<name>_faults``."""
    records_df, faults_df = split_rows_and_faults(read(files, with_faults=True), files)
    return output.replace_tables({name: records_df, f"{name}_faults": faults_df})[name]


FEED_IMPORTERS: dict[str, Callable[[DataFrame, OutputFolder], DataFrame]] = {
    "orders": import_orders,
    "prices": import_prices,
    "statements": partial(_import_permissive, "statements", statement_figures),
    "addresses": partial(_import_permissive, "addresses", addresses),
    "records": partial(_import_permissive, "records", file_records),
}
"""Importers by feed type. ``records`` accepts any file and leaves its fields as strings."""
