"""Delimited-file jobs that read a directory of input tables and write to a scratch directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, left, lit

from marketmill.functions.delimited import (
    KEEP_SPACE,
    STRICT,
    Dialect,
    OutputDialect,
    split_fields,
)
from marketmill.operators.binding import SchemaBinding
from marketmill.operators.parts import assemble_file_parts
from marketmill.operators.records import decode_files
from marketmill.plans.factors import FISCAL_FACTORS, TICKER
from marketmill.plans.files import exports, handling, imports, statements
from marketmill.plans.files.delivery import compute_control_totals
from marketmill.runtime import spread
from marketmill.sources.catalog import read_feed, read_table, read_tables
from marketmill.sources.export import export_table
from marketmill.sources.output import OutputFolder

RECORD_KEY = ("file_id", "record_no")
ENTRY_TEXT_COLUMNS = ("entry_id", "account_name", "currency_code", "remarks")
CONTACT_BINDING = SchemaBinding(
    "name string, address string, email string, notes string"
)
CONTACT_PREAMBLE_LINES = 2
TAB_SEPARATED = OutputDialect(separator="\t", quote="'", escape="\\", line_end="\r\n")
ENCODED_EXPORT_COLUMNS = ("entry_id", "account_name", "amount", "booked_on", "remarks")
EXPORT_ENCODINGS = ("windows-1252", "UTF-16LE", "KOI8-R", "GB18030")
LEDGER_DIALECT = OutputDialect(separator=";", line_end="\r\n", encoding="ISO-8859-1")
INTERCHANGE_NAMES = {
    "entry_id": "entry",
    "is_cleared": "cleared",
    "amount": "amount",
    "booked_on": "booked",
    "updated_at": "updated",
    "tag_list": "tags",
    "seal": "seal",
    "remarks": "remarks",
}


def csv_read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each input file into records using its own dialect."""
    files = read_table(spark, data_dir, "csv_files").drop("feed", "received_at")
    return handling.read_records(files, OutputFolder.scratch(spark))


def _read_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_files(read_table(spark, data_dir, "statement_files"))


def csv_encoded_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each binary input file using its own charset and return the parsed records."""
    files = _read_statement_files(spark, data_dir).drop("received_at")
    return handling.read_records(files, OutputFolder.scratch(spark))


def csv_read_quote_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse statement files twice: with strict quotes, and keeping space before opening quotes."""
    mode = explode(lit([STRICT, KEEP_SPACE])).alias("mode")
    files = _read_statement_files(spark, data_dir).drop("received_at").select(mode, "*")
    files = files.withColumn("quote_mode", col("mode"))
    records_df = handling.read_records(files, OutputFolder.scratch(spark))
    return records_df.withColumnRenamed("mode", "quote_mode")


def csv_block_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import contacts from one very large file with multiline fields, reading blocks in parallel."""
    blocks_df = read_table(spark, data_dir, "large_file_blocks").withColumn(
        "file_id", lit(0)
    )
    parts_df = assemble_file_parts(blocks_df, skip_lines=CONTACT_PREAMBLE_LINES)
    contacts_df = imports.import_files(
        parts_df, CONTACT_BINDING, None, OutputFolder.scratch(spark), "contacts"
    )
    return contacts_df.select("record_no", *CONTACT_BINDING.columns.names)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the input for unreadable files, ragged and multiline records, and duplicate files."""
    return handling.audit_files(read_table(spark, data_dir, "csv_files"))


def csv_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each input file to comma-delimited text with all fields quoted."""
    files = read_table(spark, data_dir, "csv_files")
    return handling.convert_files(files, OutputFolder.scratch(spark))


def order_import_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from the order files that contain no invalid values."""
    files = read_feed(spark, data_dir, "orders")
    orders_df = imports.import_orders(files, OutputFolder.scratch(spark))
    return orders_df.select(*RECORD_KEY, *imports.ORDER_BINDING.columns.names)


def order_import_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows for the order messages that parse successfully."""
    messages_df = spread(read_table(spark, data_dir, "csv_records"))
    return imports.import_order_messages(messages_df, OutputFolder.scratch(spark))


def price_import_by_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from the secondary source's valid price files, mapped to the price schema."""
    files = read_feed(spark, data_dir, "prices")
    prices_df = imports.import_prices(files, OutputFolder.scratch(spark))
    return prices_df.select(*RECORD_KEY, *imports.PRICE_BINDING.columns.names)


def statement_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the statement files into one row per ticker, item and period."""
    figures_df = imports.statement_figures(read_feed(spark, data_dir, "statements"))
    return figures_df.select(
        *RECORD_KEY, "field_no", TICKER, "item", "period", "amount", "is_bad"
    )


def imported_statement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge statements into the fiscal tables and report inserted, confirmed or restated values."""
    files = _read_statement_files(spark, data_dir)
    fiscal_tables = read_tables(
        spark, data_dir, [factor.table for factor in FISCAL_FACTORS]
    )
    return statements.merge_statement_files(
        files, fiscal_tables, OutputFolder.scratch(spark)
    )


def address_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, address and email of each record in the address files."""
    addresses_df = imports.addresses(read_feed(spark, data_dir, "addresses"))
    return addresses_df.select(*RECORD_KEY, *imports.ADDRESS_BINDING.columns.names)


def _split_messages(spark: SparkSession, data_dir: str, fields: Column) -> DataFrame:
    messages_df = spread(read_table(spark, data_dir, "csv_records"))
    split_df = messages_df.select("record_id", fields.alias("fields"))
    return split_df.select(
        "record_id", array_size("fields").alias("n_fields"), "fields"
    )


def csv_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order message into fields, accepting doubled and backslash-escaped quotes."""
    return _split_messages(spark, data_dir, split_fields(col("record_text")))


def csv_split_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each order message into fields, discarding characters outside quotes."""
    fields = split_fields(col("record_text"), Dialect(strict_quotes=True))
    return _split_messages(spark, data_dir, fields)


def csv_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and report order messages with an unclosed quote."""
    messages_df = read_table(spark, data_dir, "csv_records")
    return handling.quarantine_malformed(messages_df, OutputFolder.scratch(spark))


def link_lines_plain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the link file on every comma to show which lines a naive parser misreads."""
    return handling.split_link_lines(read_table(spark, data_dir, "link_lines"))


def typed_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export account entries using the default format for each data type."""
    entries_df = read_table(spark, data_dir, "account_entries")
    return export_table(entries_df, OutputFolder.scratch(spark), "account_entries")


def typed_dialect_export(
    spark: SparkSession, data_dir: str, dialect: OutputDialect = TAB_SEPARATED
) -> DataFrame:
    """Export the header and account entries, by default with tabs, single quotes and CRLF."""
    entries_df = read_table(spark, data_dir, "account_entries").drop("fx_rate")
    rendered_df = export_table(
        entries_df, OutputFolder.scratch(spark), "entries", dialect=dialect
    )
    return exports.render_export_records(rendered_df, dialect)


def csv_encoded_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export account entries in four character encodings and read each export back."""
    entries_df = read_table(spark, data_dir, "account_entries").select(
        *ENCODED_EXPORT_COLUMNS
    )
    return exports.export_in_encodings(
        entries_df, EXPORT_ENCODINGS, OutputFolder.scratch(spark)
    )


def monthly_export_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export account entries as gzip partitioned by month, and read them back for control totals."""
    month = left(col("booked_on").cast("string"), lit(7))
    partition_columns = ["booked_month"]
    entries_df = read_table(spark, data_dir, "account_entries").withColumn(
        "booked_month", month
    )
    output = OutputFolder.scratch(spark)
    options = {"dialect": LEDGER_DIALECT, "folder_by": partition_columns}
    exported_df = export_table(
        entries_df, output, "entries", compression="gzip", **options
    )
    return compute_control_totals(
        exported_df, output.path_of("entries"), **options
    ).drop("n_files")


def custom_format_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export account entries using the interchange column names and formats."""
    return export_table(
        read_table(spark, data_dir, "account_entries").select(*INTERCHANGE_NAMES),
        OutputFolder.scratch(spark),
        "account_entries",
        names=INTERCHANGE_NAMES,
        renderers=exports.INTERCHANGE_RENDERERS,
    )


def _write_entries(
    spark: SparkSession, data_dir: str, **dialects: OutputDialect
) -> DataFrame:
    entries_df = read_table(spark, data_dir, "account_entries").select(
        *ENTRY_TEXT_COLUMNS
    )
    return exports.write_in_dialects(
        entries_df, "entry_id", dialects, OutputFolder.scratch(spark)
    )


def csv_write_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write account entries in the default dialect and in a semicolon-delimited dialect."""
    custom_dialect = OutputDialect(
        separator=";", quote="'", escape="\\", line_end="\r\n"
    )
    return _write_entries(
        spark, data_dir, default=OutputDialect(), custom=custom_dialect
    )


def csv_write_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write account entries without escaping, both quoted and unquoted."""
    return _write_entries(
        spark, data_dir, quoted=exports.UNESCAPED, bare=exports.UNQUOTED
    )


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write long multiline documents to delimited files and read them back."""
    documents_df = spread(read_table(spark, data_dir, "documents"))
    return exports.write_and_read_back(
        documents_df, OutputFolder.scratch(spark), "documents"
    )
