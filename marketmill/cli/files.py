"""Commands for delimited files and keyed table loads."""

from __future__ import annotations

from argparse import BooleanOptionalAction, Namespace

from pyspark.sql import DataFrame, SparkSession

from marketmill.cli.options import (
    OUTPUT_OPTION,
    TABLES_OPTION,
    Option,
    command,
    input_path_option,
    option,
    flag_option,
)
from marketmill.functions.charsets import Charset
from marketmill.functions.delimited import Dialect, OutputDialect
from marketmill.functions.encodings import UTF_8
from marketmill.plans.factors import FISCAL_FACTORS
from marketmill.plans.files import exports, handling, imports, statements
from marketmill.plans.files.delivery import compute_control_totals
from marketmill.plans.keys import loading
from marketmill.plans.prices.upkeep import upsert_imported_quotes
from marketmill.sources import delimited, export
from marketmill.sources.catalog import read_validated_parquet, read_tables
from marketmill.sources.output import OutputFolder, read_output_table

_CHARACTER_ALIASES = {"tab": "\t", "none": None}


def _character_option(flag: str, default: str) -> Option:
    help_text = f"a character, 'tab' or 'none' (default: {default})"
    return option(
        flag, help_text, type=lambda c: _CHARACTER_ALIASES.get(c, c), default=default
    )


def _encoding_option(flag: str) -> Option:
    def encoding(name: str) -> str:
        return Charset.named(name).codec

    help_text = f"such as UTF-16LE, windows-1252, KOI8-R or GB18030 (default: {UTF_8})"
    return option(flag, help_text, type=encoding, default=UTF_8)


QUOTE_MODE_OPTIONS = (
    flag_option(
        "--strict-quotes", "take only what stands inside quotes as a field's value"
    ),
    flag_option("--keep-leading-space", "keep white space before an opening quote"),
)
SOURCE_FORMAT_OPTIONS = (
    _character_option("--separator", Dialect.separator),
    _character_option("--quote", Dialect.quote),
    _character_option("--escape", Dialect.escape),
    *QUOTE_MODE_OPTIONS,
    option(
        "--skip-lines", "the number of preamble lines in each file", type=int, default=0
    ),
    _encoding_option("--encoding"),
)
SOURCE_OPTIONS = (
    input_path_option("--source", "a delimited file, or a folder of them"),
    *SOURCE_FORMAT_OPTIONS,
)
TARGET_FORMAT_OPTIONS = (
    _character_option("--to-separator", OutputDialect.separator),
    _character_option("--to-quote", OutputDialect.quote),
    _character_option("--to-escape", OutputDialect.escape),
    flag_option("--crlf", "end records with CRLF instead of LF"),
    _encoding_option("--to-encoding"),
    option(
        "--byte-order-mark",
        "start each file with one (default: in UTF-16 and UTF-32)",
        action=BooleanOptionalAction,
    ),
)


def read_source_files(
    spark: SparkSession, options: Namespace, path: str | None = None
) -> DataFrame:
    """Read delimited files from ``path`` (default: --source) using ``SOURCE_FORMAT_OPTIONS``."""
    dialect_chars = (options.separator, options.quote, options.escape)
    dialect = Dialect(*dialect_chars, options.strict_quotes, options.keep_leading_space)
    return delimited.read_files(
        spark,
        path or options.source,
        dialect,
        options.skip_lines,
        encoding=options.encoding,
    )


def _build_target_dialect(options: Namespace) -> OutputDialect:
    line_terminator = "\r\n" if options.crlf else "\n"
    dialect_chars = (
        options.to_separator,
        options.to_quote,
        options.to_escape,
        line_terminator,
    )
    return OutputDialect(*dialect_chars, options.to_encoding, options.byte_order_mark)


@command(
    option("feed", "the kind of files", choices=imports.FEED_IMPORTERS),
    *SOURCE_OPTIONS,
    OUTPUT_OPTION,
)
def import_files(spark: SparkSession, options: Namespace) -> None:
    """Import delimited files into a table and report rejected or malformed files."""
    imports.FEED_IMPORTERS[options.feed](
        read_source_files(spark, options), OutputFolder(spark, options.output)
    )


@command(
    input_path_option("--messages", "order messages, as Parquet"),
    OUTPUT_OPTION,
    flag_option("--strict", "fail at a bad record instead of setting it aside"),
    *QUOTE_MODE_OPTIONS,
)
def import_messages(spark: SparkSession, options: Namespace) -> None:
    """Import order messages, each containing one headerless record."""
    messages_df = read_validated_parquet(spark, options.messages, "csv_records")
    dialect = Dialect(
        strict_quotes=options.strict_quotes,
        keep_leading_space=options.keep_leading_space,
    )
    output = OutputFolder(spark, options.output)
    imports.import_order_messages(messages_df, output, options.strict, dialect)


@command(*SOURCE_OPTIONS, TABLES_OPTION, OUTPUT_OPTION)
def merge_statements(spark: SparkSession, options: Namespace) -> None:
    """Merge financial statement files into copies of the fiscal tables."""
    tables = read_tables(
        spark, options.tables, [factor.table for factor in FISCAL_FACTORS]
    )
    output = OutputFolder(spark, options.output)
    changes_df = statements.merge_statement_files(
        read_source_files(spark, options), tables, output
    )
    output.replace_table("statement_changes", changes_df)


@command(*SOURCE_OPTIONS, OUTPUT_OPTION)
def merge_price_files(spark: SparkSession, options: Namespace) -> None:
    """Import price files from a secondary source and upsert them into the price table."""
    output = OutputFolder(spark, options.output)
    upsert_imported_quotes(
        imports.import_prices(read_source_files(spark, options), output), output
    )


@command(
    *SOURCE_OPTIONS,
    OUTPUT_OPTION,
    *TARGET_FORMAT_OPTIONS,
    flag_option(
        "--folder-per-file", "keep each file's records in a folder of their own"
    ),
)
def convert_files(spark: SparkSession, options: Namespace) -> None:
    """Convert delimited files to another dialect, quoting every field."""
    files_df = read_source_files(spark, options)
    output = OutputFolder(spark, options.output)
    handling.convert_files(
        files_df, output, _build_target_dialect(options), options.folder_per_file
    )


@command(
    input_path_option("--source", "any Parquet table, or one that a job keeps current"),
    OUTPUT_OPTION,
    option("--name", "the name of the export in the output folder", default="export"),
    flag_option("--no-header", "leave out the row of column names"),
    flag_option(
        "--interchange", "write ISO dates, keep lists and binary values, and mark nulls"
    ),
    option("--compression", "pack each file", choices=("gzip", "bzip2", "deflate")),
    option(
        "--folder-by",
        "columns that make subfolders",
        nargs="+",
        default=(),
        metavar="COLUMN",
    ),
    option(
        "--rows-per-file",
        "start a new file, with its header, after so many rows",
        type=int,
    ),
    flag_option(
        "--check",
        "read the files back, store their control totals, and fail if they differ",
    ),
    *TARGET_FORMAT_OPTIONS,
)
def export_table(spark: SparkSession, options: Namespace) -> None:
    """Export a table as delimited text, formatting values by data type."""
    output = OutputFolder(spark, options.output)
    has_header = not options.no_header
    dialect = _build_target_dialect(options)
    partition_cols = options.folder_by
    exported = export.export_table(
        read_output_table(spark, options.source),
        output,
        options.name,
        has_header,
        renderers=exports.INTERCHANGE_RENDERERS if options.interchange else None,
        dialect=dialect,
        compression=options.compression,
        folder_by=partition_cols,
        rows_per_file=options.rows_per_file,
    )
    if options.check:
        totals_df = compute_control_totals(
            exported, output.path_of(options.name), dialect, partition_cols, has_header
        )
        if (
            not output.replace_table(f"{options.name}_note", totals_df)
            .filter("NOT is_intact")
            .isEmpty()
        ):
            raise ValueError(
                f"the files do not read back as written; see {options.name}_note"
            )


@command(
    input_path_option("--source", "a table that a job keeps current"),
    OUTPUT_OPTION,
    option("--name", "the name of the copy in the output folder", default="snapshot"),
)
def snapshot_table(spark: SparkSession, options: Namespace) -> None:
    """Write the current snapshot of a versioned table as plain Parquet for external tools."""
    snapshot_df = read_output_table(spark, options.source)
    OutputFolder(spark, options.output).replace_table(options.name, snapshot_df)


@command(
    input_path_option("--inserts", "numbered batches of names and values, as Parquet"),
    OUTPUT_OPTION,
    flag_option("--append", "keep the stored table instead of starting it anew"),
)
def load_keys(spark: SparkSession, options: Namespace) -> None:
    """Load batches into the keyed table, rejecting any batch with an invalid or duplicate key."""
    inserts_df = read_validated_parquet(spark, options.inserts, "key_inserts")
    output = OutputFolder(spark, options.output)
    report_df = loading.load_batches(
        inserts_df, output, options.append, index_refused=True
    )
    output.replace_table("batches", report_df)


@command(
    input_path_option("--requests", "the names to look up, as Parquet"), OUTPUT_OPTION
)
def look_up_keys(spark: SparkSession, options: Namespace) -> None:
    """Look up the requested keys in the table that load-keys wrote to the output folder."""
    requests_df = read_validated_parquet(spark, options.requests, "key_lookups")
    output = OutputFolder(spark, options.output)
    output.replace_table("answers", loading.name_table(output).look_up(requests_df))


@command(
    input_path_option("--source", "a folder in which load-keys keeps a keyed table"),
    OUTPUT_OPTION,
)
def compact_keys(spark: SparkSession, options: Namespace) -> None:
    """Compact a keyed table into a single-load copy, rebucketed for its current size."""
    loading.compact_names(
        OutputFolder(spark, options.source), OutputFolder(spark, options.output)
    )


COMMANDS = (
    import_files,
    import_messages,
    merge_statements,
    merge_price_files,
    convert_files,
    export_table,
    snapshot_table,
    load_keys,
    look_up_keys,
    compact_keys,
)
