"""Audit, quarantine and convert delimited input without applying a schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    transform,
    unhex,
    when,
    xxhash64,
)

from marketmill.functions.delimited import (
    Dialect,
    OutputDialect,
    count_separators,
    has_unclosed_quote,
    format_fields,
    split_at_commas,
)
from marketmill.operators.joins import salted_join
from marketmill.operators.records import (
    VALID_STATUSES,
    parse_record_fields,
    file_columns,
    file_records,
    first_record,
    has_parts,
    records_before,
    split_files,
    split_rows_and_faults,
)
from marketmill.runtime import run_concurrently, materialize, with_columns_once
from marketmill.sources.export import write_lines
from marketmill.sources.output import OutputFolder

_COUNT_COLUMNS = ("n_records", "n_ragged", "n_multiline")


def read_records(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Return all parsed records, reporting unreadable files and truncated records in ``faults``."""
    records_df, faults_df = split_rows_and_faults(
        file_records(files, with_faults=True), files
    )
    output.replace_table("faults", faults_df)
    return records_df


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's status, irregular record counts and the file it duplicates, if any.

    A file is a duplicate if an earlier file in the same ``feed`` has the same body. Files read from
    a folder may be split into parts, so they are compared by records and status instead. Both
    comparisons use a digest to avoid shuffling file contents.
    """
    file_keys = [name for name in ("file_id", "path", "feed") if name in files.columns]
    if has_parts(files):
        audit_df = _aggregate_parts_by_file(
            _compute_audit_metrics(files, file_keys, _hash_records(files)), file_keys
        )
    else:
        hashed_df = files.withColumn("digest", unhex(sha2("body", 256)))
        audit_df = _compute_audit_metrics(hashed_df, file_keys, col("digest"))
    audit_df = materialize(audit_df)
    dedup_keys = [*{"feed"}.intersection(file_keys), "digest"]
    originals_df = audit_df.groupBy(*dedup_keys).agg(F.min("file_id").alias("original"))
    return salted_join(audit_df, originals_df, dedup_keys, "left").select(
        *file_keys,
        "status",
        *_COUNT_COLUMNS,
        nullif("original", "file_id").alias("copy_of"),
    )


def _compute_audit_metrics(
    files: DataFrame, file_keys: list[str], digest: Column
) -> DataFrame:
    split_df = with_columns_once(
        split_files(files), width=size(parse_record_fields(first_record(files)))
    )
    record_arrays = (
        col("records"),
        F.filter(
            "records", lambda record: size(parse_record_fields(record)) != col("width")
        ),
        F.filter("records", lambda record: record.contains("\n")),
    )
    counts = (
        size(records).alias(name)
        for name, records in zip(_COUNT_COLUMNS, record_arrays)
    )
    return split_df.select(*file_keys, "status", *counts, digest.alias("digest"))


def _hash_records(files: DataFrame) -> Column:
    """Return two hashes of a file part's records and positions, combinable across parts by XOR."""

    def hash_with_seed(seed: int) -> Column:
        offset = records_before(files)
        record_hashes = transform(
            "records", lambda text, i: xxhash64(lit(seed), offset + i, text)
        )
        return aggregate(
            record_hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    return array(hash_with_seed(0), hash_with_seed(1))


def _aggregate_parts_by_file(parts_df: DataFrame, file_keys: list[str]) -> DataFrame:
    """Aggregate part metrics per file. Only the last part can have a status other than ``ok``."""
    status = coalesce(F.max(nullif("status", lit("ok"))), lit("ok"))
    digest = concat_ws(
        " ", status, *(bit_xor(get("digest", index)) for index in (0, 1))
    )
    return parts_df.groupBy(*file_keys).agg(
        status.alias("status"),
        *(F.sum(name).cast("int").alias(name) for name in _COUNT_COLUMNS),
        when(status.isin(*VALID_STATUSES, "cut_off"), digest).alias("digest"),
    )


def convert_files(
    files: DataFrame,
    output: OutputFolder,
    dialect: OutputDialect = OutputDialect(),
    folder_per_file: bool = False,
) -> DataFrame:
    """Convert files from their source dialects to ``dialect``, and return each record as written.

    Overwrites ``faults`` and ``converted``, where each file's records are contiguous and in order.
    ``folder_per_file`` partitions the output into ``file_id=<id>`` folders. The text is neither
    shuffled nor persisted, so file parts must already be in order, as ``read_files`` returns them.
    """
    formatted_records = transform(
        "records", lambda record: format_fields(parse_record_fields(record), dialect)
    )
    split_df = split_files(files).withColumn("before", records_before(files))
    converted_df = split_df.filter(size("records") > 0).withColumn(
        "records", formatted_records
    )

    partition_columns = ["file_id"] if folder_per_file else []
    text_df = converted_df.select(
        *partition_columns, array_join("records", dialect.line_end).alias("text")
    )
    truncated_record_no = when(
        col("status") == "cut_off", col("before") + size("records") + 1
    )
    faults_df = split_df.filter(~col("status").isin(*VALID_STATUSES)).select(
        *file_columns(files), "status", truncated_record_no.alias("record_no")
    )
    run_concurrently(
        output.spark,
        partial(write_lines, text_df, output, "converted", dialect),
        partial(output.replace_table, "faults", faults_df),
    )
    records_df = converted_df.select(
        "*", posexplode("records").alias("index", "out_record")
    )
    record_no = col("before") + col("index") + 1
    return records_df.select("file_id", record_no.alias("record_no"), "out_record")


def quarantine_malformed(
    messages_df: DataFrame, output: OutputFolder, dialect: Dialect = Dialect()
) -> DataFrame:
    """Route messages to ``malformed`` or ``clean``, and summarize each distinct malformed record."""
    text = col("record_text")
    is_malformed = has_unclosed_quote(text, dialect)
    written_tables = output.replace_tables(
        {
            "malformed": messages_df.filter(is_malformed),
            "clean": messages_df.filter(~is_malformed),
        }
    )
    grouped_records = written_tables["malformed"].groupBy(
        "record_id", "sender", "record_text"
    )
    return grouped_records.agg(count("*").alias("n_deliveries")).withColumn(
        "n_complete_fields", count_separators(text, dialect)
    )


def split_link_lines(lines_df: DataFrame) -> DataFrame:
    """Split link lines on every comma, and flag whether the second field is still the page URL."""
    split_df = lines_df.select(
        "line_id", split_at_commas(col("line_text")).alias("fields")
    )
    has_page_url = get("fields", 1).rlike(r"\Ahttps?://").eqNullSafe(True)
    return split_df.select(
        "line_id",
        array_size("fields").alias("n_fields"),
        "fields",
        has_page_url.alias("has_page_url"),
    )
