"""Reconcile an export before delivery by reading its files back as a downstream consumer would."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    when,
    xxhash64,
    zeroifnull,
)

from marketmill.functions.charsets import Charset
from marketmill.functions.delimited import OutputDialect, format_fields
from marketmill.operators.records import file_records
from marketmill.sources.delimited import read_files
from marketmill.sources.export import format_records, extract_partition_value

CONTROL_TOTAL_COLUMNS = ("n_files", "n_sent", "n_received", "n_replaced", "is_intact")


def compute_control_totals(
    exported_df: DataFrame,
    path: str,
    dialect: OutputDialect = OutputDialect(),
    folder_by: Sequence[str] = (),
    header: bool = True,
) -> DataFrame:
    """Compute control totals per partition of the export at ``path``, or one row if unpartitioned.

    ``exported_df`` is the result of ``export_table`` with the same options. ``n_sent`` counts the
    rows written, ``n_received`` the records read back from ``n_files`` files, and ``n_replaced``
    the unencodable characters replaced with question marks. ``is_intact`` is true if a partition's
    files contain the expected header and exactly the exported fields, ignoring those replacements
    and the normalization of CRLF and CR to LF on read. It is false if a file is missing or corrupt,
    or if a dialect without escaping cannot represent a value.

    The two sides are compared by sums of hashes to avoid shuffling record text.
    """
    partition_aliases = [f"folder_{index}" for index in range(len(folder_by))]
    sent_df = format_records(exported_df, folder_by=folder_by).toDF(
        *partition_aliases, "record"
    )

    files = read_files(
        exported_df.sparkSession, path, dialect.as_input(), encoding=dialect.encoding
    )
    received_df = file_records(files, with_faults=True).select(
        *(
            extract_partition_value(col("path"), name).alias(alias)
            for name, alias in zip(folder_by, partition_aliases)
        ),
        coalesce(format_fields(col("fields")), lit("")).alias("record"),
        col("record_no").eqNullSafe(1).alias("is_first"),
        isnotnull("status").alias("is_fault"),
    )

    charset = Charset.named(dialect.encoding)
    is_sent = isnull("is_fault")
    combined_df = sent_df.unionByName(received_df, allowMissingColumns=True)
    combined_df = combined_df.withColumn(
        "record", charset.encoded(regexp_replace("record", r"\r\n?", "\n"))
    )
    header_text = OutputDialect().record_of(
        name for name in exported_df.columns if name not in folder_by
    )
    expected_header = charset.encode(
        header_text.replace("\r\n", "\n").replace("\r", "\n")
    )
    is_header = col("is_first") & lit(header)
    is_received = ~col("is_fault") & ~is_header
    is_invalid = col("is_fault") | (is_header & (col("record.data") != expected_header))
    record_hash = xxhash64("record.data").cast("decimal(28, 0)")
    checksum_diff = zeroifnull(
        F.sum(when(is_sent, record_hash).when(is_received, -record_hash))
    )
    aggregations = (
        count_if("is_first"),
        count_if(is_sent),
        count_if(is_received),
        zeroifnull(F.sum("record.n_replaced")),
        (checksum_diff == 0) & (count_if(is_invalid) == 0),
    )
    return (
        combined_df.groupBy(*partition_aliases)
        .agg(*aggregations)
        .toDF(*folder_by, *CONTROL_TOTAL_COLUMNS)
    )
