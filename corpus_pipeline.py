"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones, and every stage accepts empty input.
The first stage drops null texts and the second drops duplicate rows. Documents are never dropped
for a null language, source or id, or for being too long: every stage handles long texts without
truncation, and only the last splits them into chunks.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from marketmill.llm.mixing import mix_documents
from marketmill.llm.near_duplicates import drop_near_duplicates
from marketmill.llm.packing import pack_chunks
from marketmill.llm.pii import redact_pii
from marketmill.llm.quality import drop_low_quality
from marketmill.llm.queries import (
    MIXTURE_CONFIG,
    MAX_SEQUENCE_TOKENS,
    build_chunks_with_checksums,
)
from marketmill.runtime import scratch_scope
from marketmill.session import build_session
from marketmill.sources.output import OutputFolder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, choosing the smallest id."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars`` if present."""
    redacted_df = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Copies keep the original id."""
    return mix_documents(docs, MIXTURE_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return each chunk's token ids with its sequence and offset."""
    return pack_chunks(build_chunks_with_checksums(docs), MAX_SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final result.

    Each result is written as Parquet under the stage's name and read back for the next stage.
    Results go to ``output`` if given, otherwise to scratch space kept until the application exits.
    """
    output_folder = (
        OutputFolder(spark, output) if output else OutputFolder.scratch(spark)
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for stage_name, stage in PIPELINE_STAGES:
        with scratch_scope():
            docs = output_folder.replace_table(stage_name, stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the folder for each stage's result"
    )
    options = parser.parse_args()
    run(build_session(), options.tables, options.output)


if __name__ == "__main__":
    main()
