"""Predefined queries. Each applies one operator to a full table and returns row-level results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from marketmill.functions.arrays import constant_array
from marketmill.llm import (
    chat,
    language,
    mixing,
    packing,
    pii,
    quality,
    toxicity,
    whitening,
)
from marketmill.llm.lines import drop_repeated_lines
from marketmill.llm.near_duplicates import find_near_duplicates
from marketmill.llm.negatives import mine_hard_negatives
from marketmill.llm.neighbours import build_index
from marketmill.llm.repeats import remove_duplicate_substrings
from marketmill.runtime import spread, with_columns_once
from marketmill.sources.catalog import read_table

LABEL_SCHEMA = "doc_id bigint, toxic bigint"
CONVERSATION_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

TOXICITY_THRESHOLD = 0.7
MIXTURE_CONFIG = mixing.MixtureConfig(
    mixing.cyclic_weights((3, 1, 2)), budget=1.5, max_epochs=2
)
QUERY_SAMPLE_INTERVAL = 20
N_NEIGHBOURS = 20
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
MAX_SEQUENCE_TOKENS = 1024
ANCHOR_SAMPLE_INTERVAL = 100
N_COMPONENTS = 32


def read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``vec_id``, ``embedding`` and ``label``, accepting any numeric vector element type."""
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def is_held_out() -> Column:
    """Flag a third of the document ids as a holdout set, excluded from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted on the training split."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    labels = read_table(spark, sf_dir, "labels", LABEL_SCHEMA)
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("toxic_terms", ",").alias("terms"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too low to trust."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.filter(~is_held_out()))
    return language.identify_languages(spread(docs), model).select(
        "doc_id",
        is_held_out(),
        col("best_language").alias("lang_pred"),
        col("language_score").alias("score"),
        col("language_margin").alias("margin"),
        (col("language") == language.UNDETERMINED).alias("rejected"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to a data mixture 1.5 times the corpus size."""
    repetitions_df = mixing.count_repetitions(
        spread(read_table(spark, sf_dir, "documents")), MIXTURE_CONFIG
    )
    word_counts_df = repetitions_df.withColumn("size", mixing.word_count())
    sampled_words = (col("size") * col("n_copies")).alias("taken")
    return word_counts_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "n_copies"
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication retains it."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def chat_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each conversation as ChatML, parse it back and return digests of the result."""
    return run_chat_round_trip(
        read_table(spark, sf_dir, "conversations", CONVERSATION_SCHEMA)
    )


def run_chat_round_trip(turns: DataFrame) -> DataFrame:
    """Run the :func:`chat_round_trip` query on any DataFrame of conversation turns."""
    return chat.audit_chatml(
        chat.format_conversations(turns, chat.build_chatml_template())
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by inner product, excluding itself."""
    vectors = read_embeddings(spark, sf_dir)
    queries = vectors.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return build_index(vectors).search(queries, N_NEIGHBOURS)


def build_chunks_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into chunks of up to 1,024 tokens, each with a CRC-32 of its token ids.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = packing.tokenize_and_chunk(
        docs, tokenizer_file, EOS_TOKEN_ID, MAX_SEQUENCE_TOKENS
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    chunks = build_chunks_with_checksums(read_table(spark, sf_dir, "documents"))
    return packing.pack_chunks(chunks.drop("ids"), MAX_SEQUENCE_TOKENS)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the four base types."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.detect_pii(spread(read_table(spark, sf_dir, "documents"))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans("pii_spans").alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first, and report removals per document."""
    return remove_duplicate_substrings(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and outlier test."""
    stats_df = quality.compute_text_statistics(
        read_table(spark, sf_dir, "documents")
    ).drop("text")
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    scored_df = quality.score_quality(stats_df)
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines found in 3+ documents, keeping the last, and report the removals."""
    deduplicated_df = drop_repeated_lines(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine the ten hardest negatives for every 100th embedding and each of its five positives."""
    return find_hard_negatives(read_embeddings(spark, sf_dir))


def find_hard_negatives(vectors: DataFrame) -> DataFrame:
    """Run the :func:`hard_negatives` query on any DataFrame of labelled embeddings."""
    return mine_hard_negatives(
        vectors, vectors.filter(col("vec_id") % ANCHOR_SAMPLE_INTERVAL == 0)
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten each embedding on the top 32 principal components, with one row per coordinate."""
    return build_whitening_report(read_embeddings(spark, sf_dir))


def build_whitening_report(vectors: DataFrame) -> DataFrame:
    """Run the :func:`whitened_embeddings` query on any DataFrame of embeddings.

    ``deviation`` is the squared distance between ``n`` times a vector and the sum of all ``n``
    vectors. For integer vectors it is exact, or null on 64-bit overflow.
    """
    model = whitening.fit_whitening(vectors, N_COMPONENTS)
    whitened_df = whitening.whiten(vectors.select("vec_id", "embedding"), model).dropna(
        subset="whitened"
    )
    exploded_df = vectors.filter(model.applies_to("embedding")).select(
        posexplode("embedding")
    )
    dimension_totals = exploded_df.groupBy("pos").agg(try_sum("col").alias("total"))
    sum_type = dimension_totals.schema["total"].dataType.simpleString()
    sums = constant_array(
        (row.total for row in sorted(dimension_totals.collect())), sum_type
    )

    n = lit(model.n_rows).cast("bigint")
    zero = lit(0).cast(sum_type)
    diffs = zip_with(
        "embedding", sums, lambda x, s: try_subtract(try_multiply(n, x), s)
    )
    deviation = aggregate(diffs, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))
    coordinates = with_columns_once(whitened_df, deviation=deviation).select(
        "vec_id", "deviation", posexplode("whitened").alias("index", "whitened")
    )
    return coordinates.select(
        "vec_id",
        (col("index") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        get(constant_array(model.explained.tolist(), "double"), "index").alias(
            "explained"
        ),
        lit(whitening.identity_error(whitened_df, model)).alias("identity_error"),
    )
