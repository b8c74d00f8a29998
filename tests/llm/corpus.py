"""Helpers for building small test documents. All text is synthetic."""

import random

from pyspark.sql.functions import lit

from tests.support.frames import create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    old new key row value count size draw target n_copies source_size weight kept distance model
    group path n_words base_failed component digest bucket toxicity abuse language pii_spans serial
    length piece offset copy shard part position dimension _salt _slice
    """.split()


def generate_text(
    seed, n_words, syllables="ba ke li mo nu ra se ti vo zu an el is or um"
):
    rng, syllables = random.Random(seed), syllables.split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + (".\n" if rng.random() < 0.04 else "") for word in words)


def documents(spark, texts):
    """Build a document DataFrame from strings (IDs start at 0) or full or partial row tuples."""
    rows = (
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    )
    return create_df(
        spark, DOCUMENT_SCHEMA, [(*row, *("xx", "web")[len(row) - 2 :]) for row in rows]
    )


def with_conflicting_columns(df):
    extra_columns = (
        lit("theirs").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns, lit(1).alias("with.dot"))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.toArrow().to_pylist()}
