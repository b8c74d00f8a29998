"""Document quality filtering with fixed rules and per-group outlier detection.

Typical statistics vary by language and source, so each document is compared with an estimate for
its own language and source. The estimate is robust to low-quality documents within that group.
"""

from __future__ import annotations

import io
import string
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from marketmill.llm.frames import apply_row_udf, text_or_empty, with_struct_fields
from marketmill.llm.outliers import Feature, fit_robust_model
from marketmill.llm.words import encode_ngrams, encode_words
from marketmill.runtime import materialize, spread

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW_WORDS = 8
# With eight normally distributed features, about one row in a million exceeds this distance.
MAX_DISTANCE = 6.5

_SYMBOLS = b"#*$%&|<>"
_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
_UPPERCASE_BYTES = string.ascii_uppercase.encode()
# ASCII whitespace and UTF-8 continuation bytes.
_WHITESPACE_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(
    range(0x80, 0xC0)
)


class TextStatistics(NamedTuple):
    """Counts for a text, with words split on ASCII whitespace and lines split on line feeds.

    Blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words covered by an 8-gram that occurs more than once.
    ``n_echo_words`` counts words identical to the previous word.
    """

    n_words: int
    word_chars: int
    n_symbols: int
    n_not_letters: int
    n_capitals: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int
    n_echo_words: int


def text_statistics(text: bytes) -> TextStatistics:
    """Compute statistics over the full UTF-8 text, counting characters as code points."""
    (word_ids,) = encode_words(text)
    line_counts = Counter(
        line.removesuffix(b"\n") for line in io.BytesIO(text) if not line.isspace()
    )
    return TextStatistics(
        n_words=len(word_ids),
        word_chars=len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES)),
        n_symbols=_count_bytes(text, _SYMBOLS),
        n_not_letters=_count_bytes(text, _NON_LETTER_BYTES),
        n_capitals=_count_bytes(text, _UPPERCASE_BYTES),
        n_lines=line_counts.total(),
        n_dup_lines=line_counts.total() - len(line_counts),
        n_repeat_words=_count_repeat_words(word_ids),
        n_echo_words=int(np.count_nonzero(word_ids[1:] == word_ids[:-1])),
    )


def _count_bytes(text: bytes, target_bytes: bytes) -> int:
    return len(text) - len(text.translate(None, target_bytes))


def _count_repeat_words(word_ids: np.ndarray) -> int:
    ngrams = encode_ngrams(word_ids, WINDOW_WORDS)
    sorted_ngrams = np.sort(ngrams)
    if not len(
        duplicates := sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
    ):
        return 0
    starts = np.flatnonzero(
        duplicates.take(duplicates.searchsorted(ngrams), mode="clip") == ngrams
    )
    return WINDOW_WORDS + int(np.minimum(np.diff(starts), WINDOW_WORDS).sum())


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the :class:`TextStatistics` of ``text`` and a ``base_failed`` flag for the fixed rules.

    A text fails if it has fewer than 20 words or over 30% of its words are in repeated n-grams.
    Null text is treated as empty and fails. Long texts are processed in full, with words encoded as
    integers. Other columns are preserved unless they share an output column's name.
    """
    schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    statistics = apply_row_udf(text_statistics, schema, text_or_empty().cast("binary"))
    n_words = col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return with_struct_fields(spread(docs), statistics).withColumn(
        "base_failed", failed
    )


def build_quality_features() -> list[Feature]:
    """Build ratio features from the statistics, so length alone never makes a document an outlier.

    Variance-stabilizing transforms make the sampling noise depend only on the amount of text: the
    square root of a rare-event rate has variance 1 / 4n, and the log of a mean length about 1 / n.
    """

    def log_mean_length(total_col: str, count_col: str) -> Feature:
        n = greatest(count_col, lit(1))
        return Feature(log(greatest(total_col, n) / n), 1 / n)

    def sqrt_rate(count_col: str, total_col: str, dispersion: int = 1) -> Feature:
        n = greatest(total_col, lit(1))
        return Feature(sqrt(col(count_col) / n), dispersion / (4 * n))

    return [
        log_mean_length("word_chars", "n_words"),
        log_mean_length("n_words", "n_lines"),
        sqrt_rate("n_symbols", "word_chars"),
        sqrt_rate("n_not_letters", "word_chars"),
        sqrt_rate("n_capitals", "word_chars"),
        sqrt_rate("n_dup_lines", "n_lines"),
        sqrt_rate("n_repeat_words", "n_words", dispersion=2 * WINDOW_WORDS),
        sqrt_rate("n_echo_words", "n_words"),
    ]


def score_quality(
    stats_df: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Add ``distance`` and ``kept`` to the output of :func:`compute_text_statistics`.

    Documents that fail the fixed rules are rejected, get a null distance and are excluded from
    fitting. The rest are kept if they are within ``max_distance`` of their ``by`` group's estimate.
    Smaller groups are shrunk more toward their parent group, and a table with only a few rows has
    no outliers; see :func:`fit_robust_model`. A null language or source forms its own group, rows
    are not deduplicated, and empty input gives empty output.

    ``stats_df`` is materialized once with all its columns, so drop unneeded columns first.
    """
    materialized_df = materialize(stats_df)
    return _fit_and_score(materialized_df, materialized_df, by, max_distance)


def drop_low_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`score_quality` marks as kept, unchanged.

    Statistics are computed twice, once for fitting and once for scoring, to avoid materializing or
    shuffling the text.
    """
    materialized_df = materialize(
        compute_text_statistics(docs.select("text", *by)).drop("text")
    )
    stats_df = compute_text_statistics(
        docs.select("text", *by, struct("*").alias("row"))
    )
    return (
        _fit_and_score(stats_df, materialized_df, by, max_distance)
        .filter("kept")
        .select("row.*")
    )


def _fit_and_score(
    stats_df: DataFrame,
    materialized_df: DataFrame,
    by: Sequence[str],
    max_distance: float,
) -> DataFrame:
    """Score ``stats_df`` with a model fitted on ``materialized_df``, a copy of its statistics."""
    passes_rules = ~col("base_failed")
    model = fit_robust_model(
        materialized_df.filter(passes_rules), build_quality_features(), by
    )
    return model.with_distance(
        stats_df, "distance", census=materialized_df
    ).withColumns(
        {
            "distance": when(passes_rules, col("distance")),
            "kept": passes_rules & (zeroifnull("distance") <= max_distance),
        }
    )
