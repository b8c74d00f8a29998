"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A text is compressed with every
dictionary and assigned the language that gives the smallest output.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    inline,
    length,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from marketmill.llm.frames import apply_row_udf, text_or_empty, with_struct_fields
from marketmill.operators.joins import salted_join
from marketmill.runtime import materialize_and_count

UNDETERMINED = "und"
COMPRESSION_LEVEL = 5
MIN_MATCH_LENGTH = 4
SAMPLE_CHUNK_CHARS = 512
# Compress in blocks so that long texts match against the dictionary rather than themselves.
BLOCK_BYTES = 1024
# Zstandard stores a block uncompressed if the gain is small, which would make all languages tie.
# This padding makes every block worth compressing.
PADDING = bytes(32)
# The margin at which the score reaches about 0.63 (1 - 1/e).
MARGIN_SCALE = 0.05


def _normalize_text(text: str) -> bytes:
    """Lowercase and encode the text, with exactly one space before each word."""
    return " ".join(["", *text.lower().split()]).encode()


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content Zstandard dictionary per language."""

    dictionaries: Mapping[str, bytes]

    def compressed_sizes(self, text: str) -> dict[str, int]:
        """Return the compressed size of the full text, in bytes, for each language."""
        data = _normalize_text(text)
        starts = range(0, len(data), BLOCK_BYTES)
        blocks = [data[start : start + BLOCK_BYTES] + PADDING for start in starts]
        return {
            lang: sum(len(compressor.compress(block)) for block in blocks)
            for lang, compressor in self._compressors.items()
        }

    def best_guess(self, text: str) -> tuple[str, float]:
        """Return the language that compresses best and its relative margin over the runner-up."""
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        sizes = sorted(
            (size, lang) for lang, size in self.compressed_sizes(text).items()
        )
        (min_size, lang), *others = sizes
        return lang, 1 - min_size / others[0][0] if others else 1.0

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        params = zstandard.ZstdCompressionParameters.from_level(
            COMPRESSION_LEVEL,
            dict_size=max(map(len, self.dictionaries.values())),
            min_match=MIN_MATCH_LENGTH,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        compressors = {}
        for lang, content in self.dictionaries.items():
            dictionary = zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressors[lang] = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
        return compressors


def fit_language_model(docs: DataFrame, max_sample_chars: int = 2**20) -> LanguageModel:
    """Build a dictionary for each ``lang`` from a bounded sample of its ``text``.

    ``max_sample_chars`` bounds both the sample and the model size. It is split equally across all
    languages; 250,000 characters each is plenty. A language that exceeds its quota is sampled
    uniformly, in chunks from anywhere in its documents, and the chunks are deduplicated. Rows with
    a null language or no letters are ignored, so the model may be empty. ``docs`` is scanned
    twice.
    """
    text, lang = text_or_empty(), col("lang")
    valid_df = docs.filter(lang.isNotNull() & text.rlike(r"\p{L}"))
    valid_df = valid_df.select(
        lang, text.alias("text"), xxhash64("doc_id", text).alias("seed")
    )
    char_counts = valid_df.groupBy(lang).agg(F.sum(length(text)).alias("count"))
    char_counts, n_languages = materialize_and_count(char_counts)
    quota = max(max_sample_chars // max(n_languages, 1), 1)
    width = min(SAMPLE_CHUNK_CHARS, quota)

    def hash_offset(start: Column) -> Column:
        return pmod(xxhash64("seed", start), lit(2**52)) / 2**52

    def extract_chunk(start: Column) -> Column:
        return struct(
            hash_offset(start).alias("draw"),
            substring(text, start, width).alias("stretch"),
        )

    # Oversample to compensate for sampling variance and duplicate chunks.
    rate = (2 * quota + 32 * width) / col("count")
    starts = F.filter(
        sequence(lit(1), length(text), lit(width)), lambda n: hash_offset(n) < rate
    )
    joined = salted_join(valid_df, char_counts, "lang", counts=char_counts)
    chunks = (
        joined.select(lang, inline(transform(starts, extract_chunk)))
        .groupBy(lang, "stretch")
        .agg(F.min("draw").alias("draw"))
    )
    cum_chars = F.sum(length("stretch")).over(
        Window.partitionBy(lang).orderBy("draw", "stretch")
    )
    sample = chunks.select(lang, cum_chars.alias("end"), "stretch").filter(
        col("end") <= quota
    )
    by_language = itertools.groupby(sorted(sample.collect()), lambda row: row.lang)
    return LanguageModel(
        {
            name: _normalize_text(" ".join(row.stretch for row in rows))
            for name, rows in by_language
        }
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.02
) -> DataFrame:
    """Add the ``language`` of each full ``text``, or ``und`` if the margin is below ``min_margin``.

    Also adds ``best_language`` (the prediction before thresholding), ``language_margin`` (the
    fraction of bytes saved over the runner-up) and ``language_score`` (0 to 1, increasing with the
    margin). Ties resolve to the first language by name, with margin 0. Null texts, texts with no
    letters and all texts under an empty model get ``und`` with score 0. Rows are classified
    independently without a shuffle. Existing columns are preserved unless an added column has the
    same name.
    """
    # Copy the model so that compressors cached on the driver are not serialized with it.
    predict = replace(model).best_guess
    prediction = apply_row_udf(
        predict, "best_language string, language_margin double", text_or_empty()
    )
    margin = col("language_margin")
    language = when(margin >= min_margin, col("best_language")).otherwise(UNDETERMINED)
    score = 1 - exp(-margin / MARGIN_SCALE)
    return with_struct_fields(docs, prediction).withColumns(
        {"language": language, "language_score": score}
    )
