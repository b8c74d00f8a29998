"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated across sources by weight. A source that would exceed the epoch limit is
capped, and its excess is redistributed to the other sources. Each source then contributes all its
documents once per full epoch, plus a seeded sample for the remaining fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    try_subtract,
    when,
    xxhash64,
    zeroifnull,
)

from marketmill.functions.arrays import constant_array
from marketmill.llm.frames import text_or_empty, join_lookup
from marketmill.operators.ordering import lowest_first, order_rows
from marketmill.runtime import create_literal_df, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_DRAW_BITS_PER_RANGE = 58

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a materialized DataFrame of ``source`` and ``source_size``."""


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Sources with weight 0 are excluded from the mixture."""
    if min(default, *weights.values(), 0) < 0:
        raise ValueError("weights cannot be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "name string, weight double"
        )
        return join_lookup(sources, col("source"), weights_df).fillna(
            float(default), "weight"
        )

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights cyclically to sources sorted in code-point order, nulls last."""
    if not cycle or min(cycle) < 0:
        raise ValueError("there must be a weight, and none can be negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = (
            order_rows(sources, lowest_first("source")).with_position("place").rows()
        )
        weight = get(constant_array(cycle, "double"), (col("place") - 1) % len(cycle))
        return ranked.withColumn("weight", weight).drop("place")

    return add_weights


@dataclass(frozen=True)
class MixtureConfig:
    """Settings to sample ``budget`` times the corpus word count, up to ``max_epochs`` per source."""

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "the budget cannot be negative, and max_epochs must be positive"
            )


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def count_repetitions(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each document's ``n_copies`` in the mixture, plus ``source_size`` and ``target``.

    ``docs`` must have ``doc_id``, ``source`` and ``text``, and is scanned twice. Each source's
    sampled word count is within half a document of its target. Sampling depends only on the seed
    and each document's id and text, so it is deterministic regardless of partitioning.

    A null source is treated as a regular source. Null text counts as zero words, and a source with
    no words gets target 0 and no copies. Rows with the same id, source and text are sampled
    together. If the budget exceeds the combined caps, each weighted source is sampled up to its
    cap. Empty input returns an empty result. Other columns are preserved unless they are named
    ``source_size``, ``target`` or ``n_copies``. Long texts are counted and sampled untruncated.
    """
    sample_hash = xxhash64(lit(config.seed).cast("long"), "doc_id", text_or_empty())
    sampling_units = materialize(
        docs.groupBy("source", sample_hash.alias("draw")).agg(
            F.sum(word_count()).alias("size")
        )
    )
    sizes = materialize(
        sampling_units.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = allocate_word_targets(
        materialize(config.weights(sizes)), config.budget, config.max_epochs
    )

    plan = join_lookup(
        targets, col("source"), _compute_sampling_thresholds(sampling_units, targets)
    ).select(
        "source",
        "source_size",
        "target",
        struct(_count_full_epochs().alias("whole"), "last_draw").alias("n_copies"),
    )
    docs_with_plan = join_lookup(docs, col("source"), materialize(plan))
    extra_copy = when(sample_hash <= col("n_copies.last_draw"), 1).otherwise(0)
    return docs_with_plan.withColumn(
        "n_copies", (col("n_copies.whole") + extra_copy).cast("int")
    )


def mix_documents(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Repeat each row of ``docs`` unchanged ``n_copies`` times; see :func:`count_repetitions`."""
    docs_with_counts = count_repetitions(
        docs.select("doc_id", "source", "text", struct("*").alias("row")), config
    )
    copies = explode(array_repeat(lit(True), col("n_copies")))
    return docs_with_counts.select("row", copies).select("row.*")


def allocate_word_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    The water-filling level is the number of words per unit of weight. Each iteration caps the
    sources whose allocation reaches their limit and redistributes the remaining budget, raising the
    level until no more sources are capped. Each iteration collects three sums to the driver.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level, prev_capped_size = 0.0, -1
    while True:
        is_capped = cap <= level * weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or capped_size <= prev_capped_size:
            return sources.withColumn("target", least(cap, level * weight))
        level = (budget * total_size - max_epochs * capped_size) / uncapped_weight
        prev_capped_size = capped_size


def _count_full_epochs() -> Column:
    return zeroifnull(floor(try_divide("target", "source_size")))


def _compute_sampling_thresholds(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the largest sampling hash (``draw``) included in each source's fractional epoch.

    Documents are selected in hash order as long as more than half of each fits within the target.
    Word counts per hash range locate the cutoff, so only the range containing it is sorted.
    """
    units = units.withColumn("range", shiftright("draw", _DRAW_BITS_PER_RANGE))
    remaining_words = col("target") - _count_full_epochs() * col("source_size")
    ranges = join_lookup(
        materialize(units.groupBy("source", "range").agg(F.sum("size").alias("size"))),
        col("source"),
        targets.select("source", remaining_words.alias("wanted")),
    )
    words_before = F.sum("size").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("size")
    cutoff_ranges = materialize(
        ranges.withColumn("wanted", col("wanted") - words_before)
        .filter("wanted > 0")
        .groupBy("source")
        .agg(F.max("range").alias("range"), F.min("wanted").alias("wanted"))
    )

    join_key = struct("source", "range").alias("key")
    candidates = join_lookup(
        units, join_key, cutoff_ranges.select(join_key, "wanted")
    ).dropna(subset="wanted")
    sampled = (
        order_rows(materialize(candidates), ["draw"], within=["source"])
        .with_running_sum("so_far", col("size"))
        .rows()
        .filter(col("so_far") - col("size") / 2 < col("wanted"))
    )
    prev_range_end = try_subtract(shiftleft("range", _DRAW_BITS_PER_RANGE), lit(1))
    hashes = sampled.select("source", "draw").union(
        cutoff_ranges.select("source", prev_range_end)
    )
    return hashes.groupBy("source").agg(F.max("draw").alias("last_draw"))
