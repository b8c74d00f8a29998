"""Mine hard negatives for contrastive training: rows of other labels that score near a positive.

Rows are hash-partitioned by id into bounded shards, and anchors into bounded blocks, so frequent
labels and duplicate vectors cause no skew. Each task builds a shard's sorted lists once and streams
a block of anchors against them; see :mod:`~marketmill.llm.threshold_search`. Shards are searched in
:mod:`~marketmill.llm.waves`, so later waves use the current kth score as a lower bound. The search
runs twice, because the positives determine the negatives' score ranges. The result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from marketmill.llm.batches import rebatch_arrays
from marketmill.llm.threshold_search import TopKBuffer, SortedListIndex
from marketmill.llm.waves import search_top_k_in_waves
from marketmill.operators.latest import get_latest_records
from marketmill.runtime import materialize, materialize_and_count

# Inner products of vectors with squared norms below this limit cannot overflow int64.
MAX_SCORE = 9 * 10**18
RESULT_ROWS_PER_BATCH = 2**16
FIRST_PASS_SHARDS = 4

_RESULT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


def mine_hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    percent_range: tuple[int, int] = (30, 90),
    scale: int = 256,
    shard_values: int = 2**22,
) -> DataFrame:
    """Find the top-scoring negatives below the positive's score for each anchor-positive pair.

    Both inputs need ``vec_id``, ``label`` and ``embedding``. Embeddings are multiplied by ``scale``
    and floored. Rows are ranked by descending integer inner product with the anchor, with ties
    broken by the smaller id. Positives are the top ``n_positives`` rows with the anchor's label and
    a different id. Each positive gets the top ``n_negatives`` rows with other labels that score
    within ``percent_range`` (inclusive) of its own score. A positive that scores below zero
    therefore has no negatives and produces no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``
    and ``negative_score``. ``shard_values`` limits the number of vector components per shard and
    per anchor block, and does not affect the result.

    A row is dropped if its id, label, vector or any component is null, if a component is not
    finite, or if its squared norm would overflow int64. Duplicate ids are resolved by keeping the
    greatest label (as a string), then the greatest vector. Shorter vectors, including empty ones,
    are zero-padded. Other columns are ignored, and empty input returns an empty result.
    """
    if min(n_positives, n_negatives, scale, shard_values) < 1:
        raise ValueError(
            "the counts, the scale and the size of a shard must be at least 1"
        )
    rows = materialize(_quantise_embeddings(rows, scale))
    anchors, n_anchors = materialize_and_count(_quantise_embeddings(anchors, scale))
    n_rows, dimension = rows.agg(count("*"), zeroifnull(F.max(size("vector")))).first()
    n_shards, n_blocks = (
        math.ceil(n * dimension / shard_values) for n in (n_rows, n_anchors)
    )
    search = partial(_search_top_k, rows, max(n_shards, FIRST_PASS_SHARDS), n_blocks)

    positives = search(anchors, n_positives, _Shard.positives)
    positive_list = collect_list(struct("vec_id", "score")).alias("positives")
    anchor_positives = (
        positives.groupBy("anchor_id").agg(positive_list).toDF("vec_id", "positives")
    )
    anchors_with_positives = materialize(anchors.join(anchor_positives, "vec_id"))
    find_negatives = partial(_Shard.negatives, percents=percent_range)
    return search(anchors_with_positives, n_negatives, find_negatives).select(
        "anchor_id",
        "positive_id",
        "rank",
        col("vec_id").alias("negative_id"),
        "positive_score",
        col("score").alias("negative_score"),
    )


def _quantise_embeddings(rows: DataFrame, scale: int) -> DataFrame:
    """Return one valid row per id, with a string ``label`` and an integer ``vector``."""
    embedding = col("embedding").cast("array<double>")
    # Flooring increases a magnitude by at most 1. Null and NaN both fail the comparison.
    score_bound = aggregate(
        embedding, lit(0.0), lambda acc, x: acc + (F.abs(x * scale) + 1) ** 2
    )
    valid_rows = rows.filter(
        isnotnull("vec_id") & isnotnull("label") & (score_bound < MAX_SCORE)
    ).select(
        col("vec_id").cast("bigint"),
        col("label").cast("string"),
        transform(embedding, lambda x: floor(x * scale)).alias("vector"),
    )
    return get_latest_records(valid_rows, ["vec_id"], ["label"])


def _search_top_k(
    rows: DataFrame,
    n_shards: int,
    min_blocks: int,
    anchors: DataFrame,
    k: int,
    find: Callable,
) -> DataFrame:
    """Run ``find`` on every shard and return the top ``k`` results per anchor and positive."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism

    def search_wave(shards: range, min_scores: DataFrame | None) -> DataFrame:
        n_blocks = max(min_blocks, math.ceil(n_cores / len(shards)))
        candidates = rows.withColumn(
            "shard", _hash_partition_id(n_shards) - shards.start
        )
        candidates = candidates.filter(col("shard").between(0, len(shards) - 1))
        index_rows = candidates.withColumns(
            {"block": _explode_partition_ids(n_blocks), "is_anchor": lit(False)}
        )
        queries = _with_min_scores(anchors, min_scores).withColumn(
            "block", _hash_partition_id(n_blocks)
        )
        queries = queries.withColumns(
            {"shard": _explode_partition_ids(len(shards)), "is_anchor": lit(True)}
        )
        return (
            index_rows.unionByName(queries, allowMissingColumns=True)
            .repartitionById(
                len(shards) * n_blocks, col("shard") * n_blocks + col("block")
            )
            .sortWithinPartitions("is_anchor")
            .mapInArrow(
                partial(_search_shard, find, k),
                ", ".join(f"{c} bigint" for c in _RESULT_COLUMNS),
            )
        )

    return search_top_k_in_waves(
        search_wave, ["anchor_id", "positive_id"], k, n_shards, FIRST_PASS_SHARDS
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _with_min_scores(anchors: DataFrame, min_scores: DataFrame | None) -> DataFrame:
    """Add a ``floors`` map (positive id to minimum score) to anchors with full top-k results."""
    if min_scores is None:
        return anchors
    score_map = map_from_entries(collect_list(struct("positive_id", "floor")))
    anchor_min_scores = (
        min_scores.groupBy("anchor_id").agg(score_map).toDF("vec_id", "floors")
    )
    return anchors.join(anchor_min_scores, "vec_id", "left")


def _search_shard(
    find: Callable, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load a shard from the leading rows, then search it for each of the anchors that follow."""

    def iter_results() -> Iterator[np.ndarray]:
        shard_batches, shard = [], None
        for batch in batches:
            n_shard_rows = batch["is_anchor"].false_count
            if n_shard_rows:
                shard_batches.append(batch.slice(0, n_shard_rows))
            if shard_batches and n_shard_rows < len(batch):
                shard_batches, shard = [], _Shard(pa.Table.from_batches(shard_batches))
            for index in range(n_shard_rows, len(batch)) if shard else ():
                yield from find(shard, batch.slice(index, 1).to_pylist()[0], k)

    for result_batch in rebatch_arrays(iter_results(), RESULT_ROWS_PER_BATCH):
        yield pa.record_batch(list(result_batch.T), _RESULT_COLUMNS)


class _Shard:
    """An in-memory shard of rows sorted by id. Sorted-list indexes are built lazily."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        labels = rows["label"].combine_chunks().dictionary_encode()
        self.labels = labels.indices.to_numpy()
        self.label_codes = {
            label: code for code, label in enumerate(labels.dictionary.to_pylist())
        }
        lengths = pc.list_value_length(rows["vector"]).to_numpy()
        self.vectors = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
        has_value = np.arange(self.vectors.shape[1]) < lengths[:, None]
        self.vectors[has_value] = pc.list_flatten(rows["vector"]).to_numpy()
        self.lists_by_label: dict[int, SortedListIndex] = {}
        self.lists: SortedListIndex | None = None

    def positives(self, anchor: dict, k: int) -> Iterator[np.ndarray]:
        """Yield the top ``k`` rows with the anchor's label, excluding the anchor itself."""
        if (code := self.label_codes.get(anchor["label"])) is None:
            return
        row_indices = np.flatnonzero(self.labels == code)
        if code not in self.lists_by_label:
            self.lists_by_label[code] = SortedListIndex(self.vectors[row_indices])
        ids = self.ids[row_indices]
        buffer = TopKBuffer(_get_min_score(anchor), MAX_SCORE, k)
        self.lists_by_label[code].fill(
            [buffer], self._fitted(anchor), ids != anchor["vec_id"]
        )
        yield _to_result_rows(buffer, ids, anchor["vec_id"])

    def negatives(
        self, anchor: dict, k: int, percents: tuple[int, int]
    ) -> Iterator[np.ndarray]:
        """Yield the top ``k`` negatives in each positive's score range, using a single scan."""
        self.lists = self.lists or SortedListIndex(self.vectors)
        (min_pct, max_pct), positives = percents, anchor["positives"]
        buffers = []
        for positive in positives:
            low = (min_pct * positive["score"] + 99) // 100
            high = max_pct * positive["score"] // 100
            buffers.append(
                TopKBuffer(
                    max(low, _get_min_score(anchor, positive["vec_id"])), high, k
                )
            )
        has_other_label = self.labels != self.label_codes.get(anchor["label"], -1)
        self.lists.fill(buffers, self._fitted(anchor), has_other_label)
        for buffer, positive in zip(buffers, positives):
            yield _to_result_rows(
                buffer,
                self.ids,
                anchor["vec_id"],
                positive["vec_id"],
                positive["score"],
            )

    def _fitted(self, anchor: dict) -> np.ndarray:
        """Zero-pad or truncate the anchor vector to the shard dimension; scores are unaffected."""
        dimension = self.vectors.shape[1]
        return np.array((anchor["vector"] + [0] * dimension)[:dimension], np.int64)


def _get_min_score(anchor: dict, positive_id: int = 0) -> int:
    return dict(anchor.get("floors") or ()).get(positive_id, -MAX_SCORE)


def _to_result_rows(
    buffer: TopKBuffer,
    ids: np.ndarray,
    anchor_id: int,
    positive_id: int = 0,
    score: int = 0,
) -> np.ndarray:
    results = np.empty((len(buffer.rows), len(_RESULT_COLUMNS)), np.int64)
    results[:, :3] = anchor_id, positive_id, score
    results[:, 3], results[:, 4] = ids[buffer.rows], buffer.scores
    return results
