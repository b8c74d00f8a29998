"""Exact substring deduplication using a distributed sparse suffix array.

1. Assign every window of every document to an anchor (:mod:`marketmill.llm.anchors`), and filter
   out anchors whose fingerprint occurs only once.
2. Sort the suffixes at the remaining anchors with a merge sort of front-coded runs
   (:mod:`marketmill.llm.sorted_runs`).
3. Use the common prefix lengths from the merge to find windows with an earlier occurrence
   (:mod:`marketmill.llm.suffixes`).

Fingerprints are only used for candidate selection and partitioning. Matches are determined by
comparing bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnotnull,
    isnull,
    length,
    shiftleft,
    sort_array,
)

from marketmill.llm import anchors
from marketmill.llm.batches import rebatch_arrays
from marketmill.llm.frames import apply_row_udf, text_or_empty, with_struct_fields
from marketmill.llm.sorted_runs import Exchange, front_coded, extract_routes
from marketmill.llm.suffixes import SuffixKeys
from marketmill.runtime import get_shuffle_partitions

MAX_WINDOW_BYTES = 4096
MAX_HOT_CORES = 100_000
# Expected sample count for a core at the hot-key threshold (a quarter of a bucket).
_SAMPLES_PER_HOT_CORE = 200
# Fingerprints are smaller than suffixes, so a task can hold this many times more of them.
_FINGERPRINTS_PER_SUFFIX = 4
_CLEANED_SCHEMA = "kept_bytes binary, removed_spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SortConfig:
    """Partitioning settings for the distributed sort. They never affect the result.

    Each task holds about ``bucket_keys`` suffixes at a time and splits them into at most
    ``fan_out`` runs.
    """

    bucket_keys: int = 150_000
    fan_out: int = 512

    def __post_init__(self):
        if self.bucket_keys < 1 or self.fan_out < 2:
            raise ValueError("a bucket needs a key, and the fan-out must be at least 2")


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, sizes: SortConfig = SortConfig()
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``min_bytes`` window that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. They may overlap but never cross
    document boundaries, and are matched against the original input. Returns ``doc_id``,
    ``n_bytes``, ``kept_bytes`` and the maximal ``removed_spans``, with ``start`` and ``end`` as
    UTF-8 byte offsets. A span may start or end inside a multi-byte character.

    Null text is treated as empty. Rows with the same ID are deduplicated to the lexicographically
    greatest text. Rows with a null ID cannot be ordered, so they are returned intact and never
    cause removals from other documents. Long texts are not split and must fit in a single task.
    Other columns are ignored, and empty input produces no rows.
    """
    if not anchors.WORD_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from {anchors.WORD_BYTES} to {MAX_WINDOW_BYTES}"
        )
    input_df = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    windows = anchors.ByteWindows(min_bytes)
    n_bytes = input_df.agg(F.sum(length("text"))).first()[0] or 0
    n_anchors = 2 * n_bytes / (windows.max_lead + 2)
    suffix_keys = SuffixKeys(
        windows, sizes.bucket_keys, _find_hot_routes(input_df, windows, sizes)
    )

    # All three uses of texts_df reuse this shuffle, provided their plans for it match.
    texts_df = (
        input_df.filter(isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    candidates_df = texts_df.join(
        _find_shared_anchors(texts_df, windows, n_anchors, sizes), "doc_id"
    )
    n_buckets = max(math.ceil(n_anchors / sizes.bucket_keys), 1)
    exchange = Exchange(n_buckets, sizes.fan_out, front_coded, suffix_keys.merge)
    spans_df = (
        _group_by_bucket(
            exchange.runs(candidates_df, suffix_keys.sorted_keys), n_buckets
        )
        .applyInArrow(
            lambda runs: suffix_keys.repeats(runs), "doc_id long, start int, end int"
        )
        .groupBy("doc_id")
        .agg(collect_list(shiftleft(col("start").cast("long"), 32) + col("end")))
        .toDF("doc_id", "spans")
    )
    null_id_df = input_df.filter(isnull("doc_id"))
    annotated_df = null_id_df.unionByName(
        texts_df.join(spans_df, "doc_id", "left"), allowMissingColumns=True
    )
    cleaned_df = with_struct_fields(
        annotated_df, apply_row_udf(_remove_spans, _CLEANED_SCHEMA, "text", "spans")
    )
    n_bytes = length("text").cast("long").alias("n_bytes")
    return cleaned_df.select("doc_id", n_bytes, "kept_bytes", "removed_spans")


def _group_by_bucket(runs_df: DataFrame, n_buckets: int) -> GroupedData:
    """Group runs by bucket, assigning buckets to partitions round-robin.

    Hash partitioning would cause skew, giving some tasks twice their share.
    """
    n_partitions = min(n_buckets, get_shuffle_partitions(runs_df.sparkSession))
    int_bucket_df = runs_df.withColumn("bucket", col("bucket").cast("int"))
    return int_bucket_df.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _find_hot_routes(
    df: DataFrame, windows: anchors.ByteWindows, sizes: SortConfig
) -> np.ndarray:
    """Return the most frequent core fingerprints in a sample. They only affect partitioning."""

    def to_route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"route": extract_routes(keys)})
            for keys in windows.anchors(batches)
        )

    hot_threshold = sizes.bucket_keys / 4
    fraction = min(_SAMPLES_PER_HOT_CORE / hot_threshold, 1.0)
    hot_routes_df = (
        df.sample(fraction, seed=0)
        .mapInArrow(to_route_batches, "route long")
        .groupBy("route")
        .count()
        .filter(col("count") > fraction * hot_threshold)
        .orderBy(desc("count"), "route")
        .limit(MAX_HOT_CORES)
    )
    return np.array([row["route"] for row in hot_routes_df.collect()], np.uint32)


def _find_shared_anchors(
    texts_df: DataFrame,
    windows: anchors.ByteWindows,
    n_anchors: float,
    sizes: SortConfig,
) -> DataFrame:
    """Return the packed ``anchors`` whose fingerprint occurs more than once, per ``doc_id``."""
    bucket_size = sizes.bucket_keys * _FINGERPRINTS_PER_SUFFIX

    def sort_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return map(
            anchors.without_crowds,
            rebatch_arrays(windows.anchors(batches), bucket_size),
        )

    n_buckets = max(math.ceil(n_anchors / bucket_size), 1)
    exchange = Exchange(n_buckets, sizes.fan_out, anchors.pack, anchors.unpack)
    return (
        _group_by_bucket(exchange.runs(texts_df, sort_partition), n_buckets)
        .applyInArrow(anchors.shared_anchors, "doc_id long, anchor long")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("anchor")).alias("anchors"))
    )


def _remove_spans(
    text: bytes, packed: list[int] | None
) -> tuple[bytes, list[tuple[int, int]]]:
    """Merge adjacent or overlapping spans and remove them from the text."""
    spans: list[tuple[int, int]] = []
    for start, end in (divmod(span, 2**32) for span in sorted(packed or ())):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return (
        b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2])),
        spans,
    )
