"""Deduplicate boilerplate lines across documents, such as menus, notices and licences.

Documents are added to :class:`~marketmill.llm.seen_lines.SeenLineStore` in batches of descending
id, so each line is registered to the highest-id document that contains it. Occurrences in other
documents are duplicates, and counting only those identifies the frequent lines. These steps shuffle
only 128-bit hashes. The texts are shuffled once, to join them with the hashes of the lines to drop.
"""

from __future__ import annotations

import io
import itertools
from collections.abc import Iterator
from functools import partial, reduce

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from marketmill.functions.text import count_line_feeds
from marketmill.llm.frames import apply_row_udf, text_or_empty, with_struct_fields
from marketmill.llm.seen_lines import LINE_HASH_COLUMN, SeenLineStore
from marketmill.operators.joins import salted_join
from marketmill.runtime import materialize, spread


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    n_batches: int = 4,
    store: SeenLineStore | None = None,
) -> DataFrame:
    """Remove frequent lines from ``text``, adding ``n_lines`` (before removal) and ``n_dropped``.

    Lines are split on LF and compared after trimming ASCII whitespace and lowercasing A to Z. A
    line of at least ``min_chars`` code points that appears in at least ``min_documents`` documents
    is kept only in the one with the largest ``doc_id``, which retains all its occurrences. The
    result does not depend on ``n_batches``.

    To process a corpus incrementally, pass the same ``store`` to each call. A line registered by an
    earlier call stays in the document chosen then, and documents from all calls count towards
    ``min_documents``. An interrupted or completed call can safely be rerun on the same documents.

    A null or empty text counts as one empty line and is unchanged. Rows that share an id count as
    one document, but all are returned; null ids sort lowest. Very long texts are processed line by
    line, using about three times their size in memory. Empty input returns no rows. Other columns
    are preserved unless an added column has the same name.
    """
    if min_documents < 2:
        raise ValueError("a line needs at least two documents to be repeated")
    store = store or SeenLineStore.scratch(docs.sparkSession)
    doc_id = col("doc_id").cast("bigint")
    data = text_or_empty().cast("binary")
    hashes = apply_row_udf(
        partial(_hash_distinct_lines, min_chars), "array<binary>", data
    )
    doc_lines = materialize(
        spread(docs).select(explode(hashes).alias(LINE_HASH_COLUMN), doc_id)
    )

    canonical = [
        store.add(
            doc_lines.filter(in_batch)
            .groupBy(LINE_HASH_COLUMN)
            .agg(F.max(doc_id).alias("doc_id"))
        )
        for in_batch in _build_descending_id_filters(doc_lines, n_batches)
    ]
    duplicates = materialize(
        doc_lines.subtract(reduce(DataFrame.union, canonical).hint("merge"))
    )
    frequent = store.count_repeats(duplicates).filter(
        col("n_repeats") >= min_documents - 1
    )
    lines_to_drop = salted_join(
        duplicates, materialize(frequent), LINE_HASH_COLUMN, "left_semi"
    )
    return _remove_lines(docs, lines_to_drop)


def _build_descending_id_filters(df: DataFrame, n_batches: int) -> list[Column]:
    """Build filters for descending id ranges with similar row counts. Null ids come last."""
    quantiles = [index / n_batches for index in range(1, n_batches)]
    bounds = sorted(
        set(quantiles and df.approxQuantile("doc_id", quantiles, 0.01)), reverse=True
    )
    bound_filters = [isnotnull("doc_id") & (col("doc_id") >= bound) for bound in bounds]
    filter_pairs = itertools.pairwise([lit(False), *bound_filters, lit(True)])
    return [current & ~previous for previous, current in filter_pairs]


def _remove_lines(docs: DataFrame, lost: DataFrame) -> DataFrame:
    # Structs make the join key null-safe and avoid collisions with the caller's column names.
    join_key = struct(col("doc_id").cast("bigint")).alias("key")
    hashes_by_doc = lost.groupBy(join_key).agg(
        collect_list(LINE_HASH_COLUMN).alias("lost")
    )
    packed = docs.select(join_key, struct("*").alias("row"))
    joined = packed.join(hashes_by_doc.hint("merge"), "key", "left")

    text = col("row.text").cast("string")
    affected_text = when(isnotnull("lost"), text.cast("binary"))
    cleaned = apply_row_udf(
        _cut, "kept binary, n_dropped bigint", affected_text, "lost"
    )
    updates = struct(
        coalesce(col("cut.kept").cast("string"), text).alias("text"),
        (zeroifnull(count_line_feeds(text)) + 1).cast("bigint").alias("n_lines"),
        col("cut.n_dropped"),
    )
    return with_struct_fields(
        joined.withColumn("cut", cleaned), updates, kept=col("row")
    )


def _iter_lines(data: bytes) -> Iterator[bytes]:
    """Iterate over lines, each terminated by LF, including the last."""
    return io.BytesIO(data + b"\n")


def _key(line: bytes) -> bytes:
    # On bytes, strip() and lower() only affect ASCII characters.
    return line.strip().lower()


def _hash_distinct_lines(min_chars: int, data: bytes) -> list[bytes]:
    keys = map(_key, _iter_lines(data))
    long_keys = (key for key in keys if len(key.decode(errors="replace")) >= min_chars)
    return list(dict.fromkeys(map(xxhash.xxh3_128_digest, long_keys)))


def _cut(data: bytes | None, lost: list[bytes] | None) -> tuple[bytes | None, int]:
    if data is None:
        return None, 0
    lost = set(lost)
    output = bytearray()
    n_dropped = 0
    for line in _iter_lines(data):
        if xxhash.xxh3_128_digest(_key(line)) in lost:
            n_dropped += 1
        else:
            output += line
    return bytes(memoryview(output)[:-1]), n_dropped
