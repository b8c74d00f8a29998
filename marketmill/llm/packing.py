"""Pack tokenized documents into fixed-length sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g free tokens. Each chunk is placed to
minimize the sum of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", 2006).
This keeps gaps of every size available, so later chunks can find an exact fit.

Chunks are hash-partitioned into shards of bounded size. Each shard is a representative sample of
the lengths, so it packs almost as well as the full dataset. Shards receive lengths but no tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from marketmill.llm.batches import split_batches_by_bytes
from marketmill.llm.frames import text_or_empty
from marketmill.llm.tokens import ID_BYTES, Encoder, pack_token_ids
from marketmill.operators.ordering import order_rows
from marketmill.runtime import materialize_and_count, spread

_TEXT_BYTES_PER_BATCH = 2 * 2**20
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_CHUNK_ARROW_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id`` and split into chunks of up to ``capacity``.

    Returns ``doc_id``, the zero-based chunk index ``piece``, ``start``, ``length`` and ``ids`` as
    little-endian uint32 values. Text is never truncated, and only a document's first chunk can be
    partial. Null or empty text yields one chunk containing only the EOS token. Every row is treated
    as a document, even with a null or duplicate id, and other columns are ignored.
    ``tokenizer_file`` is read only on the driver.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold a token")
    # Workers reuse broadcast values across tasks, which also preserves the encoder's word cache.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        for batch in split_batches_by_bytes(batches, "text", _TEXT_BYTES_PER_BATCH):
            encoded = tokenizer_bc.value["encoder"].encode(batch["text"].to_pylist())
            chunks = [
                (doc_id, *chunk)
                for doc_id, token_ids in zip(batch["doc_id"].to_pylist(), encoded)
                for chunk in _iter_chunks(
                    token_ids + pack_token_ids([eos_token_id]), capacity
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(chunks, _CHUNK_ARROW_TYPE))

    texts = docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    return spread(texts).mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def _iter_chunks(
    token_ids: bytes, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    end_offsets = reversed(range(len(token_ids) // ID_BYTES, 0, -capacity))
    for chunk_index, end in enumerate(end_offsets):
        start = max(end - capacity, 0)
        yield chunk_index, start, end - start, token_ids[
            start * ID_BYTES : end * ID_BYTES
        ]


def pack_by_sum_of_squares(
    lengths: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Assign a zero-based sequence id and an offset to each length, in input order.

    Ties on the sum of squares go to the tightest fit. Opening a new sequence is a regular candidate
    until the sequence count reaches the lower bound implied by the total length. After that, one is
    opened only when a chunk fits nowhere else.
    """
    min_sequences = math.ceil(sum(lengths) / capacity)
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap: list[list[int]] = [[] for _ in gap_counts]
    assignments, n_sequences = [], 0
    for length in lengths:
        if length == capacity:
            assignments.append((n_sequences, 0))
            n_sequences += 1
            continue
        gaps = gap_counts[length:capacity].nonzero()[0] + length
        if n_sequences < min_sequences or not len(gaps):
            gaps = np.append(gaps, capacity)
        # N(gap) drops by 1 unless the sequence is new; N(gap - length) grows by 1 unless it fills.
        cost_decrease = np.where(gaps < capacity, 2 * gap_counts[gaps] - 1, 0)
        cost_increase = np.where(gaps > length, 2 * gap_counts[gaps - length] + 1, 0)
        gap = int(gaps[np.argmin(cost_increase - cost_decrease)])
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
            gap_counts[gap] -= 1
        if gap > length:
            sequences_by_gap[gap - length].append(sequence_id)
            gap_counts[gap - length] += 1
        assignments.append((sequence_id, capacity - gap))
    return assignments


def pack_chunks(
    chunks: DataFrame, capacity: int, shard_pieces: int = 100_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks with ``doc_id``, ``piece`` and ``length``.

    Chunks in a sequence are contiguous from offset 0. Rows with the same ``doc_id`` and ``piece``,
    such as those of a duplicate document, are all packed and get a zero-based ``copy`` index. Each
    shard packs its chunks longest first, breaking ties by ``doc_id``, ``piece`` and ``copy`` for
    deterministic results. A null length or one outside 1 to ``capacity`` raises an error. Empty
    input gives empty output. Other columns are preserved unless they share an output column's name.
    """
    row = struct("*").alias("row")
    indexed_df = chunks.drop("copy", "sequence_id", "offset").select(
        monotonically_increasing_id().alias("serial"), row
    )
    # Token ids are mostly zero bytes, which the default codec compresses poorly.
    materialized_df, n_chunks = materialize_and_count(indexed_df, compression="zstd")
    keys_df = materialized_df.select("serial", "row.doc_id", "row.piece", "row.length")
    ranked_df = (
        order_rows(keys_df, ["serial"], within=["doc_id", "piece"])
        .with_position("copy")
        .rows()
    )
    n_shards = max(math.ceil(n_chunks / shard_pieces), 1)

    def pack_shard(table: pa.Table) -> pa.Table:
        tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "copy")]
        table = table.sort_by([("length", "descending"), *tie_breakers])
        lengths = table["length"].to_pylist()
        if lengths[-1] is None or lengths[-1] < 1 or lengths[0] > capacity:
            raise ValueError(f"every piece must have from 1 to {capacity} tokens")
        sequence_ids, offsets = np.array(
            pack_by_sum_of_squares(lengths, capacity), np.int64
        ).T
        return pa.table(
            {
                "serial": table["serial"],
                "copy": table["copy"].to_numpy() - 1,
                "sequence_id": sequence_ids * n_shards + table["shard"][0].as_py(),
                "offset": offsets,
            }
        )

    shard_id = pmod(xxhash64("doc_id", "piece", "copy"), lit(n_shards))
    assignments = (
        ranked_df.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(
            pack_shard, "serial long, copy long, sequence_id long, offset long"
        )
    )
    return materialized_df.join(assignments, "serial").select(
        "row.*", "sequence_id", "offset", "copy"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the chunk ``doc_ids`` and ``offsets`` per sequence.

    Trainers need the offsets to mask attention across document boundaries.
    """
    chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.offset")
        .toDF("sequence_id", "ids", "doc_ids", "offsets")
    )
