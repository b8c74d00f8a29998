import itertools
import json
import math
import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from marketmill.llm import queries
from marketmill.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    pack_by_sum_of_squares,
)
from marketmill.llm.tokens import Encoder, pack_token_ids, splits_at_word_boundaries
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.frames import assert_same_rows, create_df, read_input_rows, to_tuples

FRAGMENTS = [
    *" \n\t\r.,'!a Z7é\u00a0\u3000\x1c\x85",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "日本",
    "×я",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file):
    return Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))


def validate_and_count_sequences(packed_df, capacity):
    """Assert that each sequence's chunks are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    placements_df = packed_df.select("sequence_id", "offset", "length")
    for sequence_id, offset, length in sorted(to_tuples(placements_df)):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=500, deadline=None)
@example(["\n\n", "0"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_segmented_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    assert encoder.encode([text.encode() for text in texts]) == [
        pack_token_ids(ids_of(text)) for text in texts
    ]


def test_encoder_matches_tokenizer_on_all_short_texts(encoder, ids_of):
    texts = list(map("".join, itertools.product(" \n\t.'sé×\u00a0", repeat=5)))
    assert encoder.encode([text.encode() for text in texts]) == [
        pack_token_ids(ids_of(text)) for text in texts
    ]


def test_falls_back_to_full_text_encoding_for_other_pre_tokenizers(tokenizer_file):
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    assert splits_at_word_boundaries(json.dumps(config))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected_ids = Tokenizer.from_str(json.dumps(config)).encode("one, two.\nthree").ids
    assert Encoder(json.dumps(config)).encode([b"one, two.\nthree"]) == [
        pack_token_ids(expected_ids)
    ]


@given(st.lists(st.integers(1, 12), max_size=40))
def test_each_chunk_placement_minimizes_sum_of_squares(lengths):
    def placement_cost(gaps, bin_id, length):
        updated_gaps = [
            gap - length * (index == bin_id) for index, gap in enumerate(gaps)
        ]
        return (
            sum(n**2 for gap, n in Counter(updated_gaps).items() if 0 < gap < 12),
            gaps[bin_id],
        )

    gaps = [12]
    for length, (sequence_id, offset) in zip(
        lengths, pack_by_sum_of_squares(lengths, 12), strict=True
    ):
        *feasible_bins, new_bin = [
            bin_id for bin_id, gap in enumerate(gaps) if gap >= length
        ]
        candidates = (
            feasible_bins
            if feasible_bins and new_bin >= math.ceil(sum(lengths) / 12)
            else [*feasible_bins, new_bin]
        )
        min_cost = min(placement_cost(gaps, bin_id, length) for bin_id in candidates)
        assert (
            sequence_id in candidates
            and placement_cost(gaps, sequence_id, length) == min_cost
        )
        assert offset == 12 - gaps[sequence_id]
        gaps[sequence_id] -= length
        gaps += [12] * (sequence_id == new_bin)


def test_edge_case_documents_round_trip_through_packing(
    spark, tokenizer_file, ids_of, tiny_groups
):
    rows = [
        (0, None),
        (1, ""),
        (2, " a" * 15),
        (3, " a" * 16),
        (4, generate_text(0, 3000)),
    ]
    rows += [(None, "no id"), *[(5, generate_text(1, 12))] * 30]
    docs_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, tokenizer_file, 2, 16), 16, shard_pieces=100
    )
    sequences = dict(
        to_tuples(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert len(sequences) == validate_and_count_sequences(packed_df, 16)

    restored = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.piece):
        doc_tokens = restored[row.doc_id, row.copy]
        assert row.start == len(doc_tokens) and (row.piece == 0 or row.length == 16)
        ids = np.frombuffer(sequences[row.sequence_id], "<u4").tolist()
        doc_tokens += ids[row.offset : row.offset + row.length]
    assert_same_rows(
        [(doc_id, ids) for (doc_id, _), ids in restored.items()],
        [(doc_id, [*ids_of(text), 2]) for doc_id, text in rows],
    )


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    rows = [(n, 0, 1 + n % 9) for n in range(200)]
    chunks_df = with_conflicting_columns(
        create_df(spark, "doc_id long, piece int, length long", rows)
    )
    assert_same_rows(
        pack_chunks(chunks_df, 10, 50), pack_chunks(chunks_df.repartition(7), 10, 50)
    )
    with pytest.raises(PythonException, match="from 1 to 8 tokens"):
        pack_chunks(chunks_df, 8).collect()


def test_empty_input_produces_no_chunks(spark):
    assert pack_chunks(
        queries.build_chunks_with_checksums(documents(spark, [])), 1024
    ).isEmpty()


def test_sample_corpus_packing_is_near_optimal(spark, data_dir, ids_of):
    expected = []
    for doc in read_input_rows(data_dir, "documents"):
        ids = [*ids_of(doc["text"]), 2]
        boundaries = [0, *range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)]
        for chunk_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(np.array(ids[start:end], "<u4").tobytes())
            expected.append((doc["doc_id"], chunk_index, start, end - start, checksum))
    packed_df = queries.packed_sequences(spark, data_dir)
    assert_same_rows(packed_df.select(packed_df.columns[:5]), expected)
    assert (
        validate_and_count_sequences(packed_df, 1024)
        <= 1.01 * sum(chunk[3] for chunk in expected) / 1024
    )
