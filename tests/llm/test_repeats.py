import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketmill.llm import queries, repeats
from marketmill.llm.repeats import SortConfig, remove_duplicate_substrings
from marketmill.llm.sorted_runs import Exchange, front_coded, merge_runs, decode_run
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    read_input_rows,
    to_tuples,
)

KEYS = st.lists(st.sampled_from([0, 1, 255]), min_size=5, max_size=5).map(bytes)


def reference_remove_repeats(texts, length):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        is_removed = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                is_removed[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        runs = re.finditer(b"\1+", is_removed)
        spans = [{"start": run.start(), "end": run.end()} for run in runs]
        cleaned = bytes(byte for byte, removed in zip(data, is_removed) if not removed)
        yield doc_id, len(data), cleaned, spans


def generate_overlapping_texts(seed, n_texts, length):
    """Generate texts from fragments of a few sources, with overlaps of about one window length."""
    rng = random.Random(seed)
    sources = [
        generate_text(0, 150),
        "ab" * 200,
        "\0" * 300,
        "é€" * 99,
        "".join(rng.choices("xy", k=900)),
    ]

    def sample_fragment():
        source = rng.choice([*sources, generate_text(rng.random(), 40)])
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 2 * length)]

    ids = rng.sample(range(-(10**12), 10**12), n_texts)
    return {
        doc_id: "".join(sample_fragment() for _ in range(rng.randint(0, 5)))
        for doc_id in ids
    }


@given(st.lists(st.lists(KEYS, min_size=1).map(sorted), max_size=9))
def test_loser_tree_merges_front_coded_runs_with_common_prefix_lengths(runs):
    encoded_runs = [
        front_coded(np.frombuffer(b"".join(run), np.uint8).reshape(-1, 5))
        for run in runs
    ]
    keys = sorted(key for run in runs for key in run)
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *keys], keys)
    ]
    assert list(merge_runs([decode_run(run, 5) for run in encoded_runs], 5)) == list(
        zip(prefix_lengths, keys)
    )


@pytest.mark.parametrize(
    "length, sizes",
    [
        (100, SortConfig()),
        (100, SortConfig(60, 16)),
        (8, SortConfig(300, 4)),
        (23, SortConfig(2000)),
    ],
)
def test_deduplication_matches_reference_across_sort_configs(spark, length, sizes):
    texts = generate_overlapping_texts(length, 150, length)
    cleaned_df = remove_duplicate_substrings(
        documents(spark, list(texts.items())), length, sizes
    )
    assert_same_rows(cleaned_df, reference_remove_repeats(texts, length))


def test_handles_window_boundaries_long_texts_nulls_and_duplicate_ids(spark):
    passage = generate_text(0, 100)[:100]
    long_text = generate_text(1, 90_000)
    texts = [
        passage,
        passage[:99],
        f"<{passage}>",
        passage[:50],
        passage[50:],
        "a" * 101,
        None,
        "",
    ]
    texts = dict(
        enumerate([*texts, long_text + long_text[131_000:140_000], long_text[7:]])
    )
    rows = [*texts.items(), (0, passage), (2, None), (None, passage), (None, None)]
    cleaned_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    )
    unchanged_rows = [(None, 100, passage.encode(), []), (None, 0, b"", [])]
    assert_same_rows(
        cleaned_df, [*reference_remove_repeats(texts, 100), *unchanged_rows]
    )


def test_line_shared_by_all_documents_does_not_skew_buckets(spark, monkeypatch):
    recorded_runs = []

    class RecordingExchange:
        def __init__(self, *args):
            self.exchange = Exchange(*args)

        def runs(self, rows, sort):
            recorded_runs.append(self.exchange.runs(rows, sort))
            return recorded_runs[-1]

    monkeypatch.setattr(repeats, "Exchange", RecordingExchange)
    texts = {
        n: f"{generate_text(n, 15)} {generate_text(-1, 40)[:130]} {generate_text(n + 0.5, 15)}"
        for n in range(600)
    }
    cleaned_df = remove_duplicate_substrings(
        documents(spark, list(texts.items())), sizes=SortConfig(200)
    )
    assert_same_rows(cleaned_df, reference_remove_repeats(texts, 100))
    for runs_df in recorded_runs:
        bucket_sizes = [
            size
            for _, size in to_tuples(
                runs_df.groupBy("bucket").agg(F.sum(F.length("run")))
            )
        ]
        assert len(bucket_sizes) > 4 and max(bucket_sizes) < 2 * np.median(bucket_sizes)


def test_texts_are_shuffled_once(spark, data_dir, as_on_a_cluster):
    assert (
        get_executed_plan(queries.repeated_passages(spark, data_dir)).count(
            "ReusedExchange"
        )
        == 2
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).isEmpty()


def test_query_matches_reference_on_sample_corpus(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows(data_dir, "documents")
    }
    expected = (
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, n_bytes, cleaned, spans in reference_remove_repeats(texts, 100)
    )
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
