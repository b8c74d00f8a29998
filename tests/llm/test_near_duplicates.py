import itertools
import random
import re
import string

import numpy as np
import pytest

from marketmill.llm import near_duplicates, queries
from marketmill.llm.minhash import MinHashConfig, compute_circulant_signature
from marketmill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.support.frames import assert_same_rows, read_input_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_duplicate_groups(texts):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(
            r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, left), (right_id, right) in itertools.combinations(
        shingles.items(), 2
    ):
        sizes = len(left), len(right)
        if (
            left
            and 4 * min(sizes) >= 3 * max(sizes)
            and 7 * len(left & right) >= 3 * sum(sizes)
        ):
            low, high = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                key: low if value == high else value
                for key, value in component_ids.items()
            }
    return [
        (key, len(shingles[key]), component_ids[key], component_ids[key] == key)
        for key in shingles
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def numbered(start, end):
    return " ".join(f"w{n}" for n in range(start, end))


def test_signature_and_band_collision_rates_match_theory():
    rng, matches = np.random.default_rng(0), []
    for _ in range(300):
        hashes = rng.integers(0, 2**63, 80)
        left, right = (
            compute_circulant_signature(subset, 192)
            for subset in (hashes[:70], hashes[10:])
        )
        matches.append(left == right)
    band_collisions = np.array(matches).reshape(300, 4, 48).all(axis=1).sum(axis=1)
    assert np.mean(matches) == pytest.approx(0.75, abs=0.01)
    assert band_collisions.mean() == pytest.approx(48 * 0.75**4, rel=0.05)
    assert band_collisions.var() == pytest.approx(48 * 0.75**4 * (1 - 0.75**4), rel=0.3)


def test_jaccard_threshold_is_exact():
    are_linked = MinHashConfig().are_linked
    assert are_linked(numbered(0, 104).encode(), numbered(0, 79).encode())
    assert not are_linked(numbered(0, 104).encode(), numbered(0, 78).encode())


def test_duplicate_groups_match_brute_force(spark, tiny_groups):
    base_text = generate_text(0, 200)
    passage = generate_text(1, 90)
    texts = [
        apply_random_edits(base_text, 3 + seed % 5, seed) for seed in range(90)
    ] + [base_text] * 30
    texts += [f"{passage} {generate_text(100 + seed, 8 + seed)}" for seed in range(40)]
    texts += [numbered(start, start + 104) for start in range(0, 140, 14)]
    texts += [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "two one",
        "É",
        "é",
        "a\u00a0b",
        "a b",
    ]
    texts += [
        generate_text(2, 30_000),
        apply_random_edits(generate_text(2, 30_000), 100, 0),
        generate_text(2, 10_000),
    ]
    ids = random.Random(0).sample(range(-1000, 1000), len(texts))
    result_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, list(zip(ids, texts))))
    )
    assert_same_rows(result_df, brute_force_duplicate_groups(dict(zip(ids, texts))))


def test_large_buckets_need_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_links_among = near_duplicates._EdgeSearch._links_among

    def links_among_spy(search, pairs_df):
        pair_counts.append(pairs_df.distinct().count())
        return original_links_among(search, pairs_df)

    monkeypatch.setattr(near_duplicates._EdgeSearch, "_links_among", links_among_spy)
    texts = [apply_random_edits(generate_text(0, 300), 2, seed) for seed in range(600)]
    texts += [
        f"{generate_text(1, 100)} {generate_text(10 + seed, 50)}" for seed in range(600)
    ]
    # These variants fall just below the similarity threshold, against the original and each other.
    texts += [
        apply_random_edits(generate_text(0, 300), 14, seed + 1000)
        for seed in range(300)
    ]
    assert find_near_duplicates(documents(spark, texts)).filter("kept").count() == 901
    assert sum(pair_counts) < 10 * len(texts)


def test_keeps_one_row_per_group_with_all_columns(spark):
    text = generate_text(0, 50)
    rows = [
        (2, text),
        (1, text),
        (1, text),
        (None, text),
        (None, text),
        (3, None, None, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [(1, text), (3, None), *rows[3:5]]
    )


def test_empty_input_produces_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_brute_force(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_input_rows(data_dir, "documents")
    }
    assert_same_rows(
        queries.near_duplicate_groups(spark, data_dir),
        brute_force_duplicate_groups(texts),
    )
