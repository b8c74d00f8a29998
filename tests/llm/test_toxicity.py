"""Tests for toxicity scoring. All insults are synthetic test data."""

import functools
import math
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marketmill.llm import queries
from marketmill.llm.lexicon import FuzzyMatcher
from marketmill.llm.toxicity import Term, ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import create_df, read_input_rows

WORDS = st.text("abc", max_size=7)


@functools.cache
def edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    operations = [(a[1:], b, 1), (a, b[1:], 1), (a[1:], b[1:], a[0] != b[0])]
    operations += [(a[2:], b[2:], 1)] * (a[:2] == b[1::-1])
    return min(
        edit_distance(rest_a, rest_b) + cost for rest_a, rest_b, cost in operations
    )


@given(
    st.dictionaries(WORDS.filter(bool), st.integers(0, 2), max_size=8), st.lists(WORDS)
)
def test_fuzzy_matcher_agrees_with_brute_force(max_edits, words):
    matcher = FuzzyMatcher(max_edits)
    for word in words:
        distances = ((edit_distance(word, term), term) for term in max_edits)
        matches = [
            (edits, term) for edits, term in distances if edits <= max_edits[term]
        ]
        assert matcher.nearest(word) == min(matches, default=None)


def score_texts(spark, model, texts):
    scored = collect_by_id(score_toxicity(documents(spark, list(texts)), model))
    return {text: scored[index]["toxicity"] for index, text in enumerate(texts)}


def test_flags_misspelled_insults_but_not_quotations(spark):
    abusive = [
        "what an idiot",
        "you idiot",
        "what an idiiot",
        "STUP1D",
        "such a m0r0n",
        "imbecil!",
    ]
    abusive += ['"Fine," I thought, what an idiot', "I said you are an idiot"]
    abusive += ["you idoit", 'a 5" nail, you idiot, not a 6" one']
    abusive.append(generate_text(1, 50_000) + " idiot")
    harmless = [None, "", "a fine day", 'She wrote "you idiot, you stupid moron" on it']
    harmless += ["the word idiot is old", "> you idiot\nPlease be kind", "«idiot»"]
    harmless += [
        "thank you for the pitch",
        "send your batch today",
        "do you know where it is",
    ]
    scores = score_texts(spark, ToxicityModel.of_terms(), abusive + harmless)
    assert [text for text, score in scores.items() if score >= 0.7] == abusive
    assert scores["you idiot"] > scores["what an idiot"] > scores["what an idiiot"]
    assert scores["«idiot»"] > scores["a fine day"] == scores[""] == scores[None] > 0


def test_scores_match_context_weighted_reference(spark):
    rng = random.Random(1)
    weights = {"idiot": 5, "Moron": 5, "idoit": 3.75, "stuupid": 3.75}
    vocabulary = [*weights, "you", "said", "idiom", *["well"] * 12]
    expected = {}
    for _ in range(300):
        words = rng.choices(vocabulary, k=rng.randint(1, 25))
        quote_start, quote_end = sorted(rng.choices(range(len(words)), k=2))
        abuse_weight, mention_weights = 0, [0]
        for index, word in enumerate(words):
            is_targeted = any(
                other == "you" and abs(n - index) <= 4 for n, other in enumerate(words)
            )
            is_reported_speech = any(
                other == "said" and 0 < index - n <= 4 for n, other in enumerate(words)
            )
            if quote_start <= index <= quote_end or (
                is_reported_speech and not is_targeted
            ):
                mention_weights.append(weights.get(word, 0))
            else:
                abuse_weight += weights.get(word, 0) * (1 + is_targeted)
        words[quote_start] = '"' + words[quote_start]
        words[quote_end] += '"'
        odds = (
            math.exp(-3) * (1 + abuse_weight) ** 3 * math.sqrt(1 + max(mention_weights))
        )
        expected[" ".join(words)] = odds / (1 + odds)
    assert score_texts(spark, ToxicityModel.of_terms(), expected) == pytest.approx(
        expected
    )


def test_other_fuzzy_matches_require_labeled_misspellings():
    low_support_model, high_support_model = (
        ToxicityModel({"snorg": Term(5.0, n_abusive)}) for n_abusive in (1, 4)
    )
    assert low_support_model.evidence("a snarg") == (0, 0, [])
    assert high_support_model.evidence("a snarg") == (5 * 0.75 * 3 / 4, 0, ["snorg"])


def test_fit_learns_terms_and_harmless_matches_without_overfitting_duplicates(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 30)} {rng.choice(['idiom', 'snorgle', 'bitch'])}"
        for n in range(300)
    ]
    texts += [
        f"{generate_text(n, 15)} snorgel {generate_text(-n - 1000, 15)}"
        for n in range(300, 330)
    ]
    texts += ["my neighbour is a snorgel with a lawnmower"] * 20
    labels = [(index, int(index >= 300)) for index in range(len(texts))]
    labels += [(None, 1), (0, None), (1, 0), (9999, 1)]
    model = fit_toxicity(
        with_conflicting_columns(documents(spark, texts)),
        create_df(spark, queries.LABEL_SCHEMA, labels),
    )
    assert "snorgel" in model.terms and "idiom" in model.harmless
    assert {"lawnmower", "neighbour", "bitch"}.isdisjoint(model.terms)
    scores = score_texts(
        spark, model, ["a snorgel", "you snorgell", "an idiom", "a lawnmower"]
    )
    assert [score >= 0.7 for score in scores.values()] == [True, True, False, False]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, None)]])
def test_fit_falls_back_to_seed_terms_when_a_class_is_missing(spark, labels):
    model = fit_toxicity(
        documents(spark, ["text"]), create_df(spark, queries.LABEL_SCHEMA, labels)
    )
    assert model == ToxicityModel.of_terms()


def test_scoring_preserves_null_ids_duplicates_and_extra_columns(spark):
    rows = [(None, "idiot", None, None), (1, "hello"), (1, "hello")]
    model = ToxicityModel.of_terms()
    scored = score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    assert [(row.doc_id, row.toxic_terms, row.old) for row in scored] == [
        (None, ["idiot"], "theirs"),
        (1, [], "theirs"),
        (1, [], "theirs"),
    ]
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_held_out_precision_and_recall_exceed_thresholds(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    scored = collect_by_id(queries.toxicity_scores(spark, dataset_dir))
    labels = [
        row
        for row in read_input_rows(dataset_dir, "labels")
        if scored[row["doc_id"]]["held_out"]
    ]
    toxic_ids = {row["doc_id"] for row in labels if row["toxic"]}
    flagged_ids = {
        row["doc_id"] for row in labels if scored[row["doc_id"]]["predicted"]
    }
    assert len(scored) == len(read_input_rows(dataset_dir, "documents"))
    assert len(toxic_ids & flagged_ids) > 0.85 * len(toxic_ids)
    assert len(toxic_ids & flagged_ids) > 0.9 * len(flagged_ids)
