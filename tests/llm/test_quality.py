import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, lit

from marketmill.llm import queries
from marketmill.llm.outliers import Feature, consistency_factor, fit_robust_model
from marketmill.llm.quality import (
    MAX_DISTANCE,
    TextStatistics,
    drop_low_quality,
    score_quality,
    compute_text_statistics,
    text_statistics,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import assert_same_rows, create_df, read_input_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_dup_lines = sum(line in lines[:index] for index, line in enumerate(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


def distances(spark, groups, **options):
    """Return robust distances per group, where ``groups`` maps (language, source) to 2D points."""
    rows = [
        (*key, n, *xy) for key in groups for n, xy in enumerate(groups[key].tolist())
    ]
    points_df = create_df(
        spark, "lang string, source string, n long, x double, y double", rows
    )
    features = [Feature(col(name), lit(0.01**2)) for name in "xy"]
    model = fit_robust_model(points_df, features, ["lang", "source"], **options)
    scored_rows = model.with_distance(points_df, "d").collect()
    distance_by_point = {(row.lang, row.source, row.n): row.d for row in scored_rows}
    return {
        key: np.array([distance_by_point[*key, n] for n in range(len(groups[key]))])
        for key in groups
    }


@given(
    st.lists(st.sampled_from([*"ab é#|\n\r\x0b\x1c\u00a0", "a b a b a b ", "a\n"])).map(
        "".join
    )
)
def test_text_statistics_match_reference_counts(text):
    statistics = text_statistics(text.encode())
    assert tuple(
        getattr(statistics, name) for name in COUNT_COLUMNS
    ) == reference_counts(text)


def test_estimate_matches_brute_force_minimum_covariance_determinant(spark):
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(12, 2)) @ [[1, 1], [0, 0.3]], rng.normal(size=(4, 2)) * 9]
    )
    subsets = (
        points[list(indices)] for indices in itertools.combinations(range(16), 12)
    )
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    covariance = consistency_factor(0.75, 2) * np.cov(
        best_subset.T, bias=True
    ) + 0.01**2 * np.eye(2)
    centered = points - best_subset.mean(axis=0)
    expected = np.sqrt((centered @ np.linalg.inv(covariance) * centered).sum(axis=1))
    actual = distances(spark, {("a", "b"): points}, rows_per_feature=0)["a", "b"]
    assert actual == pytest.approx(expected, rel=0.01)


def test_fits_per_group_and_shrinks_small_groups_toward_parent(spark, tiny_groups):
    rng = np.random.default_rng(1)
    inliers = rng.normal(size=(2000, 2)) @ [[1, 1], [0, 0.1]]
    # These outliers look normal in each coordinate and are numerous enough that a non-robust
    # mean and covariance would mask them.
    outliers = rng.normal(size=(400, 2)) * 0.05 + [1.5, -1.5]
    actual = distances(
        spark,
        {
            ("a", "hot"): np.vstack([inliers, outliers]),
            (None, None): outliers,
            ("a", "tiny"): np.array([[1.0, 1.0], [-2.0, 2.0]]),
        },
    )
    assert actual["a", "hot"][:2000].max() < 5 < 15 < actual["a", "hot"][2000:].min()
    assert np.median(actual[None, None] ** 2) == pytest.approx(2 * np.log(2), rel=0.15)
    assert actual["a", "tiny"][0] < 2 < 15 < actual["a", "tiny"][1]


def test_drops_low_quality_rows_and_preserves_clean_rows(spark):
    clean_rows = [
        (n, generate_text(n, 30 + 5 * n), "xx", ("web", None)[n % 2])
        for n in range(120)
    ]
    clean_rows += [(None, generate_text(-1, 40_000), None, None), clean_rows[0]]
    # Deliberately corrupted text.
    low_quality_texts = [
        " | ".join(generate_text(1, 99).split()),
        "### ".join(generate_text(2, 99).split()),
        None,
        "",
    ]
    low_quality_texts += [
        generate_text(3, 99).upper(),
        generate_text(4, 19),
        "the same eight words come again and again " * 9,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + list(enumerate(low_quality_texts, 200)))
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.schema.simpleString() == docs_df.schema.simpleString()
    assert_same_rows(
        filtered_df, with_conflicting_columns(documents(spark, clean_rows))
    )


@pytest.mark.parametrize(
    "texts", [[], [None, generate_text(0, 20), "# " * 5 + generate_text(1, 15)]]
)
def test_applies_only_fixed_rules_with_too_few_documents(spark, texts):
    scored_df = score_quality(
        compute_text_statistics(with_conflicting_columns(documents(spark, texts)))
    )
    expected = [(n, text is not None, text is not None) for n, text in enumerate(texts)]
    assert_same_rows(
        scored_df.select("doc_id", isnotnull("distance"), "kept"), expected
    )


def test_distance_is_stable_when_one_document_is_added(spark):
    def compute_outlier_distance(n_docs):
        texts = [
            " | ".join(generate_text(0, 99).split()),
            *(generate_text(n, 99) for n in range(1, n_docs)),
        ]
        return collect_by_id(
            score_quality(compute_text_statistics(documents(spark, texts)))
        )[0]["distance"]

    assert compute_outlier_distance(40) == pytest.approx(
        compute_outlier_distance(39), rel=0.1
    )


def reference_distances(stats):
    """Compute reference distances in memory, using exact subsets instead of distance bins."""
    counts = {
        name: np.array([row[name] for row in stats]) for name in TextStatistics._fields
    }
    words = counts["n_words"]
    chars = counts["word_chars"]
    lines = counts["n_lines"]
    denominators = {"n_symbols": chars, "n_not_letters": chars, "n_capitals": chars}
    denominators |= {
        "n_dup_lines": lines,
        "n_repeat_words": words,
        "n_echo_words": words,
    }
    sqrt_rates = [np.sqrt(counts[name] / total) for name, total in denominators.items()]
    points = np.column_stack(
        [np.log(chars / words), np.log(words / lines), *sqrt_rates]
    )
    sample_sizes = np.column_stack([words, lines, *denominators.values()])
    noise_variance = [1, 1, 0.25, 0.25, 0.25, 0.25, 4, 0.25] / sample_sizes

    def squared_mahalanobis(indices, center, covariance):
        centered = points[indices] - center
        return (centered @ np.linalg.inv(covariance) * centered).sum(1)

    def compute_moments(indices, group, factor=1):
        covariance = factor * np.cov(points[indices].T, bias=True) + np.diag(
            noise_variance[group].mean(0)
        )
        return points[indices].mean(0), covariance

    def fit_with_shrinkage(group, prior):
        estimate, weight = compute_moments(group, group), 1 / (
            1 + (40 / len(group)) ** 4
        )
        for _ in range(30):
            nearest = group[
                np.argsort(squared_mahalanobis(group, *estimate))[
                    : round(0.75 * len(group))
                ]
            ]
            estimate = compute_moments(nearest, group, consistency_factor(0.75, 8))
        center, within_covariance = (
            weight * a + (1 - weight) * b for a, b in zip(estimate, prior)
        )
        center_diff = estimate[0] - prior[0]
        return center, within_covariance + weight * (1 - weight) * np.outer(
            center_diff, center_diff
        )

    all_indices = np.arange(len(stats))
    distances = np.zeros(len(stats))
    language_estimate = fit_with_shrinkage(
        all_indices,
        fit_with_shrinkage(all_indices, compute_moments(all_indices, all_indices)),
    )
    for source in {row["source"] for row in stats}:
        group = np.flatnonzero([row["source"] == source for row in stats])
        distances[group] = np.sqrt(
            squared_mahalanobis(group, *fit_with_shrinkage(group, language_estimate))
        )
    return distances


def test_outliers_are_detected_per_source(spark):
    def generate_styled_text(seed, capital_rate, hashtag_rate):
        rng, words = random.Random(seed), generate_text(seed, 1200).split(" ")
        words = (
            word.capitalize() if rng.random() < capital_rate else word for word in words
        )
        return " ".join("#" * (rng.random() < hashtag_rate) + word for word in words)

    # Capitalization and hashtag rates are correlated in "social"; "books" has almost no hashtags.
    rates = np.linspace(0.1, 1, 400).tolist()
    rows = [
        (n, generate_styled_text(n, rate, rate), "xx", "social")
        for n, rate in enumerate(rates)
    ]
    rows += [
        (n, generate_styled_text(n, rate, 0.001), "xx", "books")
        for n, rate in enumerate(rates, 400)
    ]
    hashtag_text = generate_styled_text(800, 0.9, 0.9)
    mismatched_text = generate_styled_text(802, 0.9, 0.2)
    rows += [(800, hashtag_text, "xx", "social"), (801, hashtag_text, "xx", "books")]
    rows += [(802, mismatched_text, "xx", "social")]
    rows_by_id = collect_by_id(
        score_quality(compute_text_statistics(documents(spark, rows)).drop("text"))
    )
    assert [
        doc_id for doc_id in sorted(rows_by_id) if not rows_by_id[doc_id]["kept"]
    ] == [801, 802]

    expected = reference_distances(list(rows_by_id.values()))
    assert [row["kept"] for row in rows_by_id.values()] == list(
        expected <= MAX_DISTANCE
    )
    assert (
        np.median(
            np.abs([row["distance"] for row in rows_by_id.values()] / expected - 1)
        )
        < 0.05
    )


def test_identical_documents_are_not_outliers(spark):
    assert drop_low_quality(documents(spark, [generate_text(0, 50)] * 60)).count() == 60


def test_sample_corpus_predictions_match_labels(spark, data_dir):
    rows_by_id = collect_by_id(queries.quality_verdicts(spark, data_dir))
    for doc in read_input_rows(data_dir, "documents"):
        row, counts = rows_by_id[doc["doc_id"]], reference_counts(doc["text"] or "")
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(data_dir, "labels")
    }
    is_correct = [
        rows_by_id[key]["kept"] == labels[key]
        for key in labels
        if not rows_by_id[key]["base_failed"]
    ]
    assert np.mean(is_correct) > 0.97
