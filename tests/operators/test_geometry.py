"""Test Pareto fronts, similarity search and truncated SVD against brute-force references."""

import itertools
import operator
import random

import numpy as np
import pytest

from marketmill.operators import vectors as vector_operators
from marketmill.operators.skyline import find_candidate_block_pairs, pareto_fronts
from marketmill.operators.vectors import (
    gram_product,
    in_tiles,
    truncated_svd,
    plan_bands,
    find_similar_pairs,
)
from marketmill.runtime import SMALL_GROUP_ROWS_SETTING
from tests.support.frames import assert_same_rows, create_df, setting


def compute_pareto_fronts(points, depth):
    for front in range(1, depth + 1):
        dominated = [
            p
            for p in points
            if any(all(map(operator.lt, q[1:], p[1:])) for q in points)
        ]
        yield from ((*point, front) for point in points if point not in dominated)
        points = dominated


@pytest.mark.parametrize("slope", [0, -9], ids=["narrow_fronts", "wide_fronts"])
def test_pareto_fronts_are_independent_of_block_partitioning(spark, slope):
    rng = random.Random(6)
    points = [
        (n, (x := rng.randrange(99)), slope * x + rng.randrange(40)) for n in range(300)
    ]
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 60}):
        fronts_df = pareto_fronts(
            create_df(spark, "n int, x int, y int", points), "n", ["x", "y"], 2
        )
    assert_same_rows(fronts_df, compute_pareto_fronts(points, 2))


def test_wide_fronts_in_three_dimensions_are_exact(spark):
    rng = random.Random(9)
    xy_points = [(rng.random(), rng.randrange(-50, 50)) for _ in range(400)]
    points = [
        (n, x, y, rng.randrange(12) - 100 * x - y) for n, (x, y) in enumerate(xy_points)
    ]
    points += [(n, *points[0][1:]) for n in range(400, 600)]
    points_df = create_df(spark, "n int, x double, y int, z double", points)
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 25}):
        assert_same_rows(
            pareto_fronts(points_df, "n", ["x", "y", "z"], 3),
            compute_pareto_fronts(points, 3),
        )


def test_wide_front_pairs_only_neighbouring_blocks(spark):
    # Each block's bounding box lies on the anti-diagonal and overlaps the next one.
    corners = [(n, 10 * n + d, -10 * n + d) for n in range(2000) for d in (0, 15)]
    blocks_df = create_df(spark, "_block int, x int, y int", corners)
    expected = [(n, m) for n in range(2000) for m in (n - 1, n, n + 1) if 0 <= m < 2000]
    assert_same_rows(find_candidate_block_pairs(blocks_df, ["x", "y"], 2000), expected)


def create_sparse_df(spark, matrix):
    rows = [
        (n, np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for n, row in enumerate(matrix)
    ]
    return create_df(spark, "n int, indexes array<int>, values array<double>", rows)


def test_similar_pairs_have_no_false_positives_and_high_recall(spark, tiny_groups):
    rng = np.random.default_rng(7)
    originals = rng.normal(size=(150, 40))
    noisy = (
        originals + rng.normal(size=originals.shape) * np.linspace(0, 0.8, 150)[:, None]
    )
    matrix = np.vstack(
        [originals, noisy, -originals[:5], np.tile(originals[0], (12, 1))]
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    expected = {
        pair
        for pair in itertools.combinations(range(len(matrix)), 2)
        if cosines[pair] >= 0.9
    }

    actual = find_similar_pairs(create_sparse_df(spark, matrix), "n", 40, 0.9).collect()
    assert {(a, b) for a, b, _ in actual} <= expected
    assert len({(a, b) for a, b, _ in actual}) == len(actual) >= 0.97 * len(expected)
    assert all(
        similarity == pytest.approx(cosines[a, b]) for a, b, similarity in actual
    )


def test_correlated_vectors_use_more_hyperplanes_and_maintain_recall(spark):
    rng = np.random.default_rng(5)
    independent = rng.normal(size=(500, 200))
    matrix = independent + rng.normal(size=200)
    matrix = np.vstack([matrix, matrix[:100] + 0.6 * rng.normal(size=(100, 200))])
    independent_unit_vectors, unit_vectors = (
        m / np.linalg.norm(m, axis=1, keepdims=True) for m in (independent, matrix)
    )
    for n_vectors, max_collision_rate in ((200_000, 0.02), (20_000_000, 0.002)):
        n_baseline_planes, _ = plan_bands(
            independent_unit_vectors, n_vectors, 0.9, 0.005
        )
        n_planes, n_bands = plan_bands(unit_vectors[:500], n_vectors, 0.9, 0.005)
        # Two vectors with cosine similarity 0.5 fall on the same side of 2/3 of all hyperplanes.
        assert (
            n_planes > n_baseline_planes
            and n_bands * (2 / 3) ** n_planes < max_collision_rate
        )

    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    expected = set(zip(*np.nonzero(cosines >= 0.9)))
    actual = {
        (a, b)
        for a, b, _ in find_similar_pairs(
            create_sparse_df(spark, matrix), "n", 200, 0.9
        ).collect()
    }
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 50


def test_prunes_below_threshold_candidates_before_joining_full_vectors(
    spark, monkeypatch
):
    join_input_counts = []
    original_join = vector_operators.salted_join

    def spy_join(left_df, right_df, on):
        if on == "a":
            join_input_counts.append(left_df.count())
        return original_join(left_df, right_df, on)

    monkeypatch.setattr(vector_operators, "salted_join", spy_join)
    rng = np.random.default_rng(4)
    # These vectors have a pairwise cosine similarity of about 0.75.
    correlated = rng.choice([-1.0, 1.0], 300) + 0.58 * rng.normal(size=(200, 300))
    pairs_df = find_similar_pairs(
        create_sparse_df(spark, np.vstack([correlated, correlated[:5]])), "n", 300, 0.9
    )
    assert_same_rows(pairs_df, [(n, 200 + n, 1.0) for n in range(5)])
    assert join_input_counts == [5]


def test_finer_lsh_bands_maintain_recall_without_shuffling_more_rows(
    spark, monkeypatch
):
    member_counts = []

    def spy_in_tiles(members_df, *args):
        member_counts.append(members_df.count())
        return in_tiles(members_df, *args)

    monkeypatch.setattr(vector_operators, "in_tiles", spy_in_tiles)
    axes = np.linalg.qr(np.random.default_rng(2).normal(size=(400, 60, 2))).Q
    vectors_df = create_sparse_df(
        spark, np.vstack([axes[..., 0], axes @ [0.901, (1 - 0.901**2) ** 0.5]])
    )
    for plan in ((10, 23), (22, 158)):
        monkeypatch.setattr(vector_operators, "plan_bands", lambda *_, plan=plan: plan)
        pairs = find_similar_pairs(vectors_df, "n", 60, 0.9).collect()
        assert len(pairs) >= 394 and all(b == a + 400 for a, b, _ in pairs)
    assert member_counts[0] == member_counts[1]


def test_splits_large_bucket_into_small_tiles(spark):
    members_df = spark.range(1001).selectExpr(
        "id", "if(id < 1000, 'hot', 'alone') AS bucket"
    )
    tiles_df = (
        in_tiles(members_df, ["bucket"], "id", 100)
        .groupBy("bucket", "own", "other")
        .count()
    )
    sizes = [row["count"] for row in tiles_df.collect()]
    assert (len(sizes), sum(sizes)) == (100, 10_000) and max(sizes) < 150


def test_gram_matrix_sums_over_all_partitions(spark):
    matrix = np.random.default_rng(8).normal(size=(50, 6)).round()
    gram = gram_product(create_sparse_df(spark, matrix).repartition(4), np.eye(6))
    assert gram == pytest.approx(matrix.T @ matrix)


@pytest.mark.parametrize("block_width", [12, 200])
def test_truncated_svd_is_independent_of_block_width(spark, block_width):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(300, 200)) + rng.normal(size=(300, 2)) @ rng.normal(
        size=(2, 200)
    )
    _, singular_values, expected = np.linalg.svd(matrix)
    vectors_df = create_sparse_df(spark, matrix).coalesce(2)
    eigenvalues, singular_vectors = truncated_svd(
        vectors_df, 200, 3, block_entries=200 * block_width
    )
    assert eigenvalues == pytest.approx(singular_values[:3] ** 2)
    assert abs(singular_vectors @ expected[:3].T) == pytest.approx(np.eye(3), abs=1e-6)


@pytest.mark.parametrize("entry", [0.0, 2.0])
def test_truncated_svd_terminates_on_rank_deficient_input(spark, entry):
    eigenvalues, _ = truncated_svd(
        create_sparse_df(spark, np.full((5, 30), entry)), 30, 3, 1
    )
    assert eigenvalues == pytest.approx([150 * entry**2, 0, 0], abs=1e-9)
