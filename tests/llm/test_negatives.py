import math
import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from marketmill.llm import duckdb_sql, queries
from marketmill.llm.negatives import mine_hard_negatives
from marketmill.llm.threshold_search import TopKBuffer, SortedListIndex
from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    create_df,
)

EMBEDDING_SCHEMA = "vec_id long, label int, embedding array<double>"
SMALL_INTEGERS = st.integers(-3, 3)


def brute_force_negatives(rows, anchor_ids):
    valid_rows = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, label, vector in rows
        if None not in (vec_id, label, vector)
        and all(x is not None and abs(x) < 1e7 for x in vector)
    }
    for anchor_id in valid_rows.keys() & anchor_ids:
        label, vector = valid_rows[anchor_id]
        scores = {
            n: sum(a * b for a, b in zip(vector, valid_rows[n][1])) for n in valid_rows
        }
        ranked_ids = sorted(
            valid_rows.keys() - {anchor_id}, key=lambda n: (-scores[n], n)
        )
        for positive_id in [n for n in ranked_ids if valid_rows[n][0] == label][:5]:
            positive_score = scores[positive_id]
            in_range = [
                n
                for n in ranked_ids
                if 30 * positive_score <= 100 * scores[n] <= 90 * positive_score
            ]
            negative_ids = [n for n in in_range if valid_rows[n][0] != label]
            for rank, negative_id in enumerate(negative_ids[:10], 1):
                yield anchor_id, positive_id, rank, negative_id, positive_score, scores[
                    negative_id
                ]


@given(
    arrays(np.int64, (90, 3), elements=SMALL_INTEGERS, fill=st.nothing()),
    arrays(np.int64, 3, elements=SMALL_INTEGERS),
    arrays(bool, 90),
    st.lists(
        st.tuples(st.integers(-9, 9), st.integers(-9, 30), st.integers(1, 6)),
        max_size=3,
    ),
)
def test_buffers_hold_top_k_rows_with_many_ties(vectors, anchor, allowed_mask, limits):
    buffers = [TopKBuffer(*limit) for limit in limits]
    scores = vectors @ anchor
    SortedListIndex(vectors).fill(buffers, anchor, allowed_mask)
    for buffer, (low, high, k) in zip(buffers, limits):
        in_range = [
            row for row in np.flatnonzero(allowed_mask) if low <= scores[row] <= high
        ]
        assert (
            buffer.rows.tolist() == sorted(in_range, key=lambda row: -scores[row])[:k]
        )


@pytest.mark.parametrize("anchor", [(5, 3, 2), (-5, 3, 0), (-1, -1, -4)])
def test_search_terminates_early(anchor):
    vectors = np.random.default_rng(0).normal(0, 1000, (50_000, 3)).astype(np.int64)
    buffer = TopKBuffer(0, 10**9, 10)
    n_scored = SortedListIndex(vectors).fill(
        [buffer], np.array(anchor), np.ones(len(vectors), bool)
    )
    assert buffer.scores.tolist() == sorted(vectors @ anchor, reverse=True)[:10]
    assert n_scored < len(vectors) / 5


@pytest.mark.parametrize(
    "row_scale, anchor_scale", [(2**14, 2**14), (1, 2**32), (2**31, 1)]
)
def test_scores_beyond_32_bits_are_exact(row_scale, anchor_scale):
    vectors = np.random.default_rng(0).integers(-3, 4, (200, 4)) * [
        row_scale,
        row_scale,
        1,
        0,
    ]
    anchor = np.array([3, -2, 1, 1]) * anchor_scale
    buffer = TopKBuffer(0, 2**62, 30)
    SortedListIndex(vectors).fill([buffer], anchor, np.ones(len(vectors), bool))
    assert buffer.scores.tolist() == sorted(vectors @ anchor, reverse=True)[:30]


@pytest.mark.parametrize("shard_values", [100, 10**6])
def test_edge_case_rows_match_brute_force(spark, shard_values):
    rng = random.Random(3)
    rows = [
        (n, rng.randrange(3), [rng.gauss(0, 0.01) for _ in range(5)])
        for n in range(-40, 160)
    ]
    rows += [(n, n % 2, [0.01, -0.02, 0.01, 0.0, 0.02]) for n in range(200, 300)]
    rows += [
        (300, 1, None),
        (310, None, [0.1] * 5),
        (320, 1, [0.1, None]),
        (330, 1, [math.nan]),
    ]
    rows += [
        (340, 2, [-math.inf]),
        (350, 0, [0.0] * 5),
        (360, 1, []),
        (370, 2, [0.02, 0.03]),
    ]
    rows += [
        (380, 7, [0.1] * 5),
        (390, 8, [0.1] * 6),
        (391, 8, [-0.1] * 6),
        (None, 1, [0.1] * 5),
    ]
    rows += [
        (400, 5, [9e6]),
        (401, 5, [9e6 - 1]),
        (402, 6, [8e6 + 0.01]),
        (410, 1, [1e30]),
    ]
    rows += rows[:3]
    embeddings_df = with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, rows))
    result_df = mine_hard_negatives(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        shard_values=shard_values,
    )
    assert_same_rows(result_df, brute_force_negatives(rows, range(-40, 500, 10)))


def test_score_bounds_are_inclusive_and_external_anchors_are_supported(spark):
    values = {1: (0, 100), 2: (1, 91), 3: (1, 90), 4: (1, 30), 5: (1, 29)}
    rows = [(vec_id, label, [float(x)]) for vec_id, (label, x) in values.items()]
    embeddings_df = create_df(spark, EMBEDDING_SCHEMA, [*rows, (3, 0, [500.0])])
    result_df = mine_hard_negatives(
        embeddings_df, create_df(spark, EMBEDDING_SCHEMA, [(9, 0, [1.0])]), scale=1
    )
    assert_same_rows(result_df, [(9, 1, 1, 3, 100, 90), (9, 1, 2, 4, 100, 30)])


def test_query_matches_sql_without_cross_join(spark, data_dir):
    result_df = queries.hard_negatives(spark, data_dir)
    assert_matches_sql(result_df, data_dir, duckdb_sql.HARD_NEGATIVES_SQL)
    assert "Join" not in get_executed_plan(result_df)
