import logging
import math

import numpy as np
import pytest

from marketmill.llm import queries
from marketmill.llm.hnsw import NO_NODE, HnswGraph
from marketmill.llm.neighbours import VectorIndex, build_index
from marketmill.runtime import materialize_and_count
from tests.llm.corpus import with_conflicting_columns
from tests.support.frames import assert_same_rows, create_df, read_input_rows, to_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        query = vectors[query_id]
        candidate_ids = (
            key
            for key in vectors
            if key != query_id and len(vectors[key]) == len(query)
        )
        nearest = sorted(
            (-math.fsum(np.multiply(query, vectors[key])), key) for key in candidate_ids
        )
        for rank, (negated_score, vec_id) in enumerate(nearest[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row[0], row[2]) for row in to_tuples(actual)}) / len(
        expected_pairs
    )


@pytest.mark.parametrize("kind", ["sphere", "clusters", "lengths"])
def test_hnsw_graph_is_well_formed_and_has_high_recall(kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2500, 32))
    if kind == "clusters":
        vectors = 0.1 * vectors + rng.normal(size=(25, 32))[rng.integers(0, 25, 2500)]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if kind == "lengths":
        vectors *= rng.lognormal(0, 0.7, (2500, 1))
    graph = HnswGraph.build(vectors.astype(np.float32), n_links=16, beam_width=80)

    assert [layer.shape for layer in graph.layers] == [(2500, 32), (156, 16), (9, 16)]
    for layer in graph.layers:
        for node, slots in enumerate(layer.tolist()):
            links = [neighbour for neighbour in slots if neighbour != NO_NODE]
            assert (
                node not in links
                and len(set(links)) == len(links)
                and max(links) < len(layer)
            )
    actual = graph.search(graph.vectors[:200], 128)[:, :20]
    expected = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, :20]
    assert np.mean([len(set(a) & set(b)) for a, b in zip(actual, expected)]) > 0.95 * 20


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [1.0, 5.0],
        3: [-1e150, 0.0],
        4: [1.0],
        5: [2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*valid_vectors.items(), *enumerate(invalid_vectors, 10)]
    rows += [(None, [9.0, 9.0]), (0, [1.0, 0.0]), (2, [3.0, 0.0])]
    vectors_df = with_conflicting_columns(create_df(spark, VECTOR_SCHEMA, rows))
    result_df = build_index(vectors_df, shard_rows=3).search(
        vectors_df, 20, block_rows=4
    )
    assert_same_rows(
        result_df, brute_force_neighbours(valid_vectors, valid_vectors, 20)
    )


@pytest.mark.parametrize("jitter", [0, 1e-3], ids=["copies", "near_copies"])
def test_duplicates_do_not_skew_shards_and_ties_break_by_smaller_id(spark, jitter):
    rng = np.random.default_rng(1)
    samples = enumerate(rng.normal(size=(1500, 8)))
    vectors = {
        n: (3 + jitter * vector if n % 3 == 0 else vector).tolist()
        for n, vector in samples
    }
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    index = build_index(vectors_df, shard_rows=400, max_sample_values=1024)
    assert max(size for _, size in index.nodes.groupBy("shard").count().collect()) < 450
    assert index.rows_per_cell.max() > 450
    assert (index.nodes.count(), index.copies.count()) == (
        (1500, 0) if jitter else (1001, 500)
    )
    queries_df = vectors_df.filter("vec_id < 12")
    assert_same_rows(
        index.search(queries_df, 20, 0.9999),
        brute_force_neighbours(vectors, range(12), 20),
    )
    assert jitter or index.recall(queries_df, 20, 0.9999) == 1


def test_hit_count_does_not_grow_with_probed_cells(spark, monkeypatch):
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(3000, 48)).tolist()))
    vectors_df = create_df(spark, VECTOR_SCHEMA, vectors.items())
    hit_counts = []
    original_search_cells = VectorIndex._search_cells

    def search_cells_spy(*args):
        hits_df, n_rows = materialize_and_count(original_search_cells(*args))
        hit_counts.append(n_rows)
        return hits_df

    monkeypatch.setattr(VectorIndex, "_search_cells", search_cells_spy)
    index = build_index(vectors_df, shard_rows=100)
    result_df = index.search(vectors_df.filter("vec_id < 30"), 9, target_recall=1)
    assert_same_rows(result_df, brute_force_neighbours(vectors, range(30), 9))
    assert len(index.cells) > 50 and sum(hit_counts) < 8 * 30 * 10


@pytest.mark.parametrize("kind", ["many_dimensions", "one_giant", "clusters"])
def test_adaptive_search_maintains_recall_across_distributions(spark, caplog, kind):
    rng = np.random.default_rng(2)
    vectors = rng.normal(
        size=(10_000, 256) if kind == "many_dimensions" else (6000, 32)
    )
    if kind == "one_giant":
        vectors[7] *= 1e25
    if kind == "clusters":
        vectors += 3 * rng.normal(size=(60, 32))[rng.integers(0, 60, len(vectors))]
    vectors_df = create_df(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    index = (
        build_index(vectors_df, 300) if kind == "clusters" else build_index(vectors_df)
    )
    with caplog.at_level(logging.INFO, "marketmill.llm.neighbours"):
        result_df = index.search(vectors_df.filter("vec_id % 20 = 0"), 20)

    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :20]
    expected = [
        (20 * n, None, vec_id, None) for n, row in enumerate(nearest) for vec_id in row
    ]
    assert recall(result_df, expected) > 0.93
    n_probed, n_cells = caplog.records[-1].args
    assert kind != "clusters" or n_probed < n_cells / 8


def test_empty_input_produces_empty_index(spark):
    empty_df = create_df(spark, VECTOR_SCHEMA, [])
    single_row_df = create_df(spark, VECTOR_SCHEMA, [(0, [1.0])])
    assert build_index(empty_df).search(single_row_df, 5).isEmpty()
    assert build_index(single_row_df).search(single_row_df.union(empty_df), 5).isEmpty()


def test_recall_on_sample_embeddings(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    rows = read_input_rows(input_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    actual = to_tuples(queries.nearest_neighbours(spark, input_dir))
    expected = list(
        brute_force_neighbours(vectors, [key for key in vectors if key % 20 == 0], 20)
    )
    assert len(actual) == len(expected) and recall(actual, expected) > 0.95
    for query_id, _, vec_id, score in actual:
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-14)
