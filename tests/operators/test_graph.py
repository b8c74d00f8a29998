import itertools
import random

from marketmill.operators import graph
from marketmill.operators.graph import (
    breadth_first_search,
    connected_components,
    resolve_chains,
)
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    get_max_partition_fraction,
    setting,
)

EDGES_SCHEMA = "source int, target int"


def test_resolve_chains_finds_terminal_nodes_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101)]
    expected = [(n, 70, 70 - n) for n in range(70)] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_same_rows(
        resolve_chains(create_df(spark, EDGES_SCHEMA, chain + cycles)), expected
    )


def test_long_randomly_ordered_path_forms_one_component(spark):
    path = random.Random(3).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 150)]
    edges = [*itertools.pairwise(path), *star, *star, (300, 300)]
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 150), 199)
    ]
    assert_same_rows(
        connected_components(create_df(spark, EDGES_SCHEMA, edges)), expected
    )


def test_bfs_finds_minimum_depth_and_smallest_parent_as_frontier_narrows(spark):
    fan_out_edges = [(0, n) for n in range(1, 60)] + [(n, 100) for n in range(5, 60)]
    tail_edges = [
        (100, 101),
        (101, 102),
        (101, 0),
        (101, 7),
        (102, 100),
        (102, 102),
        (500, 0),
    ]
    visited_df = breadth_first_search(
        create_df(spark, "n int", [(0,), (0,)]),
        create_df(spark, EDGES_SCHEMA, fan_out_edges + tail_edges),
    )
    expected = [(0, 0, None), (100, 2, 5), (101, 3, 100), (102, 4, 101)]
    assert_same_rows(visited_df, expected + [(n, 1, 0) for n in range(1, 60)])


def test_edges_to_hot_target_are_spread_across_partitions(
    spark, tiny_groups, monkeypatch
):
    max_partition_fractions = []
    original_by_source = graph._by_source

    def spy_by_source(edges_df):
        max_partition_fractions.append(get_max_partition_fraction(edges_df))
        return original_by_source(edges_df)

    monkeypatch.setattr(graph, "_by_source", spy_by_source)
    reachable_edges = [(0, n) for n in range(1, 60)] + [
        (1, 100),
        (100, 101),
        (101, 999),
    ]
    edges_df = create_df(
        spark, EDGES_SCHEMA, reachable_edges + [(n, 999) for n in range(1000, 3000)]
    )
    with setting(spark, {"spark.sql.adaptive.enabled": False}):
        visited_df = breadth_first_search(create_df(spark, "n int", [(0,)]), edges_df)
    assert_same_rows(
        visited_df.filter("depth > 1"), [(100, 2, 1), (101, 3, 100), (999, 4, 101)]
    )
    assert len(max_partition_fractions) == 2 and max_partition_fractions[1] < 0.4


def test_join_with_bfs_result_runs_once_for_all_depths(spark, tiny_groups, monkeypatch):
    monkeypatch.setattr(graph, "_MAX_GATHERED_LEVELS", 3, raising=False)
    edges_df = create_df(spark, EDGES_SCHEMA, [(n, n + 1) for n in range(5)])
    visited_df = breadth_first_search(create_df(spark, "n int", [(0,)]), edges_df)
    joined_df = visited_df.join(
        create_df(spark, "node int", [(0,), (2,), (5,)]), "node", "left_semi"
    )
    assert get_executed_plan(joined_df).count("LeftSemi") == 1
    assert_same_rows(joined_df, [(0, 0, None), (2, 2, 1), (5, 5, 4)])
