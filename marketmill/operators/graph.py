"""Chain resolution, connected components and BFS on edge lists of ``source`` and ``target``.

Every iteration is materialized to shared storage, so query plans stay short and a lost executor
costs at most one iteration. The edges of high-degree nodes are spread across tasks.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from marketmill.operators.joins import salted_join
from marketmill.runtime import materialize, materialize_and_count

log = logging.getLogger(__name__)

# Prune the edges into recently visited nodes once those outnumber the frontier by this factor.
_PRUNING_RATIO = 24
# A frontier of at most this many nodes is pushed down to the edge scan as an IN filter.
_MAX_LISTED_NODES = 512
# Maximum number of BFS levels unioned in a single query plan.
_MAX_GATHERED_LEVELS = 64


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each source to the terminal node of its chain, given one outgoing link per source.

    Returns ``source``, the terminal node as ``target``, and ``n_hops``; the last two are null if
    the chain leads into a cycle. Pointer jumping doubles the distance covered in each iteration.
    The first iteration reads ``links`` more than once, so it should be cheap to compute.
    """
    state = links.selectExpr("source", "target", "1L AS n_hops", "false AS is_end")
    n_unresolved = None
    while n_unresolved != 0:
        next_links = state.toDF("target", "next_target", "next_hops", "next_is_end")
        jumped = salted_join(
            state.filter("NOT is_end"), next_links, "target", "left"
        ).selectExpr(
            "source",
            "coalesce(next_target, target) AS target",
            "n_hops + zeroifnull(next_hops) AS n_hops",
            "coalesce(next_is_end, true) AS is_end",
        )
        prev_n_unresolved = n_unresolved
        state, n_unresolved = materialize_and_count(
            jumped.union(state.filter("is_end")), ~col("is_end")
        )
        if n_unresolved == prev_n_unresolved:
            # Each iteration resolves the shortest remaining chain, so only cycles are left.
            break
    result_cols = (
        when(col("is_end"), col(name)).alias(name) for name in ("target", "n_hops")
    )
    return state.select("source", *result_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting that node itself.

    Each iteration contracts every node into its smallest neighbour and drops self-loops. Any two
    iterations at least halve the node count, regardless of path length.
    """

    def normalize_edges(df: DataFrame) -> DataFrame:
        endpoints = (greatest("source", "target"), least("source", "target"))
        return df.filter("source != target").select(*endpoints).toDF("source", "target")

    def relabel(df: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
        joined = salted_join(
            df, mapping.toDF(endpoint, "merged_into"), endpoint, "left"
        )
        return joined.withColumn(endpoint, coalesce("merged_into", endpoint)).select(
            "source", "target"
        )

    remaining, n_edges = materialize_and_count(normalize_edges(edges))
    mappings = []
    while n_edges:
        log.info("Merging components along %d edges", n_edges)
        min_neighbours = remaining.groupBy("source").agg(
            F.min("target").alias("target")
        )
        mapping = resolve_chains(min_neighbours).drop("n_hops")
        mappings.append(mapping)
        contracted = relabel(relabel(remaining, "source", mapping), "target", mapping)
        remaining, n_edges = materialize_and_count(
            normalize_edges(contracted).distinct()
        )

    labels = mappings.pop() if mappings else remaining
    for prev_mapping in reversed(mappings):
        labels = materialize(relabel(prev_mapping, "target", labels).union(labels))
    return labels.toDF("node", "component")


def breadth_first_search(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its minimum ``depth``.

    ``parent`` is the node's smallest predecessor in the previous level. Edges are stored sorted by
    source, so a small frontier reads only the row groups holding its outgoing edges. Once the
    frontier shrinks, edges into visited nodes are pruned, which removes those nodes from later
    anti joins. A long tail of small levels is therefore cheap, regardless of graph size.

    The result is a single materialized table. Given a union of the levels, Spark would run a
    caller's join once per level, and run all of those joins in every task.
    """
    edges = _by_source(edges)
    null_parent = lit(None).cast(start_nodes.schema[0].dataType)
    level = start_nodes.toDF("node").select(
        "node", lit(0).alias("depth"), null_parent.alias("parent")
    )
    frontier, n_frontier = materialize_and_count(level.distinct())
    # Track only recently visited nodes; the edges into earlier levels have been pruned.
    levels = [frontier]
    visited = frontier
    n_visited = n_frontier
    while n_frontier:
        log.info("Reached %d nodes at depth %d", n_frontier, len(levels) - 1)
        level = (
            _get_outgoing_edges(
                edges, frontier.select(col("node").alias("source")), n_frontier
            )
            .groupBy(col("target").alias("node"))
            .agg(lit(len(levels)).alias("depth"), F.min("source").alias("parent"))
            .join(visited, "node", "left_anti")
        )
        frontier, n_frontier = materialize_and_count(level)
        levels.append(frontier)
        if 0 < _PRUNING_RATIO * n_frontier < n_visited:
            visited_targets = visited.select(col("node").alias("target"))
            edges = _by_source(
                salted_join(edges, visited_targets, "target", "left_anti")
            )
            visited, n_visited = frontier, n_frontier
        else:
            visited = visited.union(frontier)
            n_visited = n_visited + n_frontier
    return _union_tables(levels)


def _union_tables(tables: list[DataFrame]) -> DataFrame:
    while len(tables) > 1:
        starts = range(0, len(tables), _MAX_GATHERED_LEVELS)
        batches = [tables[start : start + _MAX_GATHERED_LEVELS] for start in starts]
        tables = [materialize(reduce(DataFrame.union, batch)) for batch in batches]
    return tables[0]


def _by_source(edges: DataFrame) -> DataFrame:
    return materialize(edges.select("source", "target").orderBy("source", "target"))


def _get_outgoing_edges(
    edges: DataFrame, sources: DataFrame, n_sources: int
) -> DataFrame:
    if n_sources > _MAX_LISTED_NODES:
        return salted_join(edges, sources, "source", "left_semi")
    return edges.filter(col("source").isin([source for (source,) in sources.collect()]))
