"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard.

Identical vectors are deduplicated into one node. Nodes are clustered into cells by direction, and
large cells are hash-partitioned by id into shards, so duplicates and dense clusters cause no skew.
A query probes the shards of its nearest cells in :mod:`~marketmill.llm.waves`, nearest first.

The number of cells to probe and the beam width both depend on the data, so they are calibrated
against the exact neighbours of a sample of queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    isnotnull,
    lit,
    percentile,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from marketmill.functions.arrays import constant_array
from marketmill.llm.cells import CoarseQuantizer, to_matrix, l2_normalize
from marketmill.llm.frames import all_finite
from marketmill.llm.hnsw import NO_NODE, HnswGraph
from marketmill.llm.waves import search_top_k_in_waves, rank_top_k
from marketmill.operators.joins import salted_join
from marketmill.runtime import materialize, get_shuffle_partitions

log = logging.getLogger(__name__)

INDEX_SCHEMA = (
    "dimension int, cell long, shard int, node int, vec_id long, embedding array<double>,"
    " neighbours array<int>"
)
# Query sample sizes for calibrating the number of probed cells and each task's beam width.
CALIBRATION_QUERIES = 256
CALIBRATION_QUERIES_PER_TASK = 48
INITIAL_BEAM_WIDTH = 64
# Beam recall is measured on as many neighbours as can still enter the top k, but at least this many.
MIN_EVALUATED_NODES = 5
# Magnitudes are clipped to within this factor of their median so that float32 is sufficient.
MAGNITUDE_RANGE = 1e12

_QUERIES_PER_BATCH = 256
_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Per-shard HNSW graphs in an :data:`INDEX_SCHEMA` DataFrame, with their coarse quantizer.

    ``nodes`` has one row per distinct vector, keyed by its smallest id. For duplicated vectors,
    ``copies`` maps that ``vec_id`` to the ``copy_id`` of every row with the vector. A node's
    ``neighbours`` is a flat array with ``2 * n_links`` slots for the bottom layer, followed by
    ``n_links`` for each higher layer it belongs to. Shard ids are consecutive across cells.
    """

    nodes: DataFrame
    copies: DataFrame
    cells: CoarseQuantizer
    rows_per_cell: np.ndarray
    shards_per_cell: np.ndarray
    n_links: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.96,
        block_rows: int = 20_000,
    ) -> DataFrame:
        """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` is validated like the input to :func:`build_index`. Each query is compared with
        vectors of the same dimension, excluding the row with its own id. If there are fewer than
        ``k``, all are returned. Scores are double-precision inner products of the original vectors,
        with ties broken by the smaller id.

        The recall loss allowed by ``target_recall`` is split evenly between cell selection and graph
        search. At 1 the search is exhaustive and exact. Tasks get up to about ``block_rows`` queries.
        """
        if k < 1 or not 0 < target_recall <= 1:
            raise ValueError(
                "k must be at least 1, and the recall above 0 and at most 1"
            )
        queries = _prepare_valid_vectors(queries)
        stage_recall = (1 + target_recall) / 2
        n_probes = len(self.cells)
        # Fetch k + 1 nodes, since one of them may contain only the query's own row.
        if stage_recall < 1 and len(self.cells.centroids) > 1:
            n_probes = self._n_cells_holding(stage_recall, queries, k + 1)
        route = self.cells.nearest(n_probes, self.rows_per_cell, min_rows=k + 1)
        routed_queries = materialize(queries.withColumn("route", route))
        max_probes = routed_queries.agg(F.max(size("route"))).first()[0] or 1
        search_wave = partial(
            self._search_cells, routed_queries, k + 1, stage_recall, block_rows
        )
        nodes = search_top_k_in_waves(
            search_wave, ["query_id"], k + 1, max_probes, n_first=1
        )
        hits = self._with_copies(materialize(nodes), k + 1).filter("vec_id != query_id")
        return rank_top_k(hits, ["query_id"], k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def recall(
        self, queries: DataFrame, k: int, target_recall: float = 0.96
    ) -> float | None:
        """Return recall@k against an exact search, or None if there are no true neighbours."""
        approximate = self.search(queries, k, target_recall).selectExpr(
            "query_id", "vec_id", "1 AS n"
        )
        exact = self.search(queries, k, target_recall=1)
        joined = exact.join(approximate, ["query_id", "vec_id"], "left")
        return joined.agg(avg(zeroifnull("n"))).first()[0]

    def _n_cells_holding(self, stage_recall: float, queries: DataFrame, k: int) -> int:
        """Estimate how many of its nearest cells a query must probe to reach ``stage_recall``."""
        sample = queries.orderBy(xxhash64("vec_id")).limit(CALIBRATION_QUERIES)
        routed_sample = materialize(
            sample.withColumn("route", self.cells.nearest(len(self.cells)))
        )
        hits = self._search_cells(
            routed_sample, k, 1, CALIBRATION_QUERIES, range(len(self.cells)), None
        )
        exact = materialize(rank_top_k(hits, ["query_id"], k))
        routes = routed_sample.select(col("vec_id").alias("query_id"), "route")
        neighbour_cells = self.nodes.join(exact, "vec_id").join(routes, "query_id")
        cell_rank = array_position("route", col("cell"))
        n_probes = math.ceil(
            neighbour_cells.agg(percentile(cell_rank, stage_recall)).first()[0]
            or len(self.cells)
        )
        log.info("Queries visit %d of %d cells", n_probes, len(self.cells.centroids))
        return n_probes

    def _search_cells(
        self,
        routed_queries: DataFrame,
        k: int,
        stage_recall: float,
        block_rows: int,
        positions: range,
        min_scores: DataFrame | None,
    ) -> DataFrame:
        """Probe the cells at ``positions`` of each query's route for hits meeting its min score."""
        cell = explode(F.slice("route", positions.start + 1, len(positions)))
        if min_scores is None:
            queries = routed_queries.withColumn("floor", lit(-math.inf))
        else:
            queries = routed_queries.join(
                min_scores.toDF("vec_id", "floor"), "vec_id", "left"
            )
            queries = queries.fillna(-math.inf, "floor")
        # Only shards in heavily queried cells are replicated across multiple tasks.
        blocks_per_cell = -(
            -_count_per_cell(routed_queries.select(cell), self.cells) // block_rows
        )
        n_blocks = _lookup_by_cell(blocks_per_cell)
        n_shards = _lookup_by_cell(self.shards_per_cell)
        first_shard = _lookup_by_cell(_start_offsets(self.shards_per_cell))
        tasks_per_cell = blocks_per_cell * self.shards_per_cell

        def partition_by_task(df: DataFrame) -> DataFrame:
            task_offset = (col("shard") - first_shard) * n_blocks + col("block")
            with_task = df.withColumn(
                "task", _lookup_by_cell(_start_offsets(tasks_per_cell)) + task_offset
            )
            return _repartition_round_robin(with_task, "task", tasks_per_cell.sum())

        probes = queries.withColumn("cell", cell).drop("route")
        query_blocks = probes.withColumn(
            "block", _hash_partition_id(n_blocks, salt="block")
        )
        query_blocks = query_blocks.withColumn(
            "shard", _explode_range(n_shards, first_shard)
        )
        replicated_nodes = self.nodes.withColumn("block", _explode_range(n_blocks))
        n_links = self.n_links
        return (
            partition_by_task(query_blocks)
            .groupBy("task", "dimension")
            .cogroup(partition_by_task(replicated_nodes).groupBy("task", "dimension"))
            .applyInArrow(
                lambda block, nodes: _search_shard(
                    block, nodes, n_links, k, stage_recall
                ),
                "query_id long, vec_id long, score double",
            )
        )

    def _with_copies(self, nodes: DataFrame, k: int) -> DataFrame:
        """Expand each node to its original rows. Only the ``k`` smallest ids can make the top k."""
        row_number = F.row_number().over(
            Window.partitionBy("vec_id").orderBy("copy_id")
        )
        top_copies = self.copies.withColumn("place", row_number).filter(
            col("place") <= k
        )
        ids_by_node = top_copies.groupBy("vec_id").agg(
            collect_list("copy_id").alias("ids")
        )
        hits = salted_join(nodes, materialize(ids_by_node), "vec_id", "left")
        ids = explode(coalesce("ids", array("vec_id")))
        return hits.select("query_id", ids.alias("vec_id"), "score")


def build_index(
    vectors: DataFrame,
    shard_rows: int = 4000,
    n_links: int = 16,
    beam_width: int = 48,
    max_sample_values: int = 2**24,
) -> VectorIndex:
    """Build a vector index from ``vec_id`` and ``embedding``; other columns are ignored.

    A row is dropped if its id or vector is null, or if the vector is empty, all zeros, or has a
    null or non-finite component. Duplicate ids are resolved by keeping the lexicographically
    smallest vector. Empty input returns an empty index.

    Each shard holds up to about ``shard_rows`` nodes. The quantizer is fitted on a sample of 64
    vectors per cell, capped at ``max_sample_values`` components; past that cap, cells grow larger.
    """
    if n_links < 2 or min(shard_rows, beam_width) < 1:
        raise ValueError("a node needs two links, a shard a row and a beam a node")
    vectors = _prepare_valid_vectors(vectors)
    quantizer = CoarseQuantizer.fit(
        vectors, math.ceil(shard_rows / 2), max_sample_values
    )
    deduplicated = vectors.groupBy("embedding", "dimension").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n_rows")
    )
    clustered = materialize(deduplicated.withColumn("cell", quantizer.nearest(1)[0]))
    rows = vectors.select(col("vec_id").alias("copy_id"), "embedding")
    duplicates = materialize(
        clustered.filter("n_rows > 1").select("embedding", "vec_id")
    )
    copies = materialize(salted_join(rows, duplicates, "embedding").drop("embedding"))
    rows_per_cell = _count_per_cell(clustered.select("cell"), quantizer)
    shards_per_cell = -(-rows_per_cell // shard_rows)

    shard_offset = _hash_partition_id(_lookup_by_cell(shards_per_cell), salt="shard")
    sharded = clustered.withColumn(
        "shard", _lookup_by_cell(_start_offsets(shards_per_cell)) + shard_offset
    )
    nodes = (
        _repartition_round_robin(sharded, "shard", shards_per_cell.sum())
        .groupBy("shard", "dimension")
        .applyInArrow(
            lambda table: _build_shard(table, n_links, beam_width), INDEX_SCHEMA
        )
    )
    return VectorIndex(
        materialize(nodes), copies, quantizer, rows_per_cell, shards_per_cell, n_links
    )


def _prepare_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Materialize one valid ``embedding`` per ``vec_id``, with its ``dimension``."""
    is_nonzero = (array_max("embedding") != 0) | (array_min("embedding") != 0)
    valid_rows = vectors.filter(
        isnotnull("vec_id") & all_finite(col("embedding")) & is_nonzero
    )
    grouped = valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id"))
    deduplicated = grouped.agg(F.min("embedding").alias("embedding"))
    return materialize(deduplicated.withColumn("dimension", size("embedding")))


def _count_per_cell(cell_ids: DataFrame, quantizer: CoarseQuantizer) -> np.ndarray:
    counts = dict(cell_ids.groupBy(cell_ids[0]).count().collect())
    return np.array([counts.get(cell, 0) for cell in range(len(quantizer))])


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _lookup_by_cell(values: np.ndarray) -> Column:
    return get(constant_array(values.tolist(), "int"), col("cell").cast("int"))


def _hash_partition_id(n_partitions: Column, salt: str) -> Column:
    return pmod(xxhash64(lit(salt), "vec_id"), n_partitions).cast("int")


def _explode_range(count: Column, start: Column | int = 0) -> Column:
    return explode(when(count > 0, sequence(lit(start), start + count - 1)))


def _repartition_round_robin(
    df: DataFrame, partition_col: str, n_partitions: int
) -> DataFrame:
    """Assign partition ids to tasks round-robin; Spark would otherwise coalesce them by size."""
    spark = df.sparkSession
    max_tasks = max(
        4 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    return df.repartitionById(int(np.clip(n_partitions, 1, max_tasks)), partition_col)


def _rescale_to_float32(vectors: np.ndarray) -> np.ndarray:
    """Convert vectors to float32, rescaled so that products neither overflow nor underflow."""
    magnitudes = np.abs(vectors).max(axis=1, keepdims=True)
    log_magnitudes = np.log(magnitudes)
    log_limit = math.log(MAGNITUDE_RANGE)
    scales = np.exp(
        np.clip(log_magnitudes - np.median(log_magnitudes), -log_limit, log_limit)
    )
    return (vectors / magnitudes * scales).astype(np.float32)


def _group_by_node(values: np.ndarray, nodes: np.ndarray) -> pa.ListArray:
    offsets = np.cumsum([0, *np.bincount(nodes)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, values[np.argsort(nodes, kind="stable")])


def _build_shard(table: pa.Table, n_links: int, beam_width: int) -> pa.Table:
    table = table.sort_by("vec_id").take(
        np.random.default_rng(0).permutation(len(table))
    )
    vectors = to_matrix(table["embedding"])
    layers = HnswGraph.build(_rescale_to_float32(vectors), n_links, beam_width).layers

    slots = np.concatenate([layer.ravel() for layer in layers])
    slot_to_node = np.concatenate(
        [np.indices(layer.shape)[0].ravel() for layer in layers]
    )
    n_nodes, dimension = vectors.shape
    return pa.table(
        {
            "dimension": pa.repeat(table["dimension"][0], n_nodes),
            "cell": pa.repeat(table["cell"][0], n_nodes),
            "shard": pa.repeat(table["shard"][0], n_nodes),
            "node": np.arange(n_nodes, dtype=np.int32),
            "vec_id": table["vec_id"],
            "embedding": _group_by_node(
                vectors.ravel(), np.arange(n_nodes).repeat(dimension)
            ),
            "neighbours": _group_by_node(slots, slot_to_node),
        }
    )


def _unpack_layers(neighbours: pa.ChunkedArray, n_links: int) -> list[np.ndarray]:
    """Split the nodes' flat neighbour arrays into one adjacency array per layer."""
    slots = pc.list_flatten(neighbours).to_numpy()
    lengths = pc.list_value_length(neighbours).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    layer_bounds = [0, *range(2 * n_links, lengths[0] + 1, n_links)]
    return [
        slots[offsets[lengths > low, None] + np.arange(low, high)]
        for low, high in zip(layer_bounds, layer_bounds[1:])
    ]


def _search_shard(
    block: pa.Table, nodes: pa.Table, n_links: int, k: int, stage_recall: float
) -> pa.Table:
    if not len(block) or not len(nodes):
        return _HIT_SCHEMA.empty_table()
    block = block.sort_by("vec_id")
    shard = _Shard(nodes.sort_by("node"), n_links)
    queries = to_matrix(block["embedding"])
    min_scores = block["floor"].to_numpy()
    k = min(k, len(nodes))
    beam_width = shard.beam_finding(stage_recall, queries, min_scores, k)
    query_idx, node_idx, scores = shard.nearest(queries, min_scores, k, beam_width)
    return pa.table(
        [block["vec_id"].take(query_idx), shard.ids[node_idx], scores], _HIT_SCHEMA
    )


class _Shard:
    """One shard's HNSW graph. Falls back to brute force when the beam covers all nodes."""

    def __init__(self, nodes: pa.Table, n_links: int):
        self.ids = nodes["vec_id"].to_numpy()
        self.vectors = to_matrix(nodes["embedding"])
        self.graph = HnswGraph(
            _rescale_to_float32(self.vectors),
            _unpack_layers(nodes["neighbours"], n_links),
        )

    def beam_finding(
        self, stage_recall: float, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> int:
        """Return a beam width, increased until it reaches ``stage_recall`` on a query sample."""
        n_nodes = len(self.ids)
        step = math.ceil(len(queries) / CALIBRATION_QUERIES_PER_TASK)
        if stage_recall == 1:
            return n_nodes
        sample = queries[::step]
        no_min_scores = np.full(len(min_scores[::step]), -np.inf)
        hit_counts = np.bincount(
            self.nearest(sample, min_scores[::step], k, n_nodes)[0]
        )
        eval_k = min(hit_counts.max(initial=MIN_EVALUATED_NODES), k)

        def find_hit_keys(beam_width: int) -> np.ndarray:
            query_idx, node_idx, _ = self.nearest(
                sample, no_min_scores, eval_k, beam_width
            )
            return query_idx * n_nodes + node_idx

        exact, beam_width = find_hit_keys(n_nodes), max(INITIAL_BEAM_WIDTH, k)
        while beam_width < n_nodes and np.isin(
            exact, find_hit_keys(beam_width)
        ).sum() < stage_recall * len(exact):
            beam_width += beam_width // 2
        return beam_width

    def nearest(
        self, queries: np.ndarray, min_scores: np.ndarray, k: int, beam_width: int
    ) -> list[np.ndarray]:
        """Return query indices, nodes and scores of the top ``k`` hits that meet ``min_scores``."""
        batch_results = []
        for start, nodes, scores in self._scored(queries, beam_width):
            kth_scores = np.partition(scores, -k, axis=1)[:, -k]
            thresholds = np.fmax(kth_scores, min_scores[start : start + len(nodes)])
            is_hit = (scores >= thresholds[:, None]) & (nodes != NO_NODE)
            query_idx = start + is_hit.nonzero()[0]
            nodes = nodes[is_hit]
            scores = scores[is_hit]
            order = np.lexsort((self.ids[nodes], -scores, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < k
            ]
            batch_results.append((query_idx[top_k], nodes[top_k], scores[top_k]))
        return list(map(np.concatenate, zip(*batch_results)))

    def _scored(self, queries: np.ndarray, beam_width: int) -> Iterator[tuple]:
        """Yield the start offset, candidate nodes and exact scores for each batch of queries."""
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            if beam_width < len(self.ids):
                nodes = self.graph.search(l2_normalize(batch), beam_width)
                scores = np.array(
                    [
                        self.vectors[node_idx] @ query
                        for node_idx, query in zip(nodes, batch)
                    ]
                )
                yield start, nodes, np.where(nodes == NO_NODE, -np.inf, scores)
            else:
                scores = batch @ self.vectors.T
                yield start, np.broadcast_to(
                    np.arange(len(self.ids)), scores.shape
                ), scores
