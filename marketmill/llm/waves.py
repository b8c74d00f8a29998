"""Merge top-k results across many partitions without fetching k results from each one.

If every partition returned a full top k for every query, intermediate results would grow with
queries times partitions. Instead, partitions are searched in waves that grow eightfold. After each
wave, a query's kth score becomes its lower bound, and later partitions return only results that
meet it. Nothing below the bound can be in the top k, so the result is exact while needing only a
small multiple of k candidates per query and wave.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from marketmill.runtime import materialize

WAVE_GROWTH_FACTOR = 8


def rank_top_k(candidates: DataFrame, query_keys: Sequence[str], k: int) -> DataFrame:
    """Return each query's top ``k`` by ``score``, with a ``rank``. Lower ``vec_id`` wins ties."""
    rank_window = Window.partitionBy(*query_keys).orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def search_top_k_in_waves(
    search: Callable[[range, DataFrame | None], DataFrame],
    query_keys: Sequence[str],
    k: int,
    n_parts: int,
    n_first: int,
) -> DataFrame:
    """Return :func:`rank_top_k` over all partitions, searching ``n_first`` in the first wave.

    ``search`` receives the wave's partitions and, from the second wave on, the minimum score
    (``floor``) of each query that already has ``k`` results.
    """
    partitions = range(min(n_first, n_parts))
    top_k = rank_top_k(search(partitions, None), query_keys, k)
    while partitions.stop < n_parts:
        partitions = range(
            partitions.stop, min(WAVE_GROWTH_FACTOR * partitions.stop, n_parts)
        )
        top_k = materialize(top_k)
        min_scores = top_k.filter(col("rank") == k).select(
            *query_keys, col("score").alias("floor")
        )
        top_k = rank_top_k(
            top_k.drop("rank").unionByName(search(partitions, min_scores)),
            query_keys,
            k,
        )
    return top_k
