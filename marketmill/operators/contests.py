"""Resolve conflicting claims to keys, where a claimant acquires all of its keys or none.

Claimants are processed in order, and one loses if an earlier winner holds any of its keys. An
outcome can therefore depend on an arbitrarily long chain that must be resolved sequentially, so the
problem is first reduced and then partitioned:

1. Keys with identical sets of claimants are deduplicated into a single conflict.
2. Claimants that rank first in all their conflicts win, and their competitors lose. This takes a
   few joins and resolves hot keys.
3. The remaining claims split into connected components, each resolved in one pass with a hash set.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, coalesce, col, count, lit, xxhash64

from marketmill.operators.graph import connected_components
from marketmill.operators.joins import salted_join
from marketmill.runtime import (
    materialize,
    register_pickle_by_value,
    get_small_group_rows,
)

register_pickle_by_value(__name__)

log = logging.getLogger(__name__)

LOSERS_PER_BATCH = 2**16


def find_conflicting_claims(claims: DataFrame) -> DataFrame:
    """Return the claims to one representative key per conflict.

    ``claims`` must be materialized and hold distinct ``key`` and ``claimant`` pairs. Each result
    row includes the ``first`` and ``last`` claimant of its key. Two keys count as the same conflict
    if they match on these, on their claimant count and on a 128-bit digest of their claimants.
    """
    digests = (bit_xor(xxhash64(lit(seed), "claimant")) for seed in range(2))
    key_stats = claims.groupBy("key").agg(
        F.min("claimant").alias("first"),
        F.max("claimant").alias("last"),
        array(count("*"), *digests).alias("digest"),
    )
    conflicts = key_stats.filter("key IS NOT NULL AND first < last").groupBy(
        "first", "last", "digest"
    )
    return salted_join(
        claims, conflicts.agg(F.min("key").alias("key")).drop("digest"), "key"
    )


def find_losing_claimants(claims: DataFrame, max_claims: int) -> DataFrame:
    """Return each losing ``claimant``.

    ``claims`` is the output of :func:`find_conflicting_claims`, with at most ``max_claims`` rows.
    """
    if max_claims <= get_small_group_rows(claims.sparkSession):
        return _swept(claims.withColumn("group", lit(0)).repartition(1))

    log.info("Settling %d claims to contested keys", max_claims)
    claims = materialize(claims)
    first_claims = claims.groupBy("key").agg(F.min("claimant").alias("claimant"))
    outranked = (
        claims.join(first_claims, ["key", "claimant"], "left_anti")
        .select("claimant")
        .distinct()
    )
    winning_claims = materialize(
        first_claims.join(outranked, "claimant", "left_anti").toDF("winner", "key")
    )
    losing_claims = salted_join(claims, winning_claims, "key").filter(
        "claimant != winner"
    )
    known_losers = materialize(losing_claims.select("claimant").distinct())

    remaining = materialize(salted_join(claims, known_losers, "claimant", "left_anti"))
    edges = remaining.select(
        col("claimant").alias("source"), col("first").alias("target")
    )
    components = connected_components(edges.distinct()).toDF("claimant", "group")
    grouped = salted_join(remaining, components, "claimant", "left")
    grouped = grouped.withColumn("group", coalesce("group", "claimant"))
    return known_losers.union(_swept(grouped.repartition("group")))


def _swept(claims: DataFrame) -> DataFrame:
    """Return the losing claimants. Each ``group`` must be contained in a single partition."""
    sorted_claims = claims.sortWithinPartitions("group", "claimant").select(
        "claimant", "key", "last"
    )
    return sorted_claims.mapInArrow(
        _sweep_batches, sorted_claims.select("claimant").schema.toNullable()
    )


def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    rows = (
        zip(*batch.to_pydict().values())
        for batch in itertools.chain([first_batch], batches)
    )
    losers = sweep_claims(itertools.chain.from_iterable(rows))
    while loser_batch := list(itertools.islice(losers, LOSERS_PER_BATCH)):
        yield pa.record_batch(
            {"claimant": pa.array(loser_batch, first_batch["claimant"].type)}
        )


def sweep_claims(claims: Iterable[tuple]) -> Iterator:
    """Yield the losing claimants from ``(claimant, key, last_claimant)`` tuples in claimant order.

    Only held keys that still have pending claims are tracked, so a chain takes constant memory.
    """
    held_keys = set()
    for claimant, own_claims in itertools.groupby(claims, itemgetter(0)):
        pending_keys, has_lost = [], False
        for _, key, last_claimant in own_claims:
            has_lost |= key in held_keys
            if last_claimant == claimant:
                held_keys.discard(key)
            else:
                pending_keys.append(key)
        if has_lost:
            yield claimant
        else:
            held_keys.update(pending_keys)
