"""A table with a primary key constraint that commits or rejects each batch atomically."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    when,
)

from marketmill.operators import contests
from marketmill.operators.joins import salted_join
from marketmill.runtime import run_concurrently, materialize, materialize_and_count
from marketmill.sources.indexed import IndexedTable

BATCH_COLUMN = "batch_no"
COMMITTED = "committed"
# In priority order: a rejected batch's status is the first reason that applies.
REJECTION_REASONS = ("null_key", "too_long", "repeated_key", "existing_key")


@dataclass(frozen=True)
class BatchValidationResult:
    """The ``status`` per ``batch_no`` (``batches``) and the per-key check results (``claims``)."""

    batches: DataFrame
    claims: DataFrame
    key: str

    def committed(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows of committed batches."""
        committed_batches = self.batches.filter(col("status") == COMMITTED)
        return salted_join(df, committed_batches, BATCH_COLUMN, "left_semi")

    def refused_keys(self) -> DataFrame:
        """Return the distinct non-null keys in rejected batches."""
        rejected_batches = self.batches.filter(col("status") != COMMITTED)
        keys = salted_join(
            self.claims, rejected_batches, BATCH_COLUMN, "left_semi"
        ).select(self.key)
        return keys.dropna().distinct()

    def offenders(self) -> DataFrame:
        """Return the batch, key and ``reason`` of each key constraint violation."""
        committed_keys = self.committed(self.claims).select(
            self.key, col(BATCH_COLUMN).alias("holder")
        )
        conflict_code = when(
            col("holder") < col(BATCH_COLUMN), len(REJECTION_REASONS) - 1
        )
        reason = _rejection_reason(coalesce("refusal", conflict_code)).alias("reason")
        validated_df = self.claims.join(committed_keys, self.key, "left").select(
            BATCH_COLUMN, self.key, reason
        )
        return validated_df.filter(isnotnull("reason"))


def _rejection_reason(index: Column) -> Column:
    return get(lit(list(REJECTION_REASONS)), index)


def validate_batches(
    incoming_df: DataFrame, key: str, max_key_length: int, stored_df: DataFrame
) -> BatchValidationResult:
    """Determine which batches commit when applied in ``batch_no`` order.

    All batches are validated together. When otherwise valid batches conflict on a key, the
    earliest committed batch takes precedence, so a rejected batch never blocks a later one.
    """
    existing_keys = stored_df.select(key, lit(True).alias("is_taken"))
    claims = (
        incoming_df.groupBy(key, BATCH_COLUMN).count().join(existing_keys, key, "left")
    )
    violations = (
        isnull(key),
        length(key) > max_key_length,
        col("count") > 1,
        col("is_taken"),
    )
    reason_code = coalesce(
        *(when(is_violated, index) for index, is_violated in enumerate(violations))
    )
    claims = materialize(claims.select(key, BATCH_COLUMN, reason_code.alias("refusal")))

    key_claims = claims.select(key, BATCH_COLUMN).toDF("key", "claimant")
    batch_reasons, (conflicts, n_conflicts) = run_concurrently(
        incoming_df.sparkSession,
        lambda: materialize(
            claims.groupBy(BATCH_COLUMN).agg(F.min("refusal").alias("refusal"))
        ),
        lambda: materialize_and_count(contests.find_conflicting_claims(key_claims)),
    )
    valid_batches = batch_reasons.filter(isnull("refusal")).select(
        col(BATCH_COLUMN).alias("claimant")
    )
    rejected_batches = contests.find_losing_claimants(
        salted_join(conflicts, valid_batches, "claimant", "left_semi"), n_conflicts
    )
    conflict_reasons = rejected_batches.withColumn(
        "refusal", lit(len(REJECTION_REASONS) - 1)
    )
    status = coalesce(_rejection_reason(F.min("refusal")), lit(COMMITTED)).alias(
        "status"
    )
    return BatchValidationResult(
        materialize(
            batch_reasons.union(conflict_reasons).groupBy(BATCH_COLUMN).agg(status)
        ),
        claims,
        key,
    )


@dataclass(frozen=True)
class KeyedTable(IndexedTable):
    """An indexed table that enforces primary key constraints on each batch before inserting it."""

    max_key_length: int

    def admit(self, incoming_df: DataFrame) -> BatchValidationResult:
        """Determine which incoming batches satisfy the key constraints when applied in order."""
        return validate_batches(
            incoming_df, self.key, self.max_key_length, self.fetch(incoming_df)
        )

    def append(
        self, incoming_df: DataFrame, validation: BatchValidationResult | None = None
    ) -> None:
        """Commit the batches that pass validation by :meth:`admit`.

        Safe to retry after a failure: batches that are already stored are rejected because their
        keys exist.
        """
        self.insert((validation or self.admit(incoming_df)).committed(incoming_df))
