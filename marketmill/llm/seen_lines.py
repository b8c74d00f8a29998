"""An LSM-style store of previously seen line hashes, organized as levels of sorted runs.

A run is a directory of Parquet files bucketed and sorted by hash. Each batch is checked against
the runs with a sort-merge anti-join, and the remaining rows become a level-0 run. Once a level has
``fan_in`` runs, they are compacted into one run at the next level. After n batches there are about
log n runs, and each hash has been rewritten about log n times. All runs use the same bucketing, so
the anti-join only shuffles the incoming batch.

An entry records either the document that owns a line or a count of documents that repeat it.
Identical entries are counted once, so replaying a batch after an interruption is idempotent.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from marketmill import filesystem
from marketmill.runtime import scratch_folder, get_shuffle_partitions
from marketmill.sources.bucketed import BucketLayout

LINE_HASH_COLUMN = "line_hash"
LINE_OWNER_SCHEMA = f"{LINE_HASH_COLUMN} binary, doc_id bigint"


@dataclass(frozen=True)
class SeenLineStore:
    """Sorted runs of line hashes stored under ``path``. Concurrent writers are not supported.

    Each run is named after the batch range it covers and is only published under that name once
    fully written. A later application that opens the path with the same ``n_buckets`` therefore
    resumes where this one finished or was interrupted. Runs superseded by compaction are never
    read again and may be deleted.
    """

    spark: SparkSession
    path: str
    n_buckets: int
    fan_in: int = 3

    def __post_init__(self):
        if self.fan_in < 2:
            raise ValueError("a compaction merges at least two runs")
        if set(filesystem.list_matching_names(self.spark, self.path, "buckets-*")) - {
            self._layout
        }:
            raise ValueError(
                f"the runs in {self.path} do not have {self.n_buckets} buckets"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> SeenLineStore:
        """Create an empty temporary store for use within the current application."""
        return cls(spark, scratch_folder(spark), get_shuffle_partitions(spark))

    def runs(self) -> list[range]:
        """Return the batch range of each run not superseded by compaction, oldest first."""
        names = filesystem.list_matching_names(
            self.spark, self.path, f"{self._layout}/run-*"
        )
        run_bounds = sorted(tuple(map(int, name.split("-")[1:])) for name in names)
        max_stop_by_start = dict(run_bounds)
        runs = []
        start = 0
        while start in max_stop_by_start:
            runs.append(range(start, max_stop_by_start[start]))
            start = runs[-1].stop
        return runs

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Store and return the rows whose line is not already owned by another document.

        The batch must have one row per ``line_hash``, with the ``doc_id`` of its candidate owner.
        """
        runs = self._compacted(self.runs())
        unseen_df = batch_df.repartition(self.n_buckets, LINE_HASH_COLUMN)
        has_other_owner = [
            col(LINE_HASH_COLUMN) == col("held"),
            ~col("doc_id").eqNullSafe(col("holder")),
        ]
        for run in runs:
            owners_df = (
                self._read(run)
                .filter("n_repeats = 0")
                .drop("n_repeats")
                .toDF("held", "holder")
            )
            unseen_df = unseen_df.join(
                owners_df.hint("merge"), has_other_owner, "left_anti"
            )
        return self._append(runs, unseen_df.withColumn("n_repeats", expr("0L"))).drop(
            "n_repeats"
        )

    def count_repeats(self, duplicates_df: DataFrame) -> DataFrame:
        """Record counts from distinct (``line_hash``, ``doc_id``) pairs rejected as duplicates.

        Returns each of these lines with its cumulative ``n_repeats``, including earlier calls.
        """
        runs = self._compacted(self.runs())
        agg_exprs = F.max("doc_id").alias("doc_id"), count("*").alias("n_repeats")
        counts_df = self._append(
            runs, duplicates_df.groupBy(LINE_HASH_COLUMN).agg(*agg_exprs)
        )
        stored_counts = (self._read(run).filter("n_repeats > 0") for run in runs)
        prior_counts = (
            df.join(counts_df.hint("merge"), LINE_HASH_COLUMN, "left_semi")
            for df in stored_counts
        )
        counts_by_line = (
            reduce(DataFrame.union, prior_counts, counts_df)
            .distinct()
            .groupBy(LINE_HASH_COLUMN)
        )
        return counts_by_line.agg(F.sum("n_repeats").alias("n_repeats"))

    def _append(self, runs: list[range], entries_df: DataFrame) -> DataFrame:
        n_batches = runs[-1].stop if runs else 0
        return self._read(self._write(entries_df, range(n_batches, n_batches + 1)))

    def _compacted(self, runs: list[range]) -> list[range]:
        """Compact the newest ``fan_in`` runs repeatedly while they are on the same level."""
        while len(runs) >= self.fan_in and len(runs[-self.fan_in]) <= len(runs[-1]):
            older_runs = runs[: -self.fan_in]
            level_runs = runs[-self.fan_in :]
            merged_df = reduce(DataFrame.union, map(self._read, level_runs))
            runs = [
                *older_runs,
                self._write(merged_df, range(level_runs[0].start, level_runs[-1].stop)),
            ]
        return runs

    def _write(self, entries_df: DataFrame, run: range) -> range:
        staging_path = f"{self.path}/staged-{uuid.uuid4().hex}"
        self._buckets.write(entries_df, staging_path)
        filesystem.publish(self.spark, staging_path, self._folder(run))
        return run

    def _read(self, run: range) -> DataFrame:
        return self._buckets.read(self.spark, self._folder(run))

    def _folder(self, run: range) -> str:
        return f"{self.path}/{self._layout}/run-{run.start}-{run.stop}"

    @property
    def _layout(self) -> str:
        return f"buckets-{self.n_buckets}"

    @property
    def _buckets(self) -> BucketLayout:
        return BucketLayout(
            f"{LINE_OWNER_SCHEMA}, n_repeats bigint", LINE_HASH_COLUMN, self.n_buckets
        )
