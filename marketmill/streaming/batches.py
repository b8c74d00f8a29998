"""Micro-batch stream processing that neither loses nor duplicates data on restart.

Spark checkpoints its progress and, on restart, replays the unfinished batch with the same ID and
rows. Every step in these jobs is idempotent: a write keyed by batch ID, an upsert or an
overwrite.
"""

from __future__ import annotations

import abc
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketmill.operators.joins import salted_join
from marketmill.runtime import materialize, scratch_scope
from marketmill.sources.catalog import read_stream, read_table
from marketmill.sources.merged import MergedTable, hash_bucket
from marketmill.sources.output import OutputFolder
from marketmill.sources.versions import VersionedTable

log = logging.getLogger(__name__)


class StreamJob(abc.ABC):
    """A streaming job that updates tables in ``output`` and checkpoints to ``progress/<name>``.

    Its inputs are the streaming tables in ``streams`` followed by the static tables in ``lookups``.
    """

    name: str
    streams: tuple[str, ...]
    lookups: tuple[str, ...] = ()

    def __init__(self, output: OutputFolder):
        self.output = output

    def inputs_in(self, folder: str) -> list[DataFrame]:
        """Read the job's inputs from a folder of tables. The job also accepts other sources."""
        spark = self.output.spark
        streams = [read_stream(spark, folder, name) for name in self.streams]
        return streams + [read_table(spark, folder, name) for name in self.lookups]

    def bucketed_table(self, name: str, schema: str, *key: str) -> MergedTable:
        """Return an output table that is hash-partitioned by its first key column."""
        return MergedTable(
            self.output, name, schema, key, hash_bucket(self.output, key[0])
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Overrides may be stateful or take several inputs."""
        return stream

    @abc.abstractmethod
    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the new or changed rows of the prepared stream to the stored tables."""

    def start(self, *inputs: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the stream. Without an ``interval`` such as "1 minute" it stops once caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.handle(batch_df, batch_id)
            log.info("The stream %s has applied batch %d", self.name, batch_id)

        return (
            self.prepare(*inputs)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start(checkpointLocation=self.output.path_of(f"progress/{self.name}"))
        )

    def catch_up(self, folder: str) -> Self:
        """Process all data that has arrived in a folder of tables since the last run."""
        self.start(*self.inputs_in(folder)).awaitTermination()
        return self


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one version per batch and automatic compaction.

    Every batch must be written, even if empty. Writing the latest batch again overwrites it.
    """

    output: OutputFolder
    name: str
    partition_by: Sequence[str] = ()

    def store(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch with a ``batch_id`` column and return the stored rows without it."""
        batch_df = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        return self._versions.append(batch_df, batch_id + 1).select(*df.columns)

    def before(self, batch_id: int, near: DataFrame) -> DataFrame:
        """Read earlier batches, pruned to the partitions and columns present in ``near``."""
        history_df = self._versions.read(
            near.schema.toNullable().toDDL(), through=batch_id
        )
        for column in self.partition_by:
            partition_values = [
                value for (value,) in near.select(column).distinct().collect()
            ]
            history_df = history_df.filter(col(column).isin(partition_values))
        return history_df.select(*near.columns)

    def with_earlier(
        self, batch_df: DataFrame, batch_id: int, key: Sequence[str]
    ) -> DataFrame:
        """Union a stored batch with the rows from earlier batches that share its keys.

        The key must determine the partition columns; only the batch's partitions are read.
        """
        if batch_id == 0:
            return batch_df
        keys = batch_df.select(*key).distinct()
        history_df = salted_join(
            self.before(batch_id, near=batch_df), keys, key, "left_semi"
        )
        return batch_df.unionByName(materialize(history_df))

    def add_up(self, counts: DataFrame, batch_id: int, key: str) -> DataFrame:
        """Write a batch's counts per ``key`` and return the running totals for those keys."""
        grouped = self.with_earlier(
            self.store(counts, batch_id), batch_id, [key]
        ).groupBy(key)
        return grouped.agg(
            *(F.sum(name).alias(name) for name in counts.columns if name != key)
        )

    @property
    def _versions(self) -> VersionedTable:
        path = self.output.path_of(self.name)
        return VersionedTable(self.output.spark, path, partition_by=self.partition_by)
