"""A table with one row per key that supports key lookups without a full scan or shuffle."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import StructType

from marketmill import filesystem
from marketmill.operators.joins import salted_join
from marketmill.runtime import (
    create_literal_df,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from marketmill.sources.bucketed import BucketLayout
from marketmill.sources.merged import collect_keys_if_small, get_bucket_count
from marketmill.sources.output import OutputFolder

BUCKET_BYTES = 2**28

_LOAD = "load"
_BUCKETS_MARKER = "_BUCKETS-"
_TOTALS_FILE = "_totals.json"


@dataclass(frozen=True)
class IndexedTable:
    """A Parquet table with one folder per load. Concurrent writers are not supported.

    Every load uses the same hash buckets on the key and is written sorted, with Bloom filters.
    Loads are staged and then renamed into the table, so an interrupted write exposes no partial
    data on a file system with atomic renames.

    The first load sets the bucket count: the output folder's count, or more for a large load.
    Each load also records the table's cumulative :meth:`totals`.
    """

    output: OutputFolder
    name: str
    schema: str
    key: str
    summed: Sequence[str] = field(default=(), kw_only=True)

    def read(self) -> DataFrame:
        """Read all currently stored rows."""
        spark, layout = self.output.spark, self._buckets()
        return (
            layout.read(spark, self._path)
            if layout
            else create_literal_df(spark, [], self.schema)
        )

    def totals(self) -> list[int]:
        """Return the row count and the sums of the ``summed`` integer columns without a scan."""
        if not (n_loads := self._count_loads()):
            return [0] * (1 + len(self.summed))
        totals_path = f"{self._path}/{_LOAD}={n_loads - 1}/{_TOTALS_FILE}"
        return json.loads(filesystem.read_text(self.output.spark, totals_path))

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys are in ``keys_df``, which should be cheap to recompute.

        Only the matching buckets are read. For small key sets, Bloom filters also prune row
        groups. Large key sets are repartitioned to match the buckets, so the table is not shuffled.
        """
        if not (layout := self._buckets()):
            return self.read()
        key = col(self.key).try_cast(StructType.fromDDL(self.schema)[self.key].dataType)
        typed_keys = keys_df.select(key.alias(self.key)).dropna()
        if (
            key_values := collect_keys_if_small(distinct_keys := typed_keys.distinct())
        ) is not None:
            return self.read().filter(col(self.key).isin(key_values))
        stored_df = layout.read(self.output.spark, self._path, typed_keys)
        # Deduplicate the keys before repartitioning so that a hot key does not skew its bucket.
        bucketed_keys = distinct_keys.repartition(layout.n_buckets, self.key)
        return stored_df.join(bucketed_keys, self.key, "left_semi").select(
            *stored_df.columns
        )

    def look_up(self, requests: DataFrame, flag_col: str = "is_found") -> DataFrame:
        """Add ``flag_col`` and the stored columns to each request, fetching only matching rows."""
        matched_df = self.fetch(requests).select(lit(True).alias(flag_col), "*")
        return salted_join(requests, matched_df, self.key, "left").fillna(
            False, flag_col
        )

    def recreate(self) -> None:
        """Truncate the table."""
        if self._buckets():
            empty_df = create_literal_df(
                self.output.spark, [], f"{self.schema}, {_LOAD} int"
            )
            self.output.replace_table(self.name, empty_df, partition_by=[_LOAD])

    def insert(self, df: DataFrame) -> None:
        """Insert rows atomically. The caller must ensure that their keys are unique and new."""
        spark = self.output.spark
        layout = self._buckets() or self._layout(self._buckets_for(df))
        staging_path = f"{self._path}_staged/{uuid.uuid4().hex}"
        layout.write(df, staging_path)
        filesystem.touch(spark, f"{staging_path}/{_BUCKETS_MARKER}{layout.n_buckets}")
        sums = (zeroifnull(F.sum(name)) for name in self.summed)
        deltas = (
            spark.read.schema(self.schema)
            .parquet(staging_path)
            .agg(count("*"), *sums)
            .first()
        )
        totals = [
            previous + delta
            for previous, delta in zip(self.totals(), deltas, strict=True)
        ]
        filesystem.write_text(
            spark, f"{staging_path}/{_TOTALS_FILE}", json.dumps(totals)
        )
        filesystem.publish(
            spark, staging_path, f"{self._path}/{_LOAD}={self._count_loads()}"
        )

    @property
    def _path(self) -> str:
        return self.output.path_of(self.name)

    def _count_loads(self) -> int:
        return len(
            filesystem.list_matching_names(self.output.spark, self._path, f"{_LOAD}=*")
        )

    def _buckets_for(self, df: DataFrame) -> int:
        buckets_by_size = math.ceil(estimate_size_bytes(df) / BUCKET_BYTES)
        return max(
            get_bucket_count(self.output),
            min(buckets_by_size, get_shuffle_partitions(df.sparkSession)),
        )

    def _buckets(self) -> BucketLayout | None:
        """Return the bucket layout of the stored loads, or ``None`` if there are none."""
        pattern = f"{_LOAD}=0/{_BUCKETS_MARKER}*"
        for marker in filesystem.list_matching_names(
            self.output.spark, self._path, pattern
        ):
            return self._layout(int(marker.removeprefix(_BUCKETS_MARKER)))
        return None

    def _layout(self, n_buckets: int) -> BucketLayout:
        return BucketLayout(self.schema, self.key, n_buckets, bloom_filters=True)
