"""A partitioned table that supports inserts, updates and deletes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, month, pmod, struct, xxhash64, year
from pyspark.sql.types import StructType

from marketmill import filesystem
from marketmill.functions.arrays import is_any_of
from marketmill.operators.joins import salted_join
from marketmill.operators.latest import get_latest_records
from marketmill.runtime import materialize
from marketmill.sources.output import OutputFolder
from marketmill.sources.versions import IS_DELETED, VersionedTable

log = logging.getLogger(__name__)

PARTITION_COLUMN = "_part"
BUCKETS_SETTING = "spark.marketmill.tableBuckets"
DEFAULT_BUCKETS = 8
MAX_LISTED_KEYS = 256

_BUCKETS_MARKER = "_BUCKETS-"


def hash_bucket(output: OutputFolder, *key: str) -> Column:
    """Return a hash partition expression for keys with no useful ordering."""
    return bucket_id(get_bucket_count(output), *key)


def bucket_id(n_buckets: int, *key: Column | str) -> Column:
    """Return the hash bucket ID of a key."""
    return pmod(xxhash64(*key), lit(n_buckets)).cast("int")


def get_bucket_count(output: OutputFolder) -> int:
    """Return the bucket count for the tables in an output folder.

    Changing the count would make lookups miss existing rows, so the session's setting is
    persisted in the output folder on first use and reused from then on.
    """
    spark = output.spark
    markers = filesystem.list_matching_names(spark, output.path, f"{_BUCKETS_MARKER}*")
    stored_counts = (int(name.removeprefix(_BUCKETS_MARKER)) for name in markers)
    n_buckets = min(
        stored_counts,
        default=int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
    )
    if n_buckets < 1:
        raise ValueError(f"{BUCKETS_SETTING} must be at least 1")
    filesystem.touch(spark, output.path_of(f"{_BUCKETS_MARKER}{n_buckets}"))
    return n_buckets


def collect_keys_if_small(keys: DataFrame) -> list | None:
    """Collect a single column for predicate pushdown, or return ``None`` if it is too large."""
    key_values = [key for (key,) in keys.limit(MAX_LISTED_KEYS + 1).collect()]
    return key_values if len(key_values) <= MAX_LISTED_KEYS else None


def month_partition(day: Column | str) -> Column:
    """Return a monthly partition expression as a yyyyMM integer, e.g. 201203."""
    return year(day) * 100 + month(day)


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table in which each write stores only the changed rows.

    Each change is a version of a :class:`~marketmill.sources.versions.VersionedTable`, which is
    resolved on read and compacted periodically. ``partition`` is a non-null integer expression
    derived from the key and used for partition pruning. Concurrent writers are not supported.
    """

    output: OutputFolder
    name: str
    schema: str
    key: Sequence[str]
    partition: Column

    def read(self) -> DataFrame:
        """Read the current rows. The result is empty before the first write."""
        return self._read().drop(PARTITION_COLUMN)

    def read_partitions_of(self, keys: DataFrame) -> DataFrame:
        """Read only the partitions that ``keys`` map to."""
        partitions = [
            value for (value,) in keys.select(self.partition).distinct().collect()
        ]
        return (
            self._read()
            .filter(col(PARTITION_COLUMN).isin(partitions))
            .drop(PARTITION_COLUMN)
        )

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys`` on the first key column.

        Small key sets are pushed down to the scan, which can then skip most of the sorted data.
        """
        key_col = self.key[0]
        pruned_df = self.read_partitions_of(keys)
        distinct_keys = keys.select(key_col).distinct()
        if (key_values := collect_keys_if_small(distinct_keys)) is None:
            return salted_join(pruned_df, distinct_keys, key_col, "left_semi").select(
                *pruned_df.columns
            )
        return pruned_df.filter(is_any_of(col(key_col), key_values))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.output.replace_table(
            self.name, self._placed(df).limit(0), partition_by=[PARTITION_COLUMN]
        )
        self.upsert(df)

    def merge(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Merge ``df`` into the table, keeping the row with the highest ``order_by`` per key.

        Merges are idempotent and order-independent.
        """
        columns = StructType.fromDDL(self.schema).names
        updates_df = get_latest_records(df.select(*columns), self.key, order_by)
        if self._versions.last_version():
            updates_df = materialize(updates_df)
            sort_key = struct(
                *order_by, *(c for c in columns if c not in (*self.key, *order_by))
            )
            stored_df = self.read_partitions_of(updates_df).select(
                *self.key, sort_key.alias("_old")
            )
            should_upsert = isnull("_old") | (sort_key > col("_old"))
            updates_df = updates_df.join(stored_df, list(self.key), "left").filter(
                should_upsert
            )
        self.upsert(updates_df)

    def upsert(self, df: DataFrame, keys: DataFrame | None = None) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys.

        ``keys`` optionally lists the keys to replace; those with no rows in ``df`` are deleted.
        """
        changes_df = self._placed(df).withColumn(IS_DELETED, lit(False))
        if keys is not None:
            tombstones = (
                self._placed(keys, self.key)
                .distinct()
                .withColumn(IS_DELETED, lit(True))
            )
            changes_df = changes_df.unionByName(tombstones, allowMissingColumns=True)
        version = self._versions.last_version() + 1
        self._versions.append(changes_df, version)
        log.info("Stored version %d of the table %s", version, self.name)

    @property
    def _versions(self) -> VersionedTable:
        path = self.output.path_of(self.name)
        return VersionedTable(
            self.output.spark, path, [PARTITION_COLUMN, *self.key], [PARTITION_COLUMN]
        )

    def _placed(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        fields = (
            f
            for f in StructType.fromDDL(self.schema)
            if columns is None or f.name in columns
        )
        typed_df = df.select(*(col(f.name).cast(f.dataType) for f in fields))
        return typed_df.withColumn(PARTITION_COLUMN, self.partition.cast("int"))

    def _read(self) -> DataFrame:
        return self._versions.read(f"{self.schema}, {PARTITION_COLUMN} int")
