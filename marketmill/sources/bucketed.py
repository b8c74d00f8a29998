"""Parquet directories bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark tracks bucketing only in its catalog. Each call here registers the directory as a uniquely
named external table and then drops the table, which leaves the files intact. The directories
therefore work in any session, with or without a metastore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

# Keep row groups small enough for their Bloom filters. Based on the key count, Parquet picks each
# filter's size from BLOOM_FILTER_SIZES candidates, successively halved from the maximum.
BLOOM_FILTER_ROW_GROUP_BYTES = 2**24
MAX_BLOOM_FILTER_BYTES = 2**22
BLOOM_FILTER_SIZES = 10
FALSE_POSITIVE_RATE = 0.001


@dataclass(frozen=True)
class BucketLayout:
    """A layout that hashes rows with the given ``schema`` into ``n_buckets`` files by ``key``.

    With ``bloom_filters``, key lookups skip row groups that do not contain the requested keys.
    """

    schema: str
    key: str
    n_buckets: int
    bloom_filters: bool = False

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per non-empty bucket to a new directory."""
        projected_df = df.select(*StructType.fromDDL(self.schema).names)
        writer = projected_df.repartition(self.n_buckets, self.key).write.options(
            **self._options()
        )
        with _temp_table_name(df.sparkSession) as table_name:
            bucketed_writer = writer.bucketBy(self.n_buckets, self.key).sortBy(self.key)
            bucketed_writer.saveAsTable(table_name, "parquet", path=path)

    def read(
        self, spark: SparkSession, path: str, keys: DataFrame | None = None
    ) -> DataFrame:
        """Recursively read the files that :meth:`write` has written under ``path`` so far.

        If ``keys`` is given, prune the scan to the buckets those keys hash to.
        """
        pattern = "*" if keys is None else self._files_of(keys)
        with _temp_table_name(spark) as table_name:
            location = path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(
                f"CREATE TABLE {table_name} ({self.schema}) USING parquet"
                f" OPTIONS (recursiveFileLookup true, pathGlobFilter '{pattern}')"
                f" CLUSTERED BY (`{self.key}`) SORTED BY (`{self.key}`)"
                f" INTO {self.n_buckets} BUCKETS LOCATION '{location}'"
            )
            return spark.table(table_name)

    def _files_of(self, keys: DataFrame) -> str:
        """Return a glob for the bucket files of ``keys``. File names end in the bucket ID."""
        buckets = keys.select(pmod(F.hash(self.key), lit(self.n_buckets))).distinct()
        return (
            "*_{"
            + ",".join(f"{bucket:05}" for (bucket,) in sorted(buckets.collect()))
            + "}.*"
        )

    def _options(self) -> dict[str, object]:
        if not self.bloom_filters:
            return {}
        return {
            f"parquet.bloom.filter.enabled#{self.key}": True,
            f"parquet.bloom.filter.candidates.number#{self.key}": BLOOM_FILTER_SIZES,
            f"parquet.bloom.filter.fpp#{self.key}": FALSE_POSITIVE_RATE,
            "parquet.block.size": BLOOM_FILTER_ROW_GROUP_BYTES,
            "parquet.bloom.filter.adaptive.enabled": True,
            "parquet.bloom.filter.max.bytes": MAX_BLOOM_FILTER_BYTES,
        }


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"marketmill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
