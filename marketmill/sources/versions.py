"""Versioned Parquet tables with tiered compaction.

Each version is one folder. Every eighth version compacts the previous seven into itself, every
64th also compacts the seven compacted folders before those, and so on. A table with n versions
therefore spans a few folders per base-8 digit of n, and a row is rewritten at most once per digit.

A version is committed once its marker file exists, so readers never see a partial write. It is
written to a slot that the previous version does not use, and that slot is reused only after its
rows have been compacted. An interrupted write therefore loses no data and needs no cleanup.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketmill import filesystem
from marketmill.runtime import create_literal_df

FAN_IN = 8
VERSION, IS_DELETED = "_version", "_is_deleted"

# Spark's readers ignore this folder, so a plain read cannot return superseded rows as current.
_VERSIONS_FOLDER = "_versions"
_VERSION_MARKER = "_VERSION-"
_KEY_MARKER = "_KEY-"


def _version_span(version: int) -> int:
    """Return the number of versions compacted into a version's folder, including itself."""
    span = 1
    while version % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _iter_covering_versions(version: int) -> Iterator[int]:
    """Yield the versions whose folders cover all versions up to ``version``, newest first."""
    while version:
        yield version
        version -= _version_span(version)


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table stored under ``path``. Concurrent writers are not supported.

    Without a ``key``, the table is append-only. With one, each key resolves to its rows in the
    latest version that contains it, and rows flagged ``_is_deleted`` are tombstones.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> VersionedTable | None:
        """Open the table at ``path`` for reading, or return ``None`` if it is not versioned."""
        for marker in filesystem.list_matching_names(
            spark, path, f"{_VERSIONS_FOLDER}/{_KEY_MARKER}*"
        ):
            return cls(
                spark,
                path,
                [*filter(None, marker.removeprefix(_KEY_MARKER).split("+"))],
            )
        return None

    def last_version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max(self._marked(), default=0)

    def read(self, schema: str | None = None, through: int | None = None) -> DataFrame:
        """Read the table as of version ``through`` (default: latest). Empty tables need ``schema``.

        The previous version is always readable. Requesting an older version whose folders have
        been reused raises ``LookupError``.
        """
        through = self.last_version() if through is None else through
        if (versions := self._live(through)) != list(_iter_covering_versions(through)):
            raise LookupError(
                f"{self.path} no longer holds, or never held, version {through}"
            )
        return self._current(versions, schema).drop(VERSION, IS_DELETED)

    def append(self, df: DataFrame, version: int) -> DataFrame:
        """Write the next version, or overwrite the latest, and return its stored rows."""
        schema = df.drop(IS_DELETED).schema.toNullable().toDDL()
        is_deleted = col(IS_DELETED) if IS_DELETED in df.columns else lit(False)
        df = df.withColumns(
            {VERSION: lit(version).cast("bigint"), IS_DELETED: is_deleted}
        )
        live_versions = self._live(version - 1)
        if versions_to_compact := [
            v for v in live_versions if v > version - _version_span(version)
        ]:
            df = self._newest(df.unionByName(self._scan(versions_to_compact, schema)))
        if versions_to_compact == live_versions:
            df = df.filter(~col(IS_DELETED))

        output_df = df.hint("rebalance", *self.partition_by)
        if self.key:
            output_df = output_df.sortWithinPartitions(*self.partition_by, *self.key)
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*self.partition_by).parquet(self._slot(version))
        filesystem.touch(
            self.spark,
            f"{self.path}/{_VERSIONS_FOLDER}/{_KEY_MARKER}{'+'.join(self.key)}",
        )
        filesystem.touch(
            self.spark, f"{self._slot(version)}/{_VERSION_MARKER}{version}"
        )
        stored_df = self._scan([version], schema).filter(col(VERSION) == version)
        return stored_df.filter(~col(IS_DELETED)).drop(VERSION, IS_DELETED)

    def _slot(self, version: int) -> str:
        return f"{self.path}/{_VERSIONS_FOLDER}/slot={version % (_version_span(version) * FAN_IN)}"

    def _marked(self) -> set[int]:
        names = filesystem.list_matching_names(
            self.spark, self.path, f"{_VERSIONS_FOLDER}/*/{_VERSION_MARKER}*"
        )
        return {int(name.removeprefix(_VERSION_MARKER)) for name in names}

    def _live(self, through: int) -> list[int]:
        committed = self._marked()
        return [
            version
            for version in _iter_covering_versions(through)
            if version in committed
        ]

    def _scan(self, versions: list[int], schema: str | None) -> DataFrame:
        schema = schema and f"{schema}, {VERSION} bigint, {IS_DELETED} boolean"
        if schema and not versions:
            return create_literal_df(self.spark, [], schema)
        reader = self.spark.read.option("basePath", f"{self.path}/{_VERSIONS_FOLDER}")
        reader = reader.schema(schema) if schema else reader
        return reader.parquet(*map(self._slot, versions)).drop("slot")

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        is_latest = col(VERSION) == F.max(VERSION).over(Window.partitionBy(*self.key))
        return (
            df.withColumn("_is_newest", is_latest)
            .filter("_is_newest")
            .drop("_is_newest")
        )

    def _current(self, versions: list[int], schema: str | None) -> DataFrame:
        if not self.key or len(versions) < 2:
            return self._scan(versions, schema)
        # The oldest folder has most rows and no tombstones. It is not shuffled if changes are few.
        changes_df = self._scan(versions[:-1], schema)
        base_df = self._scan(versions[-1:], schema)
        unchanged_df = base_df.join(changes_df, list(self.key), "left_anti")
        return (
            self._newest(changes_df).filter(~col(IS_DELETED)).unionByName(unchanged_df)
        )
