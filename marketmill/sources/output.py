"""Read and write results in a job's output folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from marketmill import filesystem
from marketmill.functions.encodings import LATIN_1
from marketmill.runtime import run_concurrently, create_literal_df, scratch_folder
from marketmill.sources.versions import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Named results under a base path.

    Writing a result overwrites the previous one with that name, so a job can be rerun after it
    succeeds or fails. The folder itself and its other contents are not modified.
    """

    spark: SparkSession
    path: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> OutputFolder:
        """Return a temporary folder for results needed only while the application runs."""
        return cls(spark, scratch_folder(spark))

    def path_of(self, name: str) -> str:
        """Return a result's path. ``name`` must not resolve to the folder itself or escape it."""
        if any(part in ("", ".", "..") for part in name.split("/")):
            raise ValueError(
                f"{name!r} does not name a result inside the output folder"
            )
        return f"{self.path.rstrip('/')}/{name}"

    def read_table(self, name: str) -> DataFrame:
        """Read a stored table, raising an error if it does not exist."""
        return read_output_table(self.spark, self.path_of(name))

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a table with ``schema``, or return an empty DataFrame if it does not exist."""
        path = self.path_of(name)
        if filesystem.exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return create_literal_df(self.spark, [], schema)

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        cluster_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a Parquet table with ``df`` and return the stored table.

        ``cluster_by`` range-partitions and sorts the data by those columns, so a filter on the
        first one can skip most files and row groups using their statistics.
        """
        path = self.path_of(name)
        output_df = range_partition_and_sort(df, cluster_by) if cluster_by else df
        _build_overwrite_writer(output_df, partition_by).parquet(path)
        log.info("Replaced the table %s", path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run :meth:`replace_table` concurrently for several independent tables."""
        writes = (partial(self.replace_table, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def replace_files(
        self,
        name: str,
        df: DataFrame,
        kind: str,
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
        **options,
    ) -> None:
        """Overwrite a result with ``df`` in the Spark data source format ``kind``.

        Files are split only by partition and ``rows_per_file``, regardless of the session config.
        """
        path = self.path_of(name)
        writer = _build_overwrite_writer(df, partition_by)
        writer_options = {
            option: value for option, value in options.items() if value is not None
        }
        writer.options(maxRecordsPerFile=rows_per_file or 0, **writer_options).save(
            path, kind
        )
        log.info("Replaced the files in %s", path)

    def replace_text(
        self,
        name: str,
        lines: DataFrame,
        line_sep: bytes = b"\n",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Write the raw bytes of a single string column, with ``line_sep`` after each value."""
        # The writer's encoding applies only to the separator, and Latin-1 can represent any byte.
        line_options = {"lineSep": line_sep.decode(LATIN_1), "encoding": LATIN_1}
        self.replace_files(
            name,
            lines,
            "text",
            partition_by,
            rows_per_file,
            compression=compression,
            **line_options,
        )


def read_output_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of any output table, dropping its internal layout columns."""
    versioned_table = VersionedTable.found_at(spark, path)
    df = versioned_table.read() if versioned_table else spark.read.parquet(path)
    if versioned_table or filesystem.list_matching_names(spark, path, "_*=*"):
        return df.drop(*(name for name in df.columns if name.startswith("_")))
    return df


def _build_overwrite_writer(
    df: DataFrame, partition_by: Sequence[str]
) -> DataFrameWriter:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by)


def range_partition(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Range-partition by ``columns``, spreading hot keys across adjacent partitions."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.repartitionByRange(*columns, "_origin").drop("_origin")


def range_partition_and_sort(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply :func:`range_partition` and sort within each partition."""
    return range_partition(df, columns).sortWithinPartitions(*columns)
