"""A time series table that serves reads by series or by day from a single copy of the data."""

from __future__ import annotations

import datetime
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from marketmill.sources.merged import month_partition, get_bucket_count, bucket_id
from marketmill.sources.output import OutputFolder, range_partition

MONTH, BUCKET = "_month", "_bucket"


@dataclass(frozen=True)
class SeriesTable:
    """A Parquet table partitioned by the month of ``day`` and a hash bucket of ``series``.

    Each day maps to one month and each series to one bucket, so filtering on either prunes all
    other partitions. Large partitions are split into files by date range, each sorted by series.
    File statistics therefore allow further data skipping by day, and row group statistics by
    series.
    """

    output: OutputFolder
    name: str
    schema: str
    series: str
    day: str

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which is read twice, and return the stored table."""
        bucket = bucket_id(get_bucket_count(self.output), self.series)
        bucketed_df = df.withColumns({MONTH: month_partition(self.day), BUCKET: bucket})
        partitioned_df = range_partition(bucketed_df, [MONTH, BUCKET, self.day])
        sorted_df = partitioned_df.sortWithinPartitions(
            MONTH, BUCKET, self.series, self.day
        )
        self.output.replace_table(self.name, sorted_df, partition_by=[MONTH, BUCKET])
        return self.read()

    def read(
        self,
        series: Collection[str] | None = None,
        days: Collection[datetime.date] | None = None,
    ) -> DataFrame:
        """Read the table, optionally filtered by ``series``, ``days`` or both."""
        df = self.output.read_or_empty(
            self.name, f"{self.schema}, {MONTH} int, {BUCKET} int"
        )
        if series is not None:
            n_buckets = get_bucket_count(self.output)
            buckets = [bucket_id(n_buckets, lit(name)) for name in series]
            df = df.filter(
                col(BUCKET).isin(buckets) & col(self.series).isin(list(series))
            )
        if days is not None:
            months = [month_partition(lit(day)) for day in days]
            df = df.filter(col(MONTH).isin(months) & col(self.day).isin(list(days)))
        return df.drop(MONTH, BUCKET)
