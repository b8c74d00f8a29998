"""Read delimited files of any size in place, split into parts at record boundaries.

A large file is read in two passes, using byte ranges aligned to the start of the next line. The
first pass computes quote and record statistics for each range. Running sums over those statistics
identify the line where each range's first record starts. The second pass reads from one such
boundary to the next, so only offsets and counts are ever shuffled or materialized.

A compressed file is not splittable, so each pass over it runs in a single task. This is fine as
long as other files keep the cores busy. A compressed file larger than one core's share of the input
is first decompressed to shared scratch space and read from there as an uncompressed file.
"""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill import filesystem
from marketmill.functions.charsets import Charset
from marketmill.functions.delimited import Dialect
from marketmill.functions.text import count_line_feeds
from marketmill.operators.parts import preceding_chunks_window, compute_chunk_offsets
from marketmill.operators.records import drop_leading_lines
from marketmill.runtime import (
    materialize,
    scratch_folder,
    register_pickle_by_value,
    with_columns_once,
)
from marketmill.sources.byte_ranges import (
    CorruptFileError,
    LineCursor,
    can_open,
    is_compressed,
)

register_pickle_by_value(__name__)

MAX_RANGE_BYTES = 8 * 2**20
MAX_BATCH_ROWS = 1024

_FILE_METADATA_SCHEMA = (
    "file_id bigint, path string, received_at timestamp_ntz, fault string"
)
# Bytes are read from `location`, which is either the original path or a decompressed copy.
_FILE_LOCATION_SCHEMA = f"{_FILE_METADATA_SCHEMA}, location string"
_RANGE_SCHEMA = (
    f"{_FILE_LOCATION_SCHEMA}, chunk bigint, start bigint, stop bigint, body string"
)
_PART_SCHEMA = f"{_FILE_METADATA_SCHEMA}, body string, records_before int, first_record string, skip_lines int"
_UNDECODABLE_FAULT = {"fault": "undecodable"}


def read_in_parts(
    files: DataFrame,
    dialect: Dialect,
    charset: Charset,
    skip_lines: int,
    whole_file_bytes: int,
) -> DataFrame:
    """Read the contents of a materialized ``files`` listing; files with a ``fault`` are not opened.

    Tasks are sized using the same configuration as Spark's built-in file readers.
    """
    spark = files.sparkSession
    sql_conf = files.sparkSession._jconf
    task_bytes = sql_conf.filesMaxPartitionBytes()
    n_cores = spark.sparkContext.defaultParallelism
    units_per_range = math.ceil(min(task_bytes, MAX_RANGE_BYTES) / charset.unit_bytes)
    reader = _FilePartReader(
        charset, skip_lines, whole_file_bytes, units_per_range * charset.unit_bytes
    )

    files = files.withColumn("location", col("path"))
    is_compressed_file = is_compressed(col("location"))
    is_valid = isnull("fault")
    compressed_size = when(is_compressed_file & is_valid, col("size")).otherwise(0)
    total_size = zeroifnull(
        F.sum(col("size") + min(sql_conf.filesOpenCostInBytes(), task_bytes))
    )
    n_bytes, max_compressed_size = files.agg(
        total_size, zeroifnull(F.max(compressed_size))
    ).first()
    if max_compressed_size > (
        size_threshold := max(n_bytes // n_cores, whole_file_bytes)
    ):
        files = _decompress_large_files(files, compressed_size > size_threshold, reader)
        (n_bytes,) = files.agg(total_size).first()
    n_tasks = max(math.ceil(n_bytes / task_bytes), n_cores)

    files = files.withColumn("is_compressed", is_compressed_file)
    is_splittable = ~is_compressed_file & is_valid
    chunk_ids = sequence(lit(0), expr(f"(size - 1) div {reader.range_bytes}"))
    chunk_id = explode_outer(
        when(is_splittable & (col("size") > whole_file_bytes), chunk_ids)
    )
    chunks = files.withColumn("chunk", chunk_id).repartition(
        n_tasks, "file_id", "chunk"
    )
    plan = materialize(
        _plan_parts(_map_per_file(chunks, reader.ranges, _RANGE_SCHEMA), dialect)
    )

    partitioned_plan = plan.repartitionByRange(
        n_tasks, "file_id", when(is_splittable, col("chunk"))
    )
    return _map_per_file(
        partitioned_plan.sortWithinPartitions("file_id", "chunk"),
        reader.parts,
        _PART_SCHEMA,
    )


def _decompress_large_files(
    files: DataFrame, is_large: Column, reader: _FilePartReader
) -> DataFrame:
    """Decompress large files and update their location and size, if Arrow can open scratch space."""
    spark = files.sparkSession
    scratch_dir, *_ = filesystem.describe(spark, scratch_folder(spark))
    if not can_open(spark, scratch_dir):
        return files
    large_files = files.where(is_large).repartitionByRange(
        spark.sparkContext.defaultParallelism, "path"
    )
    decompressed_files = _map_per_file(
        large_files,
        partial(reader.unpacked, scratch_dir),
        f"{_FILE_LOCATION_SCHEMA}, size bigint",
    )
    return files.where(~is_large).unionByName(materialize(decompressed_files))


def _plan_parts(ranges: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per part with its ``beginning`` and ``end``, or one row for an unsplit file.

    Each boundary is a byte ``offset`` plus ``n_lines``, the number of lines to advance from there.
    """
    lines = with_columns_once(
        ranges, lines=drop_leading_lines(col("body"), lit(0))
    ).drop("body")
    offsets_df = compute_chunk_offsets(
        lines.withColumn("n_lines", count_line_feeds(col("lines"))), dialect
    )

    file_window = Window.partitionBy("file_id")
    ends_record = col("n_ended") > 0
    n_continuation_lines = when(
        col("starts_open"), coalesce("n_head_lines", "n_lines")
    ).otherwise(0)
    part_start = struct(
        col("start").alias("offset"), n_continuation_lines.alias("n_lines")
    )
    first_record_end = zeroifnull(
        F.sum("n_lines").over(preceding_chunks_window())
    ) + col("n_head_lines")
    offsets_df = offsets_df.withColumns(
        {
            "beginning": when(col("n_lines") > n_continuation_lines, part_start),
            "first_end": first_record_end,
            "fault": F.max("fault").over(file_window),
        }
    )
    # An unterminated record could span the rest of the file, so read it only to the end of its
    # range. That is enough to detect that it is unterminated.
    last_stop = greatest(
        "stop", F.max(when(ends_record, col("stop"))).over(file_window)
    )
    following_window = file_window.orderBy(desc("chunk")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    part_end = coalesce(
        last("beginning", ignorenulls=True).over(following_window),
        struct(last_stop.alias("offset"), lit(0).alias("n_lines")),
    )
    has_parts = isnull("fault") & (count("beginning").over(file_window) > 0)
    is_needed = when(has_parts, isnotnull("beginning")).otherwise(col("is_first"))
    return offsets_df.select(
        *StructType.fromDDL(_FILE_LOCATION_SCHEMA).names,
        "chunk",
        "beginning",
        part_end.alias("end"),
        (col("n_before") + col("starts_open").cast("int"))
        .cast("int")
        .alias("records_before"),
        F.min("first_end").over(file_window).alias("n_header_lines"),
        is_needed.alias("is_needed"),
    ).where("is_needed")


def _map_per_file(
    df: DataFrame, read: Callable[[list[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``read`` to each file's consecutive rows and emit the results in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        buffer, n_chars = [], 0
        for _, file_rows in itertools.groupby(input_rows, itemgetter("path")):
            for result in read(list(file_rows)):
                buffer.append(result)
                n_chars += len(result.get("body") or "")
                if n_chars >= MAX_RANGE_BYTES // 2 or len(buffer) == MAX_BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_chars = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(read_partition, schema)


@dataclass(frozen=True)
class _FilePartReader:
    """Executor-side logic for decompressing a file and reading it in each of the two passes."""

    charset: Charset
    skip_lines: int
    whole_file_bytes: int
    range_bytes: int

    def unpacked(self, scratch_dir: str, file_rows: list[dict]) -> Iterator[dict]:
        """Decompress a file into ``scratch_dir``. Each task attempt writes to a unique path."""
        (file,), location = file_rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        try:
            with LineCursor(file["location"], self.charset) as cursor:
                cursor.copy_to(location)
        except CorruptFileError:
            yield file | _UNDECODABLE_FAULT
        else:
            yield file | {"location": location, "size": cursor.offset}

    def ranges(self, chunk_rows: list[dict]) -> Iterator[dict]:
        """Yield the text of each requested ``chunk``, or all chunks of a large compressed file."""
        file = chunk_rows[0]
        chunk_ids = [row["chunk"] for row in chunk_rows]
        if file["fault"] or (chunk_ids == [None] and not file["is_compressed"]):
            yield file
            return
        try:
            with LineCursor(file["location"], self.charset) as cursor:
                if chunk_ids != [None]:
                    yield from self._read_ranges(file, cursor, sorted(chunk_ids))
                elif cursor.has_more(self.whole_file_bytes):
                    all_chunk_ids = itertools.takewhile(
                        lambda _: cursor.has_more(), itertools.count()
                    )
                    yield from self._read_ranges(file, cursor, all_chunk_ids)
                else:
                    yield file
        except CorruptFileError:
            yield file | _UNDECODABLE_FAULT

    def parts(self, part_rows: list[dict]) -> Iterator[dict]:
        """Yield the text of each planned part, or of the whole file if it was not split."""
        file = part_rows[0]
        if file["fault"]:
            yield file
        elif file["chunk"] is None:
            yield file | self._read_whole(file["location"])
        elif file["beginning"] is None:
            yield file | {"body": "", "skip_lines": 0}
        else:
            yield from self._read_parts(part_rows)

    def _read_whole(self, path: str) -> dict:
        try:
            with LineCursor(path, self.charset) as cursor:
                data = cursor.read().removeprefix(self.charset.byte_order_mark)
        except CorruptFileError:
            return _UNDECODABLE_FAULT
        body = self.charset.try_decode(data)
        return (
            _UNDECODABLE_FAULT
            if body is None
            else {"body": body, "skip_lines": self.skip_lines}
        )

    def _read_ranges(
        self, file: dict, cursor: LineCursor, chunk_ids: Iterable[int]
    ) -> Iterator[dict]:
        records_start = self._records_start(file["location"])
        for chunk_id in chunk_ids:
            byte_range = chunk_id * self.range_bytes, (chunk_id + 1) * self.range_bytes
            start, data = cursor.lines_starting_in(*byte_range)
            n_skipped = max(records_start - start, 0)
            preamble, body = map(
                self.charset.try_decode, (data[:n_skipped], data[n_skipped:])
            )
            range_fields = {
                "chunk": chunk_id,
                "start": start + n_skipped,
                "stop": start + len(data),
            }
            yield file | range_fields | (
                _UNDECODABLE_FAULT if None in (preamble, body) else {"body": body}
            )

    def _read_parts(self, part_rows: list[dict]) -> Iterator[dict]:
        """Read consecutive parts, attaching the file's first record to each."""
        path = part_rows[0]["location"]
        n_header_lines = part_rows[0]["n_header_lines"]
        with LineCursor(path, self.charset) as cursor:
            cursor.skip_to(self._records_start(path))
            lines = (cursor.read_lines(1) for _ in range(n_header_lines or 0))
            header = "\n".join(
                line.decode(self.charset.codec).rstrip("\r\n") for line in lines
            )
        file_fields = {
            "first_record": header if n_header_lines else None,
            "skip_lines": 0,
        }

        with LineCursor(path, self.charset) as cursor:
            cursor.skip_to(part_rows[0]["beginning"]["offset"])
            cursor.read_lines(part_rows[0]["beginning"]["n_lines"])
            for part in part_rows:
                data = cursor.read(part["end"]["offset"] - cursor.offset)
                data += cursor.read_lines(part["end"]["n_lines"])
                yield part | file_fields | {"body": data.decode(self.charset.codec)}

    def _records_start(self, path: str) -> int:
        """Return the byte offset just past the byte order mark and the preamble."""
        bom = self.charset.byte_order_mark
        with LineCursor(path, self.charset) as cursor:
            if self.skip_lines <= 0:
                return len(bom) if cursor.read(len(bom)) == bom else 0
            for _ in itertools.takewhile(
                lambda _: cursor.has_more(), range(self.skip_lines)
            ):
                cursor.read_lines(1)
            return cursor.offset
