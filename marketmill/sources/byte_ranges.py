"""List files and read them by byte offset on the executors.

Spark's text reader does not expose offsets, strips a UTF-8 byte order mark regardless of encoding,
and splits UTF-16 mid-character. Files are therefore opened through Arrow's filesystems instead:
local and mounted directories, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

import fnmatch
import math
import re
from collections.abc import Iterator
from functools import partial, reduce
from typing import Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, substring_index, timestamp_millis

from marketmill import filesystem
from marketmill.functions.charsets import Charset
from marketmill.runtime import (
    create_literal_df,
    materialize_and_count,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

# Maps compressed file extensions to Arrow codec names.
CODECS = {"gz": "gzip", "gzip": "gzip", "deflate": "gzip", "bz2": "bz2", "zst": "zstd"}
LOOK_AHEAD_BYTES = 2**16
MAX_READ_BYTES = 2**24

_LISTING_SCHEMA = "path string, size bigint, modified_millis bigint"
# Maps Hadoop URI schemes to their Arrow equivalents, for the filesystems both support.
_SCHEMES = {"s3a": "s3"} | {
    name: name for name in ("file", "hdfs", "s3", "gs", "abfs", "abfss")
}
_WILDCARD_PATTERN = re.compile(r"[*?\[{]")
_PARTITION_DIR_PATTERN = r"/[^/.][^/]*=[^/]*\z"
_BRACE_PATTERN = re.compile(r"\{([^{}]*)\}")
# Arrow raises the same exception type for corrupt data and I/O failures; only the message differs.
_DECOMPRESSION_ERROR_PATTERN = re.compile(
    "inflate failed|decompress|truncated compressed", re.IGNORECASE
)


class CorruptFileError(ValueError):
    """Raised when a compressed file cannot be decompressed."""


def can_open(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on a filesystem that this module supports."""
    return filesystem.get_filesystem_scheme(spark, path) in _SCHEMES


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return a materialized listing (``path``, ``size``, ``modified``) of files matching a glob.

    A directory expands to its files, including those in ``column=value`` partition directories.
    Executors list the directories level by level, so the listing is never collected to the driver.
    Raises FileNotFoundError if the path before the first wildcard does not exist.
    """
    segments = pattern.split("/")
    glob_index = next(
        (i for i, segment in enumerate(segments) if _WILDCARD_PATTERN.search(segment)),
        None,
    )
    if glob_index is None or filesystem.exists(spark, pattern):
        root, level_globs = pattern, []
    else:
        root = "/".join([*segments[:glob_index], "."])
        level_globs = [*filter(None, segments[glob_index:])]
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(root)

    entries = create_literal_df(
        spark, [filesystem.describe(spark, root)], _LISTING_SCHEMA
    )
    is_dir = isnull("size")
    n_tasks = spark.sparkContext.defaultParallelism
    for level_glob in level_globs:
        matches = entries.filter(is_dir).mapInArrow(
            partial(_expand_directories, level_glob), _LISTING_SCHEMA
        )
        entries = matches.repartition(n_tasks, "path")

    is_partition_dir = is_dir & col("path").rlike(_PARTITION_DIR_PATTERN)
    listings = []
    n_partition_dirs = None
    while n_partition_dirs != 0:
        contents = entries.mapInArrow(
            partial(_expand_directories, "*"), _LISTING_SCHEMA
        )
        contents, n_partition_dirs = materialize_and_count(contents, is_partition_dir)
        listings.append(contents.filter(~is_dir))
        entries = contents.filter(is_partition_dir).repartition(n_tasks, "path")
    files = reduce(DataFrame.union, listings)
    return files.select(
        "path", "size", timestamp_millis("modified_millis").alias("modified")
    )


def is_compressed(path: Column) -> Column:
    """Return whether the extension marks a file as compressed, and therefore not splittable."""
    return substring_index(path, ".", -1).isin(*CODECS)


def _expand_directories(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory (an entry with a null size) with its children matching ``pattern``."""
    matches_glob = re.compile(
        "|".join(map(fnmatch.translate, _expand_braces(pattern)))
    ).match
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        for directory in batch.filter(batch["size"].is_null())["path"].to_pylist():
            arrow_fs, fs_path = _resolve_filesystem(directory)
            entries = arrow_fs.get_file_info(fs.FileSelector(fs_path))
            matches = [entry for entry in entries if matches_glob(entry.base_name)]
            paths = [
                f"{directory.removesuffix('/')}/{entry.base_name}" for entry in matches
            ]
            sizes = [entry.size if entry.is_file else None for entry in matches]
            modified_millis = [(entry.mtime_ns or 0) // 10**6 for entry in matches]
            yield pa.record_batch([paths, sizes, modified_millis], batch.schema)


def _expand_braces(pattern: str) -> list[str]:
    """Expand ``{a,b}`` alternatives in a glob into a list of brace-free patterns."""
    if not (match := _BRACE_PATTERN.search(pattern)):
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    variants = (prefix + alternative + suffix for alternative in match[1].split(","))
    return [expanded for variant in variants for expanded in _expand_braces(variant)]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":")
    return fs.FileSystem.from_uri(f"{_SCHEMES[scheme]}:{quote(rest, '/:@')}")


class LineCursor:
    """A forward-only file cursor that reads bytes or lines terminated by LF, CRLF or CR.

    ``offset`` is the number of bytes consumed, measured after decompression for compressed files.
    It must remain a multiple of the encoding's code unit size.
    """

    def __init__(self, path: str, charset: Charset):
        arrow_fs, fs_path = _resolve_filesystem(path)
        self._stream = arrow_fs.open_input_file(fs_path)
        if codec := CODECS.get(path.rpartition(".")[2]):
            self._stream = pa.CompressedInputStream(self._stream, codec)
        lf, cr = (re.escape(charset.encode(char)) for char in "\n\r")
        self._line_end = re.compile(b"%s(?:%s)?|%s" % (cr, lf, lf))
        self._unit = charset.unit_bytes
        self._ahead = bytearray()
        self.offset = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()

    def has_more(self, n_bytes: float = 0) -> bool:
        """Return whether more than ``n_bytes`` remain, buffering them in memory until consumed."""
        while (n_missing := n_bytes - len(self._ahead)) >= 0:
            try:
                data = self._stream.read(
                    min(n_missing + LOOK_AHEAD_BYTES, MAX_READ_BYTES)
                )
            except OSError as error:
                if _DECOMPRESSION_ERROR_PATTERN.search(str(error)):
                    raise CorruptFileError(str(error)) from error
                raise
            if not data:
                return False
            self._ahead += data
        return True

    def read(self, n_bytes: float = math.inf) -> bytes:
        """Read up to ``n_bytes``, stopping at the end of the file."""
        n_bytes = n_bytes if self.has_more(n_bytes) else len(self._ahead)
        data = bytes(self._ahead[:n_bytes])
        del self._ahead[:n_bytes]
        self.offset += n_bytes
        return data

    def read_lines(self, n_lines: int) -> bytes:
        """Read ``n_lines`` lines, counting the rest of the current line as the first."""
        return b"".join(self.read(self._line_length()) for _ in range(n_lines))

    def lines_starting_in(self, start: int, stop: int) -> tuple[int, bytes]:
        """Return the offset and bytes of the complete lines that start in ``[start, stop)``.

        Ranges must be requested in order. A range that falls inside a single line returns no bytes.
        """
        if self.offset < start:
            self.skip_to(start - self._unit)
            n_bytes = self._line_length(most=stop - self.offset)
            if self.offset + n_bytes == stop:
                return stop, b""
            self.read(n_bytes)
        if (line_start := self.offset) >= stop:
            return line_start, b""
        return line_start, self.read(stop - self._unit - line_start) + self.read_lines(
            1
        )

    def skip_to(self, offset: int) -> None:
        """Advance the cursor to ``offset``."""
        if self._stream.seekable() and offset > self.offset + len(self._ahead):
            self._stream.seek(offset)
            self._ahead, self.offset = bytearray(), offset
        while self.offset < offset and self.has_more():
            self.read(min(offset - self.offset, MAX_READ_BYTES))

    def copy_to(self, path: str) -> None:
        """Write the remaining bytes to a new uncompressed file."""
        arrow_fs, fs_path = _resolve_filesystem(path)
        with arrow_fs.open_output_stream(fs_path, compression=None) as output_stream:
            while self.has_more():
                output_stream.write(self.read(MAX_READ_BYTES))

    def _line_length(self, most: float = math.inf) -> int:
        search_pos = 0
        while search_pos < most:
            # Telling a lone CR from a CRLF requires the next code unit to be buffered.
            is_eof = not self.has_more(search_pos + LOOK_AHEAD_BYTES)
            safe_end = len(self._ahead) if is_eof else len(self._ahead) - 2 * self._unit
            match = self._line_end.search(self._ahead, search_pos)
            if not match or match.start() >= safe_end:
                search_pos = safe_end
                most = min(most, safe_end) if is_eof else most
            elif match.start() % self._unit:
                search_pos = match.start() + 1
            else:
                return min(match.end(), most)
        return most
