"""Split delimited files that are too large for one task into parts at record boundaries.

With multi-line fields, a task that starts mid-file cannot know whether it is inside a quoted field.
Each chunk of lines is therefore parsed for both cases. A running sum over the resulting statistics
then determines each chunk's actual quote state and the number of records that precede it.

A chunk table has a ``file_id``, a ``chunk`` index that increases through the file, and binary
``data``. Any other columns are file metadata and are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    encode,
    expr,
    get,
    greatest,
    isnotnull,
    last,
    left,
    lit,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    stack,
    struct,
    substr,
    try_validate_utf8,
    when,
    zeroifnull,
)

from marketmill.functions import encodings
from marketmill.functions.arrays import let
from marketmill.functions.delimited import Dialect, has_unclosed_quote, split_records
from marketmill.functions.text import count_line_feeds
from marketmill.operators.joins import salted_join
from marketmill.operators.records import DIALECT_COLUMNS, drop_leading_lines
from marketmill.runtime import materialize, with_columns_once

BLOCKS_PER_CHUNK = 256

_CHUNK_KEY = ["file_id", "chunk"]


def assemble_file_parts(
    blocks: DataFrame,
    dialect: Dialect = Dialect(),
    skip_lines: int = 0,
    blocks_per_chunk: int = BLOCKS_PER_CHUNK,
) -> DataFrame:
    """Build a table of file parts from each file's ``block_text``, ordered by ``block_id``.

    Blocks may be split anywhere, even within a line ending or escape sequence, and their IDs may
    have gaps. The preamble may span any number of blocks. A file that is not valid UTF-8 produces
    a single row with ``fault`` set to ``undecodable``.
    """
    chunk = expr(f"block_id div {blocks_per_chunk}").alias("chunk")
    data = _concat_bytes_in_order(col("block_text").cast("binary"), "block_id").alias(
        "data"
    )
    chunks = blocks.groupBy(*blocks.drop("block_id", "block_text").columns, chunk).agg(
        data
    )
    return _split_into_parts(
        _align_chunks_to_lines(materialize(chunks)), dialect, skip_lines
    )


def _concat_bytes_in_order(data: Column, order_col: str) -> Column:
    """Return an aggregate expression that concatenates bytes sorted by ``order_col``."""
    text = encodings.decode_latin_1(data).alias("text")
    sorted_pieces = sort_array(collect_list(struct(order_col, text)))
    return encode(array_join(sorted_pieces["text"], ""), encodings.LATIN_1)


def _align_chunks_to_lines(chunks: DataFrame) -> DataFrame:
    """Move each materialized chunk's trailing partial line to the next chunk with a line ending."""
    # A trailing carriage return may be the first half of a CRLF.
    raw = encodings.decode_latin_1(col("data"))
    whole_lines_pattern = r"(?s)\A(?:.*(?:\n|\r(?=.)))?"
    splits = chunks.select(
        *_CHUNK_KEY,
        F.length(regexp_extract(raw, whole_lines_pattern, 0)).alias("length"),
    )
    length = col("length")
    target_chunk = col("ended_before")
    splits = splits.withColumn(
        "ended_before", count_if(length > 0).over(preceding_chunks_window())
    )
    pieces = stack(
        lit(2),
        *(target_chunk, substr("data", lit(1), length)),
        *(target_chunk + (length > 0).cast("int"), substr("data", length + 1)),
    )
    stacked = chunks.join(materialize(splits), _CHUNK_KEY).select(
        "*", pieces.alias("target", "piece")
    )
    regrouped = stacked.groupBy(*_get_file_metadata_columns(chunks), "target").agg(
        _concat_bytes_in_order(col("piece"), "chunk")
    )
    return regrouped.toDF(*_get_file_metadata_columns(chunks), "chunk", "data")


def _split_into_parts(
    chunks: DataFrame, dialect: Dialect, skip_lines: int
) -> DataFrame:
    """Build a table of file parts from line-aligned chunks numbered from 0."""
    metadata_cols = _get_file_metadata_columns(chunks)
    text = try_validate_utf8(col("data").cast("string"))
    text = when(col("chunk") == 0, encodings.strip_byte_order_mark(text)).otherwise(
        text
    )
    decoded = with_columns_once(chunks, text=text).drop("data")
    text_chunks = materialize(
        decoded.withColumn("n_lines", regexp_count("text", lit(r"\r\n?|\n")))
    )

    skip_counts = text_chunks.select(
        *_CHUNK_KEY,
        (
            skip_lines - zeroifnull(F.sum("n_lines").over(preceding_chunks_window()))
        ).alias("n_to_skip"),
        bool_and(isnotnull("n_lines"))
        .over(Window.partitionBy("file_id"))
        .alias("is_decoded"),
    )
    after_preamble = when(
        col("is_decoded"), drop_leading_lines(col("text"), col("n_to_skip"))
    )
    lines = with_columns_once(
        text_chunks.join(materialize(skip_counts), _CHUNK_KEY), lines=after_preamble
    )
    offsets = compute_chunk_offsets(lines.select(*_CHUNK_KEY, "lines"), dialect)
    pieces = _split_at_record_boundaries(
        lines.join(materialize(offsets), _CHUNK_KEY), dialect
    )

    def build_parts(df: DataFrame) -> DataFrame:
        body = array_join(
            sort_array(collect_list(struct("chunk", "piece")))["piece"], ""
        )
        return df.groupBy(*metadata_cols, "is_decoded", "records_before").agg(
            body.alias("body")
        )

    first_record = get(split_records(col("body"), *dialect.columns()), 0).alias(
        "first_record"
    )
    first_records = build_parts(
        pieces.filter("n_before = 0 AND records_before = 0")
    ).select("file_id", first_record)
    return salted_join(
        materialize(build_parts(pieces)), materialize(first_records), "file_id"
    ).select(
        *metadata_cols,
        when(col("is_decoded"), col("body")).alias("body"),
        when(~col("is_decoded"), "undecodable").alias("fault"),
        col("records_before").cast("int"),
        "first_record",
        lit(0).alias("skip_lines"),
        *(
            column.alias(name)
            for name, column in zip(DIALECT_COLUMNS, dialect.columns())
        ),
    )


def _get_file_metadata_columns(chunks: DataFrame) -> list[str]:
    return chunks.drop("chunk", "data").columns


def preceding_chunks_window() -> WindowSpec:
    """Return a window over the preceding chunks of the same file."""
    return (
        Window.partitionBy("file_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _lines_with_quote_state(starts_open: Column, dialect: Dialect) -> Column:
    """Return a chunk's lines, prefixed with a quote if the chunk starts inside a quoted field."""
    return concat_ws("", when(starts_open, dialect.quote), "lines")


def compute_chunk_offsets(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Replace each chunk's ``lines`` with its record offsets, without shuffling the text.

    ``starts_open`` is true if the chunk starts inside a quoted field. ``n_ended`` counts the
    records that end in the chunk, the first of them after ``n_head_lines`` lines. ``n_before``
    counts the records that end in preceding chunks, and ``n_in_file`` is the total for the file.
    """

    def compute_stats(starts_open: bool) -> Column:
        def summarize_records(records: Column) -> Column:
            return struct(
                size(records).alias("n_ended"),
                (count_line_feeds(get(records, 0)) + 1).alias("n_head_lines"),
                has_unclosed_quote(lines, dialect).alias("ends_open"),
            )

        lines = _lines_with_quote_state(lit(starts_open), dialect)
        return let(split_records(lines, *dialect.columns()), summarize_records)

    chunk_stats = with_columns_once(
        chunks, if_closed=compute_stats(False), if_open=compute_stats(True)
    )
    # A chunk preserves the quote state, flips it or, with strict quotes, resets it to a fixed
    # value. The current state is therefore the last reset value with all later flips applied.
    opens, stays_open, n_flips = map(
        col, ("if_closed.ends_open", "if_open.ends_open", "n_flips")
    )
    last_reset = last(
        when(opens == stays_open, n_flips + opens.cast("int")), ignorenulls=True
    )
    actual_stats = when(col("starts_open"), col("if_open")).otherwise(col("if_closed"))
    return (
        chunk_stats.drop("lines")
        .withColumn(
            "n_flips", count_if(opens & ~stays_open).over(preceding_chunks_window())
        )
        .withColumn(
            "starts_open",
            (n_flips + zeroifnull(last_reset.over(preceding_chunks_window()))) % 2 == 1,
        )
        .withColumns({name: actual_stats[name] for name in ("n_ended", "n_head_lines")})
        .withColumn("is_first", count("*").over(preceding_chunks_window()) == 0)
        .withColumn(
            "n_before", zeroifnull(F.sum("n_ended").over(preceding_chunks_window()))
        )
        .withColumn("n_in_file", F.sum("n_ended").over(Window.partitionBy("file_id")))
        .drop("if_closed", "if_open", "n_flips")
    )


def _split_at_record_boundaries(chunks: DataFrame, dialect: Dialect) -> DataFrame:
    """Split each chunk after its last record, assigning the tail to the part that completes it."""
    records = split_records(
        _lines_with_quote_state(col("starts_open"), dialect), *dialect.columns()
    )
    chunks = with_columns_once(chunks, ended=records)
    n_ended = size("ended")
    n_before = col("n_before")
    length = (
        F.length(array_join("ended", "")) + n_ended - col("starts_open").cast("int")
    )
    length = greatest(length, lit(0))
    tail = substr("lines", length + 1)
    # An unterminated record may be as long as the file, so replace it with a placeholder quote.
    tail_starts_record = (tail != "") & ((n_ended > 0) | ~col("starts_open"))
    tail = when(n_before + n_ended < col("n_in_file"), tail).when(
        tail_starts_record, dialect.quote
    )
    pieces = stack(lit(2), n_before, left("lines", length), n_before + n_ended, tail)
    # Keep the first part of every file, even if it is empty.
    should_keep = (col("piece") != "") | (
        col("is_first") & (col("records_before") == 0)
    )
    return chunks.select("*", pieces.alias("records_before", "piece")).filter(
        should_keep
    )
