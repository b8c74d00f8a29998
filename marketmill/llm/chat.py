"""Format conversations as training text with a loss mask, and audit the round trip."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    collect_list,
    expr,
    lit,
    md5,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.llm.frames import apply_row_udf, text_or_empty, with_struct_fields
from marketmill.llm.template import ChatTemplate, Escaper, compile_template
from marketmill.operators.ordering import lowest_first, order_rows

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_TEMPLATE = r"""
{%- for message in messages -%}
    {{ turn_start }}{{ message.role | escape }}{{ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{% endgeneration %}
    {%- else -%}
        {{ message.content | escape }}
    {%- endif -%}
    {{ turn_end + '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start + 'assistant\n' }}{% endif -%}
"""

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGESTS_PER_BATCH = 4096


def build_chatml_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a ChatML template whose loss mask covers exactly the assistant message content."""
    variables = {
        "turn_start": TURN_START,
        "turn_end": TURN_END,
        "add_generation_prompt": add_generation_prompt,
    }
    return compile_template(CHATML_TEMPLATE, variables, (TURN_START, TURN_END))


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 1024
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, ``text`` and ``loss_spans``, whose ``start`` and ``end`` are
    code point offsets into the row's text. Each conversation produces one row (part 0) unless it
    has more than ``turns_per_part`` turns. Longer ones are split so that no task holds the whole
    conversation in memory; concatenating the parts in order gives the full text.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and then by the MD5 of the
    text. Duplicate rows are kept as separate turns. A null role or text is treated as empty, rows
    with a null ``conv_id`` form one conversation, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold a turn")
    cleaned = turns.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
        md5(text_or_empty()).alias("text_md5"),
    )
    ordered = order_rows(
        cleaned, [*lowest_first("turn"), "role", "text_md5"], within=["conv_id"]
    )
    parts = (
        ordered.with_position("position", total="n_turns")
        .rows()
        .groupBy(
            "conv_id",
            "n_turns",
            expr(f"(position - 1) div {turns_per_part}").alias("part"),
        )
        .agg(
            array_sort(collect_list(struct("position", "role", "text"))).alias(
                "messages"
            )
        )
    )

    def render(messages: list[dict], part: int, n_turns: int) -> tuple[str, list]:
        pairs = [(message["role"], message["text"]) for message in messages]
        return template.render(pairs, part * turns_per_part, n_turns)

    schema = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
    rendered = with_struct_fields(
        parts, apply_row_udf(render, schema, "messages", "part", "n_turns")
    )
    return rendered.select("conv_id", "part", "text", "loss_spans")


def audit_chatml(formatted: DataFrame) -> DataFrame:
    """Parse ChatML text into counts and checksums to verify that nothing was lost or injected.

    Returns one row per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text,
    each followed by a newline; ``loss_chars`` and ``loss_sha256`` over the unescaped loss spans;
    and ``formatted_chars``. Hashing is sequential, so the parts of a conversation are streamed
    through a single task in order, one batch at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        escaper = Escaper((TURN_START, TURN_END))
        parts = (part for batch in batches for part in batch.to_pylist())
        digests = (
            {"conv_id": conv_id, **_compute_digests(conv_parts, escaper)}
            for conv_id, conv_parts in itertools.groupby(
                parts, lambda part: part["conv_id"]
            )
        )
        while digest_batch := list(itertools.islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digest_batch, arrow_schema)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return ordered.mapInArrow(audit_partition, schema)


def _compute_digests(parts: Iterable[dict], escaper: Escaper) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        text = part["text"]
        formatted_chars += len(text)
        for turn in text.split(TURN_START)[1:]:
            role_and_text, _, _ = turn.partition(TURN_END)
            turns_hasher.update(f"{escaper.unescape(role_and_text)}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = escaper.unescape(text[span["start"] : span["end"]])
            loss_hasher.update(loss_text.encode())
            loss_chars += len(loss_text)
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hasher.hexdigest(),
        "formatted_chars": formatted_chars,
    }
