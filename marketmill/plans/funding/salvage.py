"""Recover funding rounds from documents rejected by the extraction.

Malformed documents cannot be parsed as JSON, so they are split into segments at brackets and commas.
Running sums give each segment's nesting depth and round, and segments are grouped into one row per round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    first,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    when,
)

from marketmill.plans.funding.documents import ROUND_KEYS, parse_documents
from marketmill.runtime import with_columns_once

_STRING_PATTERN = r""""(?:[^"\\]++|\\.)*+"|(?<!\w)'(?:[^'\\]++|\\.)*+'"""
_COMMENT_PATTERN = r"/\*.*?\*/|(?<!:)//[^\n]*+"
# A segment ends at a bracket or comma. Trailing text only matches if it ends with a closing quote.
_SEGMENT_PATTERN = rf"""(?s)\G(?:{_STRING_PATTERN}|[^\[\]{{}},"']++|(?<=\w)')*+(?:[\[\]{{}},]|(?<=["'])\z)"""
_MEMBER_PATTERN = rf"""(?s)\A\s*+["']?(\w++)["']?\s*+[:=]\s*+(?:({_STRING_PATTERN}|[\w.+-]++)\s*+[,}}]?\z)?"""


def salvage_rounds(documents: DataFrame) -> DataFrame:
    """Recover funding rounds from invalid documents when all five round fields are readable.

    Handles truncated documents, missing company keys and non-standard JSON: single or missing
    quotes, trailing commas, comments, or text around the object. Values that may be truncated are
    never used. ``fault`` is the document's rejection reason, and ``is_closed`` is false for a round
    that is truncated after its five fields.
    """
    invalid_docs = parse_documents(documents, with_rounds=False).filter(
        isnotnull("fault")
    )
    without_comments = regexp_replace(
        "html", f"(?s)({_STRING_PATTERN})|{_COMMENT_PATTERN}", "$1"
    )
    from_first_brace = regexp_extract(without_comments, r"(?s)\{.*", 0)
    exploded_segments = posexplode(
        regexp_extract_all(from_first_brace, lit(_SEGMENT_PATTERN), 0)
    )
    segments = with_columns_once(
        invalid_docs.select(
            "json_url", "fault", exploded_segments.alias("piece_no", "piece")
        ),
        key=regexp_extract("piece", _MEMBER_PATTERN, 1),
        value=regexp_extract("piece", _MEMBER_PATTERN, 2),
        mark=right("piece", lit(1)),
    )

    # Each window partition holds the segments of a single document, which bounds its size.
    doc_window = Window.partitionBy("json_url").orderBy("piece_no")
    depth = col("depth")
    key = col("key")
    delimiter = col("mark")
    depth_delta = (
        when(delimiter.isin("[", "{"), 1)
        .when(delimiter.isin("]", "}"), -1)
        .otherwise(0)
    )
    section = last(when(depth == 1, concat(key, delimiter)), ignorenulls=True).over(
        doc_window
    )
    in_rounds = col("section") == "funding_rounds["
    is_round_end = in_rounds & (depth == 2) & (delimiter == ",")
    company_name = first(
        when((depth == 1) & (key == "name"), col("value")), ignorenulls=True
    )
    full_doc_window = doc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated_segments = (
        segments.withColumn("depth", F.sum(depth_delta).over(doc_window) - depth_delta)
        .withColumns(
            {"section": section, "company_name": company_name.over(full_doc_window)}
        )
        .withColumn(
            "round_no", (count_if(is_round_end).over(doc_window) + 1).cast("int")
        )
    )

    def get_last_value(field_name: str) -> Column:
        has_value = (key == field_name) & (col("value") != "")
        return max_by("value", when(has_value, col("piece_no"))).alias(field_name)

    rounds = (
        annotated_segments.filter(in_rounds & (depth == 3))
        .groupBy("json_url", "round_no", "fault", "company_name")
        .agg(
            *map(get_last_value, ROUND_KEYS),
            bool_or(delimiter == "}").alias("is_closed"),
        )
        .dropna(subset=list(ROUND_KEYS))
    )
    decoded_columns = (
        _decode_value(col(column)).alias(column)
        for column in ("company_name", *ROUND_KEYS)
    )
    return rounds.select("json_url", "round_no", *decoded_columns, "fault", "is_closed")


def _decode_value(value: Column) -> Column:
    """Unquote and unescape strings, map missing values and null literals to null, and keep the rest."""
    json_array = concat(lit("["), value, lit("]"))
    options = {
        "allowUnquotedControlChars": "true",
        "allowBackslashEscapingAnyCharacter": "true",
    }
    unquoted = get(from_json(json_array, "array<string>", options), 0)
    return when(value.rlike(r"""\A["']"""), unquoted).when(
        ~value.isin("", "null", "None"), value
    )
