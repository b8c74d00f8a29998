"""Small string helpers."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    regexp_replace,
    replace,
    translate,
    when,
)


def trim(text: Column | str) -> Column:
    """Remove leading and trailing spaces and control characters (U+0000 to U+0020)."""
    return regexp_replace(text, r"\A[\x00-\x20]++|(?<![\x00-\x20])[\x00-\x20]++\z", "")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return ``text`` if it fully matches ``pattern``, otherwise null."""
    return when(text.rlike(rf"\A(?:{pattern})\z"), text)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def count_line_feeds(text: Column) -> Column:
    """Count the line feeds in a string."""
    return octet_length(text) - octet_length(replace(text, lit("\n")))
