"""Resolve links against a page's base URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from marketmill.functions.arrays import let

_SCHEME = r"\A[a-zA-Z][a-zA-Z0-9+.-]*+:"
_ORIGIN = rf"{_SCHEME}//[^/?#]++"
_URL_PARTS = rf"(?s)({_ORIGIN})([^?#]*+)(.*)"


def resolve_url(link: Column, base_url: Column) -> Column:
    """Resolve a link per RFC 3986, without percent-encoding or case normalization.

    Return null if the link is null, or if it is relative and ``base_url`` lacks a scheme or host.
    """

    def get_base_prefix(target: Column) -> Column:
        base_dir = concat(
            regexp_extract(base_url, f"{_ORIGIN}(?:/[^?#]*(?=/))?", 0), lit("/")
        )
        return (
            when(target.startswith("//"), regexp_extract(base_url, _SCHEME, 0))
            .when(target.startswith("/"), regexp_extract(base_url, _ORIGIN, 0))
            .when(target.startswith("?"), regexp_extract(base_url, "[^?#]*", 0))
            .when(strip_fragment(target) == "", strip_fragment(base_url))
            .otherwise(base_dir)
        )

    def make_absolute(target: Column) -> Column:
        resolved = concat(get_base_prefix(target), target)
        return when(target.rlike(_SCHEME), target).when(
            base_url.rlike(_ORIGIN), resolved
        )

    return let(let(link, make_absolute), _remove_dot_segments)


def strip_fragment(url: Column) -> Column:
    """Remove the URL fragment: the first ``#`` and everything after it."""
    return substring_index(url, "#", 1)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        return (
            when(segment == "/..", regexp_replace(path, r"/[^/]*+\z", ""))
            .when(segment == "/.", path)
            .otherwise(concat(path, segment))
        )

    origin, path, query_and_fragment = (
        regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3)
    )
    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/[^/]*"), 0
    )
    normalized = concat(
        origin, aggregate(segments, lit(""), apply_segment), query_and_fragment
    )
    return when(url.contains("/.") & url.rlike(_ORIGIN), normalized).otherwise(url)
