"""Extract elements, links and text from stored HTML, like a browser with scripting disabled.

Tags are case-insensitive and may be unclosed, markup in comments and scripts is ignored, and
entities are decoded. No DOM is built. The HTML is split into segments at structural tags, and a
single pass over the segments tracks the stack of open elements and records where each one ends.
The cost of each step is proportional to the nesting depth.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    format_string,
    from_json,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    unhex,
    when,
)

from marketmill.functions.arrays import let
from marketmill.functions.encodings import remap_windows_1252
from marketmill.functions.text import ascii_lower, trim

# Raw text elements (whose content is not parsed), table elements and other structural elements.
_RAW_TEXT_TAGS = (
    *("script", "style", "title", "textarea", "iframe", "template"),
    *("noframes", "noembed", "xmp"),
)
_CELLS = ("td", "th", "caption")
_ROWS = ("tr", "tbody", "thead", "tfoot")
_BLOCK_TAGS = (
    *(
        "table",
        "ul",
        "ol",
        "li",
        "dl",
        "div",
        "nav",
        "header",
        "footer",
        "main",
        "section",
    ),
    *(
        "article",
        "aside",
        "blockquote",
        "fieldset",
        "figure",
        "details",
        "menu",
        "center",
    ),
)

# Patterns for a tag (whose quoted values may contain ">"), a comment or declaration, and a raw text
# element with its content. Each may be truncated by the end of the page.
_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))?+"""
_TAG = rf"</?[a-z][^\s/>]*+(?:[\s/]++|{_ATTRIBUTE})*+>?"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\z))|<(?:[!?]|/(?![a-z]))[^>]*+>?"
_RAW_TEXT_ELEMENT = "|".join(
    rf"<{name}{_TAG_NAME_END}.*?(?=</{name}{_TAG_NAME_END}|\z)"
    for name in _RAW_TEXT_TAGS
)
_MARKUP = f"(?>{_RAW_TEXT_ELEMENT}|{_TAG}|{_COMMENT})"


def _skip_elements_pattern(*stop_tags: str) -> str:
    """Build a regex that skips open element names until it reaches one of ``stop_tags``."""
    return rf"(?:(?!(?:{'|'.join(stop_tags)}) )\S++ )*+"


# The stack of open elements is a string, innermost first, such as "li 7ul td table ". A list item
# in the container has its segment index after the space. With the current tag name prepended, these
# rules match that name and every element the tag closes. The last rule closes nothing.
_CLOSING_RULES = (
    # A cell or row tag closes every open element inside its table.
    rf"/?(?:{'|'.join(_CELLS + _ROWS)}) {_skip_elements_pattern('table')}(?=table )",
    # A table is closed by its end tag, or by another table starting outside its cells.
    rf"/table {_skip_elements_pattern('table')}table ",
    rf"table {_skip_elements_pattern('table', *_CELLS)}table ",
    # A list item is closed by the next <li> or </li> in the same list.
    r"li (?:div )*+li ",
    rf"/li {_skip_elements_pattern('li', 'ul', 'ol', 'table', *_CELLS)}li ",
    # Any other end tag closes the innermost matching element in the same cell.
    r"/(?!li )(\S++) " + _skip_elements_pattern(r"\1", "table", *_CELLS) + r"\1 ",
    r"\S*+ ",
)
_CLOSED_BY_TAG = rf"\A(?:{'|'.join(_CLOSING_RULES)})".replace(" ", r" \d*+")
# F.aggregate copies its accumulator array on every append, so each chunk starts with an empty one.
_SEGMENTS_PER_CHUNK = 128

# Foreign content (SVG or MathML) ends at its end tag or at a tag that is not allowed inside it.
# Raw text elements can be self-closing only within foreign content.
_FOREIGN_TAGS = "svg|math"
_FOREIGN_CONTENT_END = rf"<(?:/(?:{_FOREIGN_TAGS})|/?(?:{'|'.join(_BLOCK_TAGS)}|p|br|span|b|i|img)){_TAG_NAME_END}"
_SELF_CLOSING_TAG_END = rf"{_TAG_NAME_END}(?:[\s/]++|{_ATTRIBUTE})*+(?<=/)>"
_FOREIGN_CONTENT = rf"<(?:{_FOREIGN_TAGS})(?:{_SELF_CLOSING_TAG_END}|(?:[^<]++|(?!{_FOREIGN_CONTENT_END})(?:{_TAG}|{_COMMENT}|<))*+)"

# Named entities, sorted by code point so that the most common characters come first.
_ENTITIES = {
    f"&{name}": text for name, text in sorted(html5.items(), key=lambda item: item[1])
}
# Legacy entities need no semicolon, and some newer entity names have a legacy name as a prefix.
_LEGACY_ENTITY_NAMES = "|".join(
    sorted((n for n in html5 if n[-1] != ";"), key=len, reverse=True)
)
_LEGACY_PREFIXED_ENTITY_NAMES = "|".join(
    n for n in html5 if re.match(f"(?:{_LEGACY_ENTITY_NAMES})[^;]", n)
)


@dataclass(frozen=True)
class ElementSelector:
    """Selects elements by lowercase tag name and, optionally, an exact attribute value."""

    tag: str
    attribute: str | None = None
    value: str | None = None

    @property
    def start_tag(self) -> str:
        """Regex matching HTML that begins with the selected element's start tag."""
        tag_pattern = rf"\A(?=<(?i:{re.escape(self.tag)}){_TAG_NAME_END})"
        if self.attribute is None:
            return tag_pattern
        value_pattern = "".join(map(_char_or_entity_pattern, self.value))
        optionally_quoted = (
            rf"""(?:"{value_pattern}"|'{value_pattern}'|{value_pattern}(?=[\s>]))"""
        )
        return rf"{tag_pattern}{_attribute_prefix_pattern(self.attribute)}\s*+=\s*+{optionally_quoted}"


def _char_or_entity_pattern(character: str) -> str:
    """Build a regex that matches a character literally or as an HTML entity."""
    code = ord(character)
    entities = (f"&{name}" for name, text in html5.items() if text == character)
    return f"(?:{'|'.join([re.escape(character), f'&#0*{code};', f'(?i:&#x0*{code:x};)', *entities])})"


def _attribute_prefix_pattern(attribute_name: str) -> str:
    """Build a regex that matches a start tag through the first attribute name that matches."""
    name_pattern = rf"(?i:{re.escape(attribute_name)})(?=[\s/>=])"
    return rf"<[^\s/>]++(?:[\s/]++|(?!{name_pattern}){_ATTRIBUTE})*+{name_pattern}"


def _until_tags_pattern(tags: str) -> str:
    """Build a regex that matches text and markup up to the next of the given tags."""
    return f"(?:[^<]++|(?!<(?:{tags}){_TAG_NAME_END}[^>]*+>)(?:{_MARKUP}|<))*+"


def _remove_self_closing_raw_text_tags(html: Column) -> Column:
    """Remove tags such as ``<title/>`` from SVG and MathML, where they do not start raw text."""
    self_closing_pattern = (
        rf"(?i)<(?:{'|'.join(_RAW_TEXT_TAGS)}){_SELF_CLOSING_TAG_END}"
    )
    segment_pattern = rf"(?is)\G(?:(?=<(?:{_FOREIGN_TAGS}){_TAG_NAME_END}){_FOREIGN_CONTENT}|{_until_tags_pattern(_FOREIGN_TAGS)})"

    def clean_segment(segment: Column) -> Column:
        is_foreign_content = segment.rlike(
            rf"(?i)\A<(?:{_FOREIGN_TAGS}){_TAG_NAME_END}"
        )
        return when(
            is_foreign_content, regexp_replace(segment, self_closing_pattern, "")
        ).otherwise(segment)

    def clean_page(page: Column) -> Column:
        segments = transform(
            regexp_extract_all(page, lit(segment_pattern), 0), clean_segment
        )
        return when(
            page.rlike(self_closing_pattern), array_join(segments, "")
        ).otherwise(page)

    return let(html, clean_page)


def _remove_template_content(html: Column) -> Column:
    """Remove the content of ``template`` elements, which can nest, unlike other raw text tags."""
    segment_pattern = rf"(?is)\G(?:(?=</?template{_TAG_NAME_END}){_TAG})?{_until_tags_pattern('/?template')}"

    def track_depth(acc: Column, segment: Column) -> Column:
        opens, closes = (
            segment.rlike(rf"(?i)\A<{prefix}template{_TAG_NAME_END}")
            for prefix in ("", "/")
        )
        depth = greatest(acc["depth"] + opens.cast("int") - closes.cast("int"), lit(0))
        visible_mask = concat(
            acc["shown"], when(depth == 0, lit(b"1")).otherwise(lit(b"0"))
        )
        return struct(depth.alias("depth"), visible_mask.alias("shown"))

    def join_visible_segments(segments: Column) -> Column:
        def filter_visible(acc: Column) -> Column:
            return F.filter(
                segments, lambda _, i: acc["shown"].substr(i + 1, lit(1)) == b"1"
            )

        initial_state = struct(lit(0).alias("depth"), lit(b"").alias("shown"))
        return array_join(
            aggregate(segments, initial_state, track_depth, filter_visible), ""
        )

    def clean_page(page: Column) -> Column:
        cleaned = let(
            regexp_extract_all(page, lit(segment_pattern), 0), join_visible_segments
        )
        return when(page.rlike("(?i)<template"), cleaned).otherwise(page)

    return let(html, clean_page)


def _split_at_structural_tags(html: Column, container: ElementSelector) -> Column:
    """Split HTML into segments that each start with a structural tag."""
    tags = f"/?(?:{'|'.join((*_BLOCK_TAGS, *_CELLS, *_ROWS, container.tag))})"
    segment_pattern = (
        rf"(?is)\G{_until_tags_pattern(tags)}({_TAG}{_until_tags_pattern(tags)})"
    )
    return regexp_extract_all(
        _remove_template_content(_remove_self_closing_raw_text_tags(html)),
        lit(segment_pattern),
    )


def _join_segments(segments: Column, start: Column, end: Column) -> Column:
    return array_join(
        transform(sequence(start, end - 1), lambda index: segments[index]), ""
    )


def _close_item_spans(open_elements: Column, end: Column) -> Column:
    """Return a span for each list item in ``open_elements``, from its start index to ``end``."""
    starts = regexp_extract_all(open_elements, lit(r" (\d++)")).cast("array<int>")
    return transform(
        starts, lambda start: struct(start.alias("start"), end.alias("end"))
    )


def _parse_container(segments: Column, container: Column) -> Column:
    """Parse from the first segment to the end of the element opened at index ``container``.

    Return the final parser state, which includes the element's ``end`` index, the spans of the
    closed list ``items`` and the stack of elements still ``open``.
    """
    empty_items = array().cast("array<struct<start: int, end: int>>")

    def make_state(
        open_elements: Column, container_depth: Column, end: Column, items: Column
    ) -> Column:
        fields = {
            "open": open_elements,
            "outside": container_depth,
            "end": end,
            "items": items,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def parse_segment(state: Column, index: Column) -> Column:
        def update_state(tag_and_closed: Column) -> Column:
            tag = substring_index(tag_and_closed, " ", 1)
            still_open = substr(state["open"], length(tag_and_closed) - length(tag))
            depth = length(state["open"]) + length(tag) + 1 - length(tag_and_closed)
            is_orphan_cell = tag.isin(*_CELLS) & ~still_open.contains("table ")
            opens_element = ~(tag.startswith("/") | tag.isin(*_ROWS) | is_orphan_cell)
            closes_container = depth <= state["outside"]
            item_index = when(
                (tag == "li") & (index > container) & ~closes_container,
                index.cast("string"),
            )
            closed_items = concat(
                state["items"], _close_item_spans(tag_and_closed, index)
            )
            return make_state(
                concat_ws(
                    "",
                    when(opens_element, concat(tag, lit(" "))),
                    item_index,
                    still_open,
                ),
                when(index == container, depth).otherwise(state["outside"]),
                when(closes_container, index).otherwise(state["end"]),
                when(index > container, closed_items).otherwise(state["items"]),
            )

        tag = ascii_lower(regexp_extract(segments[index], r"\A<(/?[^\s/>]++)", 1))
        closing_match = regexp_extract(
            concat_ws(" ", tag, state["open"]), _CLOSED_BY_TAG, 0
        )
        return when(index < state["end"], let(closing_match, update_state)).otherwise(
            state
        )

    def parse_chunk(state: Column, chunk_start: Column) -> Column:
        def merge_items(chunk_state: Column) -> Column:
            return chunk_state.withField(
                "items", concat(state["items"], chunk_state["items"])
            )

        indexes = sequence(
            chunk_start, least(chunk_start + _SEGMENTS_PER_CHUNK, state["end"]) - 1
        )
        initial_state = state.withField("items", empty_items)
        next_state = aggregate(indexes, initial_state, parse_segment, merge_items)
        return when(chunk_start < state["end"], next_state).otherwise(state)

    chunk_starts = sequence(lit(0), size(segments) - 1, lit(_SEGMENTS_PER_CHUNK))
    return aggregate(
        chunk_starts,
        make_state(lit(""), lit(-1), size(segments), empty_items),
        parse_chunk,
    )


def _extract_from_first_match(
    html: Column,
    container: ElementSelector,
    extractor: Callable[[Column, Column, Column], Column],
) -> Column:
    """Apply ``extractor`` to the first matching element, or return null if there is none.

    ``extractor`` receives the segments, the matching index and the :func:`_parse_container` result.
    """

    def extract_at(segments: Column, start: Column) -> Column:
        return when(
            start >= 0,
            let(
                _parse_container(segments, start),
                lambda state: extractor(segments, start, state),
            ),
        )

    def find_and_extract(segments: Column) -> Column:
        matches = transform(
            segments, lambda segment: segment.rlike(container.start_tag)
        )
        start = array_position(matches, True).cast("int") - 1
        return let(start, lambda index: extract_at(segments, index))

    return let(_split_at_structural_tags(html, container), find_and_extract)


def extract_first_element(html: Column, container: ElementSelector) -> Column:
    """Return the HTML of the first matching element, including its descendants, or null."""
    return _extract_from_first_match(
        html,
        container,
        lambda segments, start, state: _join_segments(segments, start, state["end"]),
    )


def extract_list_items(html: Column, container: ElementSelector) -> Column:
    """Return the HTML of each ``li`` at any depth in the first matching element, or null."""

    def extract_items(segments: Column, _: Column, state: Column) -> Column:
        spans = sort_array(
            concat(state["items"], _close_item_spans(state["open"], state["end"]))
        )
        return transform(
            spans, lambda span: _join_segments(segments, span["start"], span["end"])
        )

    return _extract_from_first_match(html, container, extract_items)


def anchors(html: Column) -> Column:
    """Return the HTML of each ``a`` element.

    An unclosed anchor ends at the next anchor or at the end of its table cell. ``html`` must be an
    element or list item extracted by this module; use :func:`extract_page_anchors` for a full page.
    """
    stop_tags = f"/?(?:a|{'|'.join(_CELLS + _ROWS)})|/table"
    return regexp_extract_all(
        html,
        lit(
            rf"(?is)\G{_until_tags_pattern('a')}({_TAG}{_until_tags_pattern(stop_tags)})"
        ),
    )


def extract_page_anchors(page: Column) -> Column:
    """Extract the :func:`anchors` from a full HTML page."""
    return anchors(_remove_template_content(_remove_self_closing_raw_text_tags(page)))


def attribute(element: Column, name: str) -> Column:
    """Return the decoded value of an attribute on the element's start tag, or null if absent."""
    value_pattern = r"""\s*+=\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    pattern = rf"\A{_attribute_prefix_pattern(name)}(?:{value_pattern})?"
    raw_value = get(regexp_extract_all(element, lit(pattern)), 0)
    return decode_entities(raw_value, in_attribute=True)


def href(anchor: Column) -> Column:
    """Return the trimmed ``href`` of an ``a`` element, or null if absent."""
    return trim(attribute(anchor, "href"))


def extract_text(html: Column) -> Column:
    """Extract the text content, trimmed and with each run of whitespace collapsed to one space."""
    text = decode_entities(regexp_replace(html, f"(?is)(?=<){_MARKUP}", ""))
    return F.trim(regexp_replace(text, r"[\t\n\f\r ]++", " "))


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities. In an attribute, ``&copy=1`` is a query parameter."""
    legacy_pattern = f"(?:{_LEGACY_ENTITY_NAMES})" + (
        "(?:;|(?![=a-zA-Z0-9]))" if in_attribute else ";?"
    )
    token_pattern = f"[^&]++|&(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|{_LEGACY_PREFIXED_ENTITY_NAMES}|{legacy_pattern}|[a-zA-Z0-9]++;)?"

    def decode_token(token: Column) -> Column:
        entity_map = from_json(lit(json.dumps(_ENTITIES)), "map<string,string>")
        return (
            when(~token.startswith("&"), token)
            .when(
                token.startswith("&#"), _decode_numeric_entity(btrim(token, lit("&#;")))
            )
            .otherwise(coalesce(entity_map[token], token))
        )

    def decode_text(raw_text: Column) -> Column:
        decoded_tokens = transform(
            regexp_extract_all(raw_text, lit(token_pattern), 0), decode_token
        )
        return when(raw_text.contains("&"), array_join(decoded_tokens, "")).otherwise(
            raw_text
        )

    return let(text, decode_text)


def _decode_numeric_entity(number: Column) -> Column:
    def decode_code_point(code: Column) -> Column:
        is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        # Prepend a byte order mark so that a literal U+FEFF is not consumed as one.
        decoded = decode(unhex(format_string("0000feff%08x", code)), "UTF-32")
        return when(is_valid, remap_windows_1252(decoded)).otherwise(
            "\N{REPLACEMENT CHARACTER}"
        )

    from_hex = conv(regexp_extract(number, r"\A[xX]0*(.{1,6})\z", 1), 16, 10)
    return let(coalesce(from_hex, number).try_cast("int"), decode_code_point)
