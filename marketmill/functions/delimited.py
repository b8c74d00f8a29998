"""Parse delimited text into records and fields, and format fields as records.

Spark's CSV reader supports either doubled or escaped quotes, one dialect per read and a fixed
number of fields. These expressions support both quoting styles at once, variable-length records
and per-row dialects. All regex quantifiers are possessive, so matching takes linear time and
constant stack space.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat,
    concat_ws,
    forall,
    format_string,
    length,
    lit,
    printf,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
)

from marketmill.functions.charsets import Charset
from marketmill.functions.encodings import UTF_8

# The patterns are format strings parameterized by the separator, quote and escape characters.
_S, _Q, _E = "%1$s", "%2$s", "%3$s"
# An escape character plus the character it escapes, if any, and a quoted section.
_ESCAPED = f"{_E}[{_Q}{_E}]?+"
_QUOTED = f"{_Q}(?:[^{_Q}{_E}]++|{_ESCAPED})*+{_Q}"
# An escaped or doubled character. Group 1 or 2 captures the literal character.
_LITERALS = f"{_E}([{_Q}{_E}])?|{_Q}({_Q})"
_PATTERNS = {
    # The next record or field: everything up to an unquoted line ending or separator.
    "record": rf"\G((?:[^\n{_Q}{_E}]++|{_ESCAPED}|{_QUOTED})*+)\n",
    "field": rf"\G((?:[^{_S}{_Q}{_E}]++|{_ESCAPED}|{_QUOTED})*+){_S}",
    # An entire string with no unclosed quote.
    "closed": rf"\A(?:[^{_Q}{_E}]++|{_ESCAPED}|{_QUOTED})*+\z",
    # A field's quoting and escaping. Replacing each match with its groups yields the value.
    "markup": rf"\A{_Q}|\A[\s&&[^{_Q}{_E}]]++{_Q}(?!{_Q})|{_LITERALS}|{_Q}\z",
}
# Quote modes and their pattern overrides. In strict mode, escapes apply only inside quotes and
# unquoted text is dropped.
STRICT, KEEP_SPACE = "strict", "keep_space"
_PATTERNS_BY_MODE = {
    STRICT: {
        "record": rf"\G((?:[^\n{_Q}]++|{_QUOTED})*+)\n",
        "field": rf"\G((?:[^{_S}{_Q}]++|{_QUOTED})*+){_S}",
        "closed": rf"\A(?:[^{_Q}]++|{_QUOTED})*+\z",
        "markup": rf"(?:\A|{_Q}(?!{_Q}))[^{_Q}]*+(?:{_Q}|\z)|{_LITERALS}",
    },
    KEEP_SPACE: {"markup": rf"\A{_Q}|{_LITERALS}|{_Q}\z"},
}
# Sentinel for a disabled character: valid text never contains a lone surrogate.
_DISABLED_CODE_POINT = 0xD800


@dataclass(frozen=True)
class Dialect:
    """Separator, quoting and escaping options for reading delimited text.

    Set ``quote`` or ``escape`` to ``None`` to disable it. With ``strict_quotes``, only the quoted
    part of a field is kept. Otherwise, ``keep_leading_space`` preserves whitespace before an
    opening quote, along with that quote.
    """

    separator: str = ","
    quote: str | None = '"'
    escape: str | None = "\\"
    strict_quotes: bool = False
    keep_leading_space: bool = False

    def __post_init__(self):
        chars = [
            self.separator or "",
            *(c for c in (self.quote, self.escape) if c is not None),
        ]
        if any(len(char) != 1 for char in chars) or len(set(chars)) < len(chars):
            raise ValueError(
                "separator, quote and escape must be single, different characters"
            )

    def columns(self) -> list[Column]:
        """Return the separator, quote, escape and quote mode as literal columns."""
        mode = (
            STRICT
            if self.strict_quotes
            else KEEP_SPACE if self.keep_leading_space else None
        )
        return [
            lit(c).cast("string")
            for c in (self.separator, self.quote, self.escape, mode)
        ]


@dataclass(frozen=True)
class OutputDialect:
    """Options for writing delimited text. By default, quotes in a field are escaped by doubling.

    Code points that ``encoding`` cannot represent are written as question marks.
    ``byte_order_mark`` controls whether files start with a BOM; by default, UTF-16 and UTF-32 do.
    """

    separator: str = ","
    quote: str | None = '"'
    escape: str | None = '"'
    line_end: str = "\n"
    encoding: str = UTF_8
    byte_order_mark: bool | None = None

    def __post_init__(self):
        charset = Charset.named(self.encoding)
        if not charset.byte_order_mark and self.byte_order_mark:
            raise ValueError(f"{self.encoding} has no byte order mark")
        special_chars = "".join(
            filter(None, (self.separator, self.quote, self.escape, self.line_end))
        )
        # Only encodings that cover all of Unicode have a byte order mark.
        if not charset.byte_order_mark and "?" in charset.try_decode(
            charset.encode(special_chars)
        ):
            raise ValueError(
                f"in {self.encoding}, {special_chars!r} looks like a missing character"
            )

    def as_input(self) -> Dialect:
        """Return the input dialect for reading files written with this dialect."""
        escape = None if self.escape == self.quote else self.escape
        return Dialect(self.separator, self.quote, escape)

    @property
    def has_byte_order_mark(self) -> bool:
        """Whether files start with a byte order mark."""
        is_wide = Charset.named(self.encoding).unit_bytes > 1
        return is_wide if self.byte_order_mark is None else self.byte_order_mark

    @property
    def escapes(self) -> dict[str, str]:
        """Mapping of special characters to escape sequences, in the order they must be applied."""
        special_chars = (self.escape, self.quote) if self.escape else ()
        return {char: self.escape + char for char in special_chars if char}

    def record_of(self, fields: Iterable[str]) -> str:
        """Format Python strings, such as header names, the same way as :func:`format_record`."""
        quote = self.quote or ""
        escapes = str.maketrans(self.escapes)
        return self.separator.join(
            quote + field.translate(escapes) + quote for field in fields
        )


def is_valid_dialect(separator: Column, quote: Column, escape: Column) -> Column:
    """Return whether per-row dialect characters satisfy the :class:`Dialect` validation rules."""
    chars = array_compact(array(separator, quote, escape))
    are_single_chars = forall(chars, lambda char: length(char) == 1)
    return (
        separator.isNotNull()
        & are_single_chars
        & (size(array_distinct(chars)) == size(chars))
    )


def _build_pattern(
    name: str, separator: Column, quote: Column, escape: Column, mode: Column
) -> Column:
    overrides = (
        when(mode == m, patterns[name])
        for m, patterns in _PATTERNS_BY_MODE.items()
        if name in patterns
    )
    template = coalesce(*overrides, lit(_PATTERNS[name]))
    codes = (
        coalesce(F.ascii(c), lit(_DISABLED_CODE_POINT))
        for c in (separator, quote, escape)
    )
    return printf(template, *(format_string(r"\x{%x}", code) for code in codes))


def build_field_rules(
    separator: Column, quote: Column, escape: Column, mode: Column
) -> Column:
    """Build a dialect's parsing rules for :func:`split_complete_record`, to be computed once."""
    # Avoid regexp_replace: it corrupts literals when two jobs constant-fold the same expression
    # concurrently.
    escaped_separator = concat_ws(
        "", when(separator.rlike(r"\p{Punct}"), "\\"), separator
    )
    return struct(
        separator.alias("separator"),
        quote.alias("quote"),
        escape.alias("escape"),
        mode.eqNullSafe(STRICT).alias("is_strict"),
        escaped_separator.alias("separator_pattern"),
        _build_pattern("field", separator, quote, escape, mode).alias("field"),
        _build_pattern("markup", separator, quote, escape, mode).alias("markup"),
    )


def split_records(
    lines: Column, separator: Column, quote: Column, escape: Column, mode: Column
) -> Column:
    """Split LF-terminated lines into records, stopping before the first with an unclosed quote."""
    return regexp_extract_all(
        lines, _build_pattern("record", separator, quote, escape, mode)
    )


def split_complete_record(record: Column, rules: Column) -> Column:
    """Split a record that has no unclosed quote into fields.

    An escape character makes a following quote or escape literal and is otherwise dropped. Doubled
    quotes collapse to one, except at the very start of a field. Enclosing quotes are stripped,
    along with any whitespace before the opening quote; quotes in the middle of a field are kept.
    """

    def needs_unquoting(text: Column) -> Column:
        return (
            rules["is_strict"]
            | text.contains(rules["quote"])
            | text.contains(rules["escape"])
        )

    def unquote_field(raw_field: Column) -> Column:
        unquoted = regexp_replace(raw_field, rules["markup"], "$1$2")
        return when(needs_unquoting(raw_field), unquoted).otherwise(raw_field)

    raw_fields = regexp_extract_all(concat(record, rules["separator"]), rules["field"])
    plain_fields = split(record, rules["separator_pattern"])
    return when(
        needs_unquoting(record), transform(raw_fields, unquote_field)
    ).otherwise(plain_fields)


def has_unclosed_quote(record: Column, dialect: Dialect = Dialect()) -> Column:
    """Return whether the record ends inside a quoted section; false for null."""
    return record.isNotNull() & ~rlike(
        record, _build_pattern("closed", *dialect.columns())
    )


def split_fields(record: Column, dialect: Dialect = Dialect()) -> Column:
    """Split a record into fields, returning null if it is null or has an unclosed quote."""
    rules = build_field_rules(*dialect.columns())
    return when(
        ~has_unclosed_quote(record, dialect), split_complete_record(record, rules)
    )


def count_separators(record: Column, dialect: Dialect = Dialect()) -> Column:
    """Count the unquoted separators, each of which terminates one field."""
    return regexp_count(record, _build_pattern("field", *dialect.columns()))


def split_at_commas(line: Column) -> Column:
    """Split on every comma, quoted or not, drop trailing empty fields and remove all quotes."""
    trimmed = rtrim(line, lit(","))
    fields = split(replace(trimmed, lit('"')), ",")
    return when((trimmed == "") & (line != ""), array()).otherwise(fields)


def format_field(value: Column, dialect: OutputDialect = OutputDialect()) -> Column:
    """Escape and quote a string for output. Null becomes an unquoted empty field."""
    for char, escaped in dialect.escapes.items():
        value = replace(value, lit(char), lit(escaped))
    quote = lit(dialect.quote or "")
    return coalesce(concat(quote, value, quote), lit(""))


def format_record(*values: Column, dialect: OutputDialect = OutputDialect()) -> Column:
    """Format the given columns as one delimited record, without a line ending."""
    fields = (format_field(value.cast("string"), dialect) for value in values)
    return concat_ws(dialect.separator, *fields)


def format_fields(fields: Column, dialect: OutputDialect = OutputDialect()) -> Column:
    """Format an array of strings as one delimited record, without a line ending."""
    formatted = transform(fields, lambda value: format_field(value, dialect))
    return array_join(formatted, dialect.separator)
