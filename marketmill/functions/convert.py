"""Converters that parse string fields into typed values."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, translate, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
)

from marketmill.functions.text import full_match_or_null

_DECIMAL_PATTERN = r"[0-9]+(?:\.[0-9]+)?"

# Spark's casts are too permissive for ingestion: they accept "2011-3" as a date and "y" as true.
_PATTERNS_BY_TYPE = {
    IntegralType: r"[+-]?[0-9]+",
    FractionalType: r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
    BooleanType: r"(?i)true|false",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


@dataclass(frozen=True)
class Converter:
    """A field parser. ``parse`` returns null for invalid input; ``blanks`` lists null markers."""

    parse: Callable[[Column], Column]
    blanks: tuple[str, ...] = ()

    def value(self, text: Column) -> Column:
        """Parse ``text``, returning null for null markers and invalid input."""
        parsed = self.parse(text)
        return when(~text.isin(*self.blanks), parsed) if self.blanks else parsed

    def is_bad(self, text: Column, value: Column) -> Column:
        """Flag parse failures: ``value`` is null but ``text`` is neither null nor a null marker."""
        parse_failed = text.isNotNull() & value.isNull()
        return parse_failed & ~text.isin(*self.blanks) if self.blanks else parse_failed


def get_default_converter(target_type: DataType) -> Converter:
    """Return the converter used for ``target_type`` when the caller does not supply one."""
    pattern = next(
        (
            p
            for type_cls, p in _PATTERNS_BY_TYPE.items()
            if isinstance(target_type, type_cls)
        ),
        None,
    )
    return Converter(
        lambda text: (full_match_or_null(text, pattern) if pattern else text).try_cast(
            target_type
        )
    )


def _parse_accounting_number(text: Column) -> Column:
    number_text = full_match_or_null(
        replace(text, lit(",")), rf"-?{_DECIMAL_PATTERN}%?|\({_DECIMAL_PATTERN}%?\)"
    )
    return translate(number_text, "()%", "-").try_cast("double")


PLAIN_NUMBER_CONVERTER = Converter(
    lambda text: full_match_or_null(text, f"[+-]?{_DECIMAL_PATTERN}").try_cast("double")
)
"""Digits with an optional sign and fraction, and no exponent."""

ACCOUNTING_NUMBER_CONVERTER = Converter(_parse_accounting_number, blanks=("", "-"))
"""Figures such as ``1,234.5``, ``(12.3)`` for a negative number and ``8.1%``, which is 8.1."""
