"""Strict byte decoding: invalid input yields null, and encodings are never inferred."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import decode, substr, translate, try_validate_utf8, when

from marketmill.functions.arrays import let
from marketmill.functions.text import ascii_lower

UTF_8 = "utf-8"
LATIN_1 = "iso-8859-1"
WINDOWS_1252 = "windows-1252"
# Matches one UTF-16 character (a single code unit or a surrogate pair) in bytes decoded as Latin-1.
UTF_16 = {
    "utf-16le": r".[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF]",
    "utf-16be": r"[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].",
}
ENCODINGS = (UTF_8, *UTF_16, LATIN_1, WINDOWS_1252)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Windows-1252 replaces the C1 controls of ISO 8859-1 with these characters, leaving five undefined.
_WINDOWS_CHARACTERS = bytes(range(128, 160)).decode(WINDOWS_1252, "ignore")
_CONTROL_CHARACTERS = _WINDOWS_CHARACTERS.encode(WINDOWS_1252).decode(LATIN_1)
_UNDEFINED_WINDOWS_1252_PATTERN = r"[\x81\x8D\x8F\x90\x9D]"


def is_known_encoding(name: Column) -> Column:
    """Return whether ``name`` is in :data:`ENCODINGS`, ignoring ASCII case."""
    return ascii_lower(name).isin(*ENCODINGS).eqNullSafe(True)


def decode_latin_1(data: Column) -> Column:
    """Decode as Latin-1, one character per byte, so that regexes can be applied to binary data."""
    return decode(data, LATIN_1)


def remap_windows_1252(text: Column) -> Column:
    """Read the control characters U+0080 to U+009F as codes of Windows-1252."""
    return translate(text, _CONTROL_CHARACTERS, _WINDOWS_CHARACTERS)


def try_decode(data: Column, encoding: Column) -> Column:
    """Decode ``data``, returning null if the encoding is unknown or any byte is invalid."""
    encoding_name = ascii_lower(encoding)
    raw = decode_latin_1(data)
    decoded = (
        when(encoding_name == UTF_8, try_validate_utf8(data.cast("string")))
        .when(encoding_name == LATIN_1, raw)
        .when(
            encoding_name == WINDOWS_1252,
            when(~raw.rlike(_UNDEFINED_WINDOWS_1252_PATTERN), remap_windows_1252(raw)),
        )
    )
    for variant, char_pattern in UTF_16.items():
        valid_data = when(raw.rlike(rf"(?s)\A(?:{char_pattern})*+\z"), data)
        decoded = decoded.when(encoding_name == variant, decode(valid_data, variant))
    return decoded


def strip_byte_order_mark(text: Column) -> Column:
    """Remove one leading byte order mark, if present."""
    return let(
        text,
        lambda value: substr(value, value.startswith(BYTE_ORDER_MARK).cast("int") + 1),
    )
