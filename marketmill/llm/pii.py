"""Detect and redact personally identifiable information (PII).

For each entity type, a regex finds candidate spans, a checksum or format check validates them, and
context words raise or lower their score. Types with an ambiguous format, such as nine digits, reach
the threshold only when a positive context word is nearby.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame

from marketmill.llm.frames import apply_row_udf, text_or_empty

CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5

# Context words suggesting that a number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)

_LETTERS = regex.compile(r"\p{L}+")
_NON_DIGIT = regex.compile("[^0-9]")


class PiiSpan(NamedTuple):
    """A detected PII span with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum used by payment card numbers."""
    reversed_digits = [int(digit) for digit in reversed(digits)]
    doubled = (sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2])
    return (sum(reversed_digits[::2]) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the mod-97 checksum of an IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_digits(text: str) -> str:
    return _NON_DIGIT.sub("", text)


def _is_ipv4(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= "255") for octet in octets
    )


def _is_ipv6(text: str) -> bool:
    try:
        return ipaddress.IPv6Address(text) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_card(text: str) -> bool:
    return 13 <= len(digits := _extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _is_iban(text: str) -> bool:
    return 15 <= len(iban := text.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_ssn(text: str) -> bool:
    digits = _extract_digits(text)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


@dataclass(frozen=True)
class Recognizer:
    """A pattern-based recognizer for one PII entity type.

    Every match of ``pattern`` contains a character from ``signs``, so text without any is skipped.
    Matches validated by ``confirms`` start at ``score``. The score is raised if one of the
    space-separated ``support_words`` is nearby; otherwise a negative context word lowers it.
    """

    kind: str
    pattern: regex.Pattern
    signs: str
    confirms: Callable[[str], bool]
    score: float
    support_words: str

    def spans(self, text: str) -> Iterator[PiiSpan]:
        """Yield a span for each leftmost, non-overlapping match that passes validation."""
        if any(char in text for char in self.signs):
            for match in self.pattern.finditer(text):
                if self.confirms(match[0]):
                    yield PiiSpan(
                        self.kind, *match.span(), self._score_at(text, *match.span())
                    )

    def _score_at(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(_LETTERS.findall(context.lower()))
        if not context_words.isdisjoint(self.support_words.split()):
            return min(self.score + POSITIVE_CONTEXT_BONUS, 1.0)
        return (
            self.score
            if context_words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
            else self.score - NEGATIVE_CONTEXT_PENALTY
        )


_DIGITS = "0123456789"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

# Country codes by IBAN length. Matching the exact length stops the pattern from consuming the word
# that follows the IBAN.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_KNOWN_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_GENERIC_IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"

# These four stay above the default threshold even with negative context. (*SKIP) does not affect
# the matches; it avoids retrying a long failed run from each of its characters.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        "@",
        bool,
        0.9,
        "contact correo courriel email mail write",
    ),
    Recognizer(
        "ip",
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        _DIGITS,
        _is_ipv4,
        0.75,
        "address client host ip login server",
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _DIGITS,
        _is_card,
        0.75,
        "amex card carte credit debit karte mastercard tarjeta visa",
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        "+",
        _is_phone,
        0.75,
        _PHONE_CONTEXT_WORDS,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        regex.compile(
            rf"\b(?=..[0-9]{{2}})(?:(?i:{_KNOWN_IBAN})|{_GENERIC_IBAN})\b", regex.ASCII
        ),
        _DIGITS,
        _is_iban,
        0.85,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        regex.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"),
        ":",
        _is_ipv6,
        0.6,
        "address client host ip ipv login server",
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![\w-])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![\w-])"),
        _DIGITS,
        _is_ssn,
        0.3,
        "security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        regex.compile(
            r"\+[0-9 ().-]++(*SKIP)(*FAIL)|(?<![\w.-])\(?[0-9](?:[ ().-]{0,2}[0-9])++"
        ),
        _DIGITS,
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[PiiSpan]:
    """Return spans scoring at least ``min_score``, ordered by recognizer and then start offset."""
    spans = (span for recognizer in recognizers for span in recognizer.spans(text))
    return [span for span in spans if span.score >= min_score]


def redact_spans(text: str, spans: Sequence[PiiSpan]) -> str:
    """Replace each span with a placeholder like ``[EMAIL]``, merging overlaps into the first."""
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start``, ``end`` and ``score`` of each match in ``text``.

    Scans the full text in linear time, without a shuffle. Null or empty text yields no spans. Spans
    of different types may overlap. Duplicate rows are preserved and empty input gives empty output.
    An existing ``pii_spans`` column is overwritten; other columns are preserved.
    """
    detect_spans = partial(find_spans, recognizers=recognizers, min_score=min_score)
    schema = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
    return docs.withColumn(
        "pii_spans", apply_row_udf(detect_spans, schema, text_or_empty())
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Redact the spans :func:`detect_pii` finds in ``text``, preserving nulls and other data."""

    def redact(text: str | None) -> str | None:
        return text and redact_spans(text, find_spans(text, recognizers, min_score))

    return docs.withColumn("text", apply_row_udf(redact, "string", "text"))
