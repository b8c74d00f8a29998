"""All addresses and numbers in these tests are synthetic or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmill.llm import queries
from marketmill.llm.pii import detect_pii, find_spans, redact_pii, redact_spans
from tests.llm.corpus import collect_by_id, documents, with_conflicting_columns
from tests.support.frames import read_input_rows


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(d) * (1 + position % 2)) for position, d in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 9 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"@.+- (_é0",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111111111111111",
    "+1 555",
]
FRAGMENTS += [" order ", "\U0001f600", "٣"]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_pii_types_match_reference_rules_in_any_context(text):
    assert [
        span[:3] for span in find_spans(text) if span.kind in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("to a.b@mail.example.org.", "to [EMAIL]."),
        ("at 10.0.0.255 not 10.0.0.256", "at [IP] not 10.0.0.256"),
        ("4111 1111 1111 1111; 4111 1111 1111 1112", "[CARD]; 4111 1111 1111 1112"),
        ("call +1 (212) 555-0100", "call [PHONE]"),
        (
            "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432",
            "[IBAN], GB83WEST12345698765432",
        ),
        ("from 2001:db8::1 at 12:30:45", "from [IPV6] at 12:30:45"),
        ("SSN 123-45-6789", "SSN [SSN]"),
        ("SSN 666-45-6789", "SSN 666-45-6789"),
        ("part 123-45-6789", "part 123-45-6789"),
        ("Phone: (212) 555-0100", "Phone: [LOCAL_PHONE]"),
        ("scores (212) 555-0100", "scores (212) 555-0100"),
        ("root@10.0.0.1 left", "[EMAIL] left"),
    ],
)
def test_redaction_depends_on_checksums_and_context(text, expected):
    assert redact_spans(text, find_spans(text)) == expected


def test_context_keywords_raise_and_lower_score():
    prefixes = ("Visa ", "", "Visa " + "x " * 30, "order ")
    scores = [find_spans(f"{prefix}4111111111111111")[0].score for prefix in prefixes]
    assert scores[0] > scores[1] == scores[2] > scores[3]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "a@", "+1", "1:", "AB12 ", "(1"]
)
def test_long_near_matches_are_scanned_in_linear_time(unit):
    start_time = time.process_time()
    spans = find_spans(f"{unit * 200_000}\n1.1.1.{'0' * 9000} a@b.example")
    assert time.process_time() - start_time < 10
    assert {"email", "ip"} <= {span.kind for span in spans}


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (None, None, None, None),
        (1, ""),
        (2, "é a@b.example"),
        (2, "é a@b.example"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    spans = [
        [span[:3] for span in row.pii_spans] for row in detect_pii(docs_df).collect()
    ]
    assert spans == [[], [], [("email", 2, 13)], [("email", 2, 13)]]
    redacted_df = redact_pii(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        None,
        "",
        "é [EMAIL]",
        "é [EMAIL]",
    ]
    assert detect_pii(documents(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_rules(spark, data_dir):
    rows_by_id = collect_by_id(queries.personal_data_spans(spark, data_dir))
    for doc in read_input_rows(data_dir, "documents"):
        spans, row = reference_spans(doc["text"] or ""), rows_by_id[doc["doc_id"]]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        for kind in REFERENCE_RULES:
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)


@pytest.mark.parametrize(
    "account, rest",
    [
        # These are published sample numbers, not real accounts.
        ("ES91 2100 0418 4502 0005 1332", " BIC CAIXESBB"),
        ("BE68 5390 0754 7034", " EUR 50"),
        ("BE68 5390 0754 7034", " 2012"),
        ("gb82 west 1234 5698 7654 32", " with that bank"),
    ],
)
def test_iban_span_ends_at_country_specific_length(account, rest):
    text = f"IBAN {account}{rest}"
    assert redact_spans(text, find_spans(text)) == f"IBAN [IBAN]{rest}"
