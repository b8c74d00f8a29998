"""Validate company JSON documents and extract their profiles and funding rounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_size,
    col,
    concat,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    upper,
    when,
)

from marketmill.functions import json_text
from marketmill.functions.arrays import let
from marketmill.functions.text import full_match_or_null, null_if_empty, trim
from marketmill.plans.funding.crawl import is_document, get_latest_pages
from marketmill.runtime import with_columns_once

# Required keys for a document, its first office and each funding round.
COMPANY_KEYS = (
    "name",
    "profile_url",
    "homepage_url",
    "total_money_raised",
    "number_of_employees",
)
LIST_KEYS = ("offices", "funding_rounds")
OFFICE_KEYS = ("city", "state_code", "country_code")
ROUND_KEYS = (
    "raised_amount",
    "raised_currency_code",
    "funded_year",
    "funded_month",
    "funded_day",
)

COMPANY_COLUMNS = ("company_name", *COMPANY_KEYS[1:])
PROFILE_COLUMNS = (*COMPANY_COLUMNS, *OFFICE_KEYS, "n_offices", "n_rounds")
EXPORTED_COMPANY_COLUMNS = (
    "company_name",
    *OFFICE_KEYS,
    "profile_url",
    "homepage_url",
    "total_money_raised",
)


def get_latest_documents(fetches: DataFrame) -> DataFrame:
    """Return the latest ``html`` for each document, keyed by ``json_url``."""
    pages = get_latest_pages(fetches.filter(is_document(col("url"))))
    return pages.withColumnRenamed("url", "json_url")


def parse_latest_documents(fetches: DataFrame, urls: DataFrame) -> DataFrame:
    """Run :func:`parse_documents` on the latest page for each of ``urls``, keyed by ``json_url``.

    Only invalid documents keep their ``html``, which avoids shuffling the raw text of valid ones.
    """

    def parse_pages(pages: DataFrame) -> DataFrame:
        raw_text = when(isnotnull("fault"), col("html"))
        return parse_documents(pages).withColumn("html", raw_text)

    return get_latest_pages(fetches, urls, parse_pages).withColumnRenamed(
        "url", "json_url"
    )


def parse_documents(documents: DataFrame, with_rounds: bool = True) -> DataFrame:
    """Add each document's profile columns and its validation error, if any, as ``fault``.

    ``with_rounds`` adds ``rounds``, the funding rounds before the first incomplete one, and
    ``lost_rounds``, the JSON text of the rest. Extracted values are kept as raw strings.
    """
    document, offices, raw_rounds = map(
        col, ("_document", "_offices", "_funding_rounds")
    )
    array_columns = {
        f"_{key}": json_text.as_array(json_text.get_member(document, key))
        for key in LIST_KEYS
    }
    parsed = _with_parsed_document(documents).withColumns(array_columns)

    office = get(offices, 0)
    has_office = size(offices) > 0
    fault = (
        when(document.isNull(), "not_object")
        .when(~json_text.has_keys(document, COMPANY_KEYS + LIST_KEYS), "missing_key")
        .when(offices.isNull() | raw_rounds.isNull(), "not_array")
        .when(has_office & ~json_text.has_keys(office, OFFICE_KEYS), "bad_office")
    )
    parsed = with_columns_once(parsed, fault=fault)
    profile_values = (
        *(json_text.get_member_text(document, key) for key in COMPANY_KEYS),
        *(
            when(has_office, json_text.get_member_text(office, key)).otherwise("")
            for key in OFFICE_KEYS
        ),
        array_size(offices),
        array_size(raw_rounds),
    )
    new_columns = [
        "fault",
        *(value.alias(name) for name, value in zip(PROFILE_COLUMNS, profile_values)),
    ]
    if with_rounds:
        complete_rounds = when(
            isnull("fault"), _take_complete_rounds(raw_rounds, ROUND_KEYS)
        )
        parsed = with_columns_once(parsed, rounds=complete_rounds)
        rejected_rounds = F.slice(
            raw_rounds, array_size("rounds") + 1, array_size(raw_rounds)
        )
        new_columns += [
            "rounds",
            transform(rejected_rounds, json_text.as_text).alias("lost_rounds"),
        ]
    return parsed.select(*documents.columns, *new_columns)


def _with_parsed_document(documents: DataFrame) -> DataFrame:
    json_text.allow_duplicate_keys(documents.sparkSession)
    return with_columns_once(documents, _document=json_text.parse_object(col("html")))


def _take_complete_rounds(raw_rounds: Column, keys: Sequence[str]) -> Column:
    """Extract ``keys`` from each round, stopping before the first round with a missing key."""

    def extract_fields(raw_round: Column) -> Column:
        return struct(
            *(json_text.get_member_text(raw_round, key).alias(key) for key in keys)
        )

    complete_flags = transform(
        raw_rounds, lambda raw_round: json_text.has_keys(raw_round, keys)
    )
    first_incomplete_pos = array_position(
        array_append(complete_flags, False), False
    ).cast("int")
    return transform(F.slice(raw_rounds, 1, first_incomplete_pos - 1), extract_fields)


def extract_profiles(documents: DataFrame) -> DataFrame:
    """Keep valid documents and replace their ``html`` with company and first-office fields."""
    valid = parse_documents(documents, with_rounds=False).filter(isnull("fault"))
    return valid.drop("html", "fault")


def explode_rounds(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return one row per funding round with ``columns``, ``round_no`` and the round's fields."""
    rounds = parsed.select(*columns, posexplode("rounds").alias("index", "round"))
    return rounds.select(*columns, (col("index") + 1).alias("round_no"), "round.*")


def extract_rejects(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return the reason and raw text of each invalid document (as round 0) and rejected round."""

    def build_reject(round_no: Column, reason: Column, text: Column) -> Column:
        return struct(
            round_no.alias("round_no"), reason.alias("reason"), text.alias("raw_text")
        )

    def build_round_reject(text: Column, index: Column) -> Column:
        reason = when(index == 0, "bad_round").otherwise("after_bad_round")
        return build_reject(size("rounds") + index + 1, reason, text)

    document_reject = array(build_reject(lit(0), col("fault"), col("html")))
    rejects = when(isnotnull("fault"), document_reject).otherwise(
        transform("lost_rounds", build_round_reject)
    )
    return parsed.select(*columns, inline(rejects))


def round_amounts(documents: DataFrame) -> DataFrame:
    """Extract each round's amount, currency, month and day without validating other fields."""
    keys = [key for key in ROUND_KEYS if key != "funded_year"]
    raw_rounds = json_text.as_array(
        json_text.get_member(col("_document"), "funding_rounds")
    )
    rounds = let(raw_rounds, lambda elements: _take_complete_rounds(elements, keys))
    return explode_rounds(
        with_columns_once(_with_parsed_document(documents), rounds=rounds), "json_url"
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount with up to 15 integer digits and 2 decimal places; null if invalid."""
    return full_match_or_null(trim(text), r"[0-9]{1,15}(?:\.[0-9]{1,2})?").cast(
        "decimal(18,2)"
    )


def normalize_currency_code(text: Column) -> Column:
    """Trim and uppercase a currency code; null if blank."""
    return null_if_empty(upper(trim(text)))


def extract_typed_rounds(parsed: DataFrame) -> DataFrame:
    """Return the rounds of valid documents with typed columns. Invalid values become null."""
    year, month, day = map(trim, ("funded_year", "funded_month", "funded_day"))
    rounds = explode_rounds(
        parsed, "json_url", "company_name", "country_code", "state_code"
    )
    date_text = concat(year, lit("-"), month, lit("-"), day)
    return rounds.select(
        "json_url",
        "round_no",
        "company_name",
        *(
            null_if_empty(col(column)).alias(column)
            for column in ("country_code", "state_code")
        ),
        parse_amount(col("raised_amount")).alias("amount"),
        normalize_currency_code(col("raised_currency_code")).alias("currency_code"),
        full_match_or_null(year, "[0-9]{4}").cast("int").alias("funded_year"),
        full_match_or_null(date_text, "(?!0000)[0-9]{4}(?:-[0-9]{1,2}){2}")
        .try_cast("date")
        .alias("funded_on"),
    )


def get_current_rounds(fetches: DataFrame) -> DataFrame:
    """Return the typed funding rounds from the latest documents in a crawl."""
    return extract_typed_rounds(parse_documents(get_latest_documents(fetches)))
