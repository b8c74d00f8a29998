"""Test the text-parsing queries against pure-Python reference implementations."""

import datetime

import pytest

from marketmill.plans.files import queries as files
from marketmill.plans.funding import queries as funding
from marketmill.plans.prices import duckdb_sql as prices_sql
from marketmill.plans.prices import queries as prices
from marketmill.streaming import queries as streams
from tests.support import delimited_model, funding_model, page_model
from tests.support.frames import assert_same_rows, read_input_rows, run_sql, to_tuples


def make_split_model(split_fn):
    def model(messages):
        for message in messages:
            fields = split_fn(message["record_text"])
            yield message["record_id"], None if fields is None else len(fields), fields

    return model


def converted(delivered):
    for file_id, record_no, fields in delimited_model.read_files(delivered):
        yield file_id, record_no, ",".join(
            '"' + field.replace('"', '""') + '"' for field in fields
        )


def bound_messages(messages):
    return filter(None, map(delimited_model.order_message, messages))


def navigation_items(pages):
    for page in pages:
        yield from (
            (page["page_id"], *item)
            for item in page_model.items(page["html"], page["url"], "nav")
        )


def march_changes(fetches):
    return funding_model.compute_table_changes(fetches, datetime.datetime(2012, 3, 1))


def current_file_prices(delivered):
    return [
        (*row[2:], row[0])
        for row in delimited_model.get_latest_prices(delivered, 2).values()
    ]


CRAWL = ["crawl_pages"]
FILES = ["csv_files"]
MESSAGES = ["csv_records"]
CASES = {
    files.csv_read_files: (delimited_model.read_files, FILES),
    files.csv_encoded_import: (delimited_model.read_encoded_files, ["statement_files"]),
    files.csv_read_quote_modes: (
        delimited_model.read_in_quote_modes,
        ["statement_files"],
    ),
    files.csv_block_import: (delimited_model.contacts, ["large_file_blocks"]),
    files.csv_file_audit: (delimited_model.audit, FILES),
    files.csv_convert: (converted, FILES),
    files.order_import_by_header: (delimited_model.orders, FILES),
    files.price_import_by_translation: (delimited_model.prices, FILES),
    files.statement_import: (delimited_model.statements, FILES),
    files.address_import: (delimited_model.addresses, FILES),
    files.order_import_by_position: (bound_messages, MESSAGES),
    files.csv_split_records: (make_split_model(delimited_model.split_fields), MESSAGES),
    files.csv_split_strict: (
        make_split_model(delimited_model.split_strictly),
        MESSAGES,
    ),
    funding.company_directory_listing: (page_model.listing, CRAWL),
    funding.company_json_links: (page_model.json_links, CRAWL),
    funding.crawl_missing_pages: (page_model.missing_pages, CRAWL),
    funding.crawl_link_depth: (page_model.link_depths, CRAWL),
    funding.redirect_resolution: (page_model.redirects, CRAWL),
    funding.page_navigation_links: (navigation_items, ["pages"]),
    funding.funding_extraction: (funding_model.extraction, CRAWL),
    funding.funding_extraction_funnel: (funding_model.funnel, CRAWL),
    funding.funding_rounds_from_links: (
        funding_model.rounds_from_links,
        ["link_lines", *CRAWL],
    ),
    funding.moved_company_funding: (
        funding_model.moved_rounds,
        [*CRAWL, "recrawl_pages"],
    ),
    funding.funding_round_amounts: (funding_model.round_amounts, CRAWL),
    funding.company_profiles: (funding_model.profiles, CRAWL),
    funding.company_document_rejects: (funding_model.rejects, CRAWL),
    funding.typed_funding_rounds: (funding_model.typed_rounds, CRAWL),
    funding.funding_table_refresh: (march_changes, CRAWL),
    funding.funding_by_location_year: (funding_model.by_location, CRAWL),
    funding.top_funded_companies: (funding_model.top_funded, CRAWL),
    funding.funding_growth_ranking: (funding_model.growth_ranking, CRAWL),
    funding.funding_total_check: (funding_model.total_check, CRAWL),
    funding.company_profile_history: (funding_model.profile_history, CRAWL),
    funding.company_duplicate_groups: (funding_model.duplicate_groups, CRAWL),
    funding.deduplicated_funding_totals: (funding_model.deduplicated_totals, CRAWL),
    streams.stream_funding_totals: (funding_model.yearly_totals, CRAWL),
    streams.stream_link_resolution: (
        funding_model.resolved_links,
        ["link_lines", *CRAWL],
    ),
    streams.stream_price_file_import: (current_file_prices, FILES),
    streams.stream_order_import: (delimited_model.order_totals, MESSAGES),
}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_query_matches_model(tables, query, result):
    model, input_tables = CASES[query]
    expected = list(model(*(read_input_rows(tables, name) for name in input_tables)))
    assert expected
    assert_same_rows(result, expected)


def test_imported_price_merge_detects_changes_against_current_quotes(spark, tables):
    quotes = to_tuples(run_sql(tables, prices_sql.PRICE_UPSERT))
    existing = {
        (ticker, day): (close, adjusted) for day, ticker, close, adjusted, _ in quotes
    }
    expected = []
    for key, row in delimited_model.get_latest_prices(
        read_input_rows(tables, "csv_files"), 4
    ).items():
        old = existing.get(key)
        outcome = (
            "inserted" if old is None else "unchanged" if old == row[4:] else "updated"
        )
        expected.append((*key, outcome, *row[4:], *(old or (None, None))))
    assert_same_rows(prices.imported_price_merge(spark, tables), expected)
