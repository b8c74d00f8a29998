"""Test the funding jobs on a small directory of synthetic companies and malformed documents."""

import datetime
import json

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count

from marketmill.plans.funding import crawl, extraction, moved, salvage, upkeep
from marketmill.plans.funding import queries as funding
from marketmill.plans.funding.crawl import (
    DirectoryConfig,
    apply_redirects,
    get_latest_pages,
)
from marketmill.plans.funding.documents import ROUND_KEYS, get_current_rounds
from marketmill.sources.catalog import read_table
from tests.support import funding_model
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    read_input_rows,
    read_part_files_text,
    to_tuples,
)

BASE_URL = "http://list.example"
DIRECTORY = DirectoryConfig(f"{BASE_URL}/index/")
ROUND = dict(zip(ROUND_KEYS, [2500.0, "EUR", 2010, 4, None]))
COMPANY = {
    "name": 'Acme "A", Inc.',
    "profile_url": f"{BASE_URL}/acme",
    "homepage_url": None,
    "total_money_raised": "€2.5k",
    "number_of_employees": 3,
    "offices": [],
    "funding_rounds": [ROUND, {"funded_year": 2011}, ROUND],
}
PAGES = {
    "index/a": "<table class=col2_table_listing><td><li><a href=/acme>Acme &quot;A&quot;, Inc.</a>"
    "<li>Unlinked<li><a href=/gone>Gone</a><li><a href=/bare>Bare</a></table>",
    "index/b": "<p>Back soon",
    "acme": "<div id=col3><a href=acme.js>JSON</a><a href=lost.js>Old JSON</a></div>",
    "bare": "<div id=col2></div>",
    "acme.js": json.dumps(COMPANY),
}
EXPECTED_EXPORT = f'"Acme ""A"", Inc.","","","","{BASE_URL}/acme",,"€2.5k","2500.0","EUR","2010","4",\n'


@pytest.fixture(scope="module")
def fetches(spark):
    fetched_at = datetime.datetime(2012, 2, 1)
    rows = [
        (n, f"{BASE_URL}/{path}", PAGES[path], None, fetched_at)
        for n, path in enumerate(PAGES)
    ]
    return create_df(spark, "crawl_pages", rows)


def get_reject_reasons(output, stage):
    rejects = output.read_table(f"rejects/{stage}").collect()
    return sorted(
        (row.reason, (row.url or "").removeprefix(BASE_URL)) for row in rejects
    )


def test_extraction_writes_stage_outputs_and_rejects_and_can_resume(fetches, output):
    extraction.extract_funding(fetches, DIRECTORY, output)
    assert f'"Acme "A", Inc.","{BASE_URL}/acme"\n' in read_part_files_text(
        output.path_of("company_list")
    )
    assert f'/acme","{BASE_URL}/acme.js"\n' in read_part_files_text(
        output.path_of("link_list")
    )
    assert get_reject_reasons(output, "companies") == [
        ("no_link", "/index/a"),
        ("no_listing", "/index/b"),
    ]
    assert get_reject_reasons(output, "links") == [
        ("missing_page", "/gone"),
        ("no_link_box", "/bare"),
    ]

    document_fetches = fetches.filter("url LIKE '%.js'")
    extraction.extract_funding(document_fetches, DIRECTORY, output, start_at="rounds")
    assert read_part_files_text(output.path_of("funding_export")) == EXPECTED_EXPORT
    assert get_reject_reasons(output, "rounds") == [
        ("after_bad_round", "/acme.js"),
        ("bad_round", "/acme.js"),
        ("missing_document", "/lost.js"),
    ]


def test_extraction_follows_redirect_chains(spark, fetches, output):
    recrawled_pages = [
        ("acme", None, f"{BASE_URL}/between"),
        ("between", None, f"{BASE_URL}/new/acme"),
        ("new/acme", "<div id=col3><a href=data.js>JSON</a></div>", None),
        ("new/data.js", None, f"{BASE_URL}/acme.js"),
        ("bare", None, f"{BASE_URL}/bare"),
    ]
    recrawled_at = datetime.datetime(2012, 3, 1)
    rows = [
        (n, f"{BASE_URL}/{path}", *response, recrawled_at)
        for n, (path, *response) in enumerate(recrawled_pages, 10)
    ]
    crawl_df = apply_redirects(fetches.union(create_df(spark, "crawl_pages", rows)))

    extraction.extract_funding(crawl_df, DIRECTORY, output)
    assert_same_rows(
        output.read_table("links").select("json_url"), [(f"{BASE_URL}/new/data.js",)]
    )
    assert get_reject_reasons(output, "links") == [
        ("missing_page", "/bare"),
        ("missing_page", "/gone"),
    ]
    assert read_part_files_text(output.path_of("funding_export")) == EXPECTED_EXPORT


@pytest.mark.parametrize("n_folders", [2, 105])
def test_finds_requested_pages_across_few_or_many_url_prefixes(
    spark, as_on_a_cluster, n_folders
):
    requested_urls = [
        "",
        "no folder",
        *(f"{BASE_URL}/{n}/page?from=/other/" for n in range(n_folders)),
    ]
    urls = [*requested_urls, f"{BASE_URL}/0/unwanted", f"{BASE_URL}/unwanted"]
    rows = [
        (n, url, "text", None, datetime.datetime(2012, 2, 1))
        for n, url in enumerate(urls)
    ]
    requested_df = create_df(
        spark,
        "link string",
        [(url,) for url in [*requested_urls, *requested_urls, None]],
    )
    pages = get_latest_pages(create_df(spark, "crawl_pages", rows), requested_df)
    assert_same_rows(pages, [(url, "text") for url in requested_urls])


def test_pages_are_prefiltered_before_parsing(spark, as_on_a_cluster):
    crawl_df = spark.range(60_000, numPartitions=16).selectExpr(
        "id AS fetch_id",
        f"concat('{BASE_URL}/', id % 500, '/', id % 20000) AS url",
        "if(id < 50000, string(id), NULL) AS html",
        "TIMESTAMP_NTZ '2012-02-01' AS fetched_at",
    )
    requested_df = crawl_df.filter("fetch_id % 10 = 0").select("url")
    parse_metrics = Observation()

    def parse_pages(pages):
        observed_df = pages.observe(parse_metrics, count("*").alias("n"))
        return observed_df.withColumn("number", col("html").cast("int")).drop("html")

    result = get_latest_pages(crawl_df, requested_df, parse_pages)
    assert sorted(row.number for row in result.collect()) == list(
        range(30_000, 50_000, 10)
    )
    assert 2000 <= parse_metrics.get["n"] < 2100
    upstream_plan = (
        get_executed_plan(result).partition("CollectMetrics")[2].partition("Range")[0]
    )
    assert "BroadcastHashJoin" in upstream_plan and "Exchange" not in upstream_plan


@pytest.mark.parametrize("stages", [("pages", "rounds"), ("rounds", "links")])
def test_invalid_stage_range_raises(fetches, output, stages):
    with pytest.raises(ValueError):
        extraction.extract_funding(fetches, DIRECTORY, output, *stages)


def test_malformed_link_lines_do_not_affect_valid_lines(spark, fetches, output):
    lines = [
        None,
        "a,b",
        'a,"b',
        f'"Acme, Inc.",page,{BASE_URL}/acme.js',
        f"a,b,{BASE_URL}/bare",
    ]
    extraction.extract_from_link_lines(
        create_df(spark, "link_lines", enumerate(lines)), fetches, output
    )
    assert read_part_files_text(output.path_of("funding_export")) == EXPECTED_EXPORT
    rejects = output.read_table("rejects/rounds").filter("line_id != 3")
    expected = [("no_text", None), ("too_few_fields", "a,b"), ("open_quote", 'a,"b')]
    assert_same_rows(
        rejects.select("reason", "raw_text"), [*expected, ("not_object", PAGES["bare"])]
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_dir, output
):
    crawl_df = read_table(spark, odd_dir, "crawl_pages")
    batch_df = crawl_df.filter("fetch_id % 3 = 0")
    upkeep.write_funding_table(crawl_df.filter("fetch_id % 3 != 0"), output)
    change_kinds = (
        upkeep.refresh_funding_table(crawl_df, batch_df, output)
        .select("change_kind")
        .distinct()
    )
    assert change_kinds.count() == 3
    assert upkeep.refresh_funding_table(crawl_df, batch_df, output).isEmpty()
    assert_same_rows(
        upkeep.get_funding_table(output).read(), get_current_rounds(crawl_df)
    )


def salvage_rounds(spark, texts):
    documents = create_df(spark, "json_url int, html string", enumerate(texts))
    rounds = salvage.salvage_rounds(documents)
    return rounds.select("json_url", "round_no", "company_name", *ROUND_KEYS)


def test_salvages_only_complete_rounds_at_any_truncation_point(spark):
    first_round = {
        "note": "}], 'x' //",
        "investors": [{"name": "B", "raised_amount": 1}],
        **ROUND,
    }
    second_round = dict(zip(ROUND_KEYS, [70, "USD", 2011, 12, 24]))
    text = json.dumps(COMPANY | {"funding_rounds": [first_round, second_round]})
    rounds_by_end_offset = {
        text.index("null}")
        + 5: (1, COMPANY["name"], "2500.0", "EUR", "2010", "4", None),
        text.index("24}") + 3: (2, COMPANY["name"], "70", "USD", "2011", "12", "24"),
    }
    expected = [
        (size, *row)
        for end, row in rounds_by_end_offset.items()
        for size in range(end, len(text))
    ]
    assert_same_rows(
        salvage_rounds(spark, [text[:size] for size in range(len(text))]), expected
    )


def test_salvages_nonstandard_json(spark):
    document = {"name": "Acme", "funding_rounds": [ROUND]}
    strict_json = json.dumps(document)
    texts = [
        strict_json,
        repr(document),
        f"callback({strict_json});",
        strict_json.replace("}", ",}").replace("]", ", /* more, later */ ]"),
        strict_json.replace('"', ""),
    ]
    expected_row = (1, "Acme", "2500.0", "EUR", "2010", "4", None)
    unrecoverable = ["", "<h1>Error {500}</h1>", json.dumps(COMPANY)]
    assert_same_rows(
        salvage_rounds(spark, texts + unrecoverable),
        [(n, *expected_row) for n in range(len(texts))],
    )


def test_only_rejected_documents_are_salvaged(spark, tables):
    rejects = funding_model.rejects(read_input_rows(tables, "crawl_pages"))
    round_keys = [
        row[:2] for row in to_tuples(funding.damaged_document_salvage(spark, tables))
    ]
    assert len(set(round_keys)) == len(round_keys) > 0
    assert {url for url, _ in round_keys} <= {
        url for url, round_no, _ in rejects if round_no == 0
    }


def test_recovers_redirected_company_and_rejects_broken_links(spark, fetches, output):
    links = "".join(
        f"<a href={name}.js>JSON</a>" for name in ("old", "old", "cut", "lost", "loop")
    )
    pages = {"new/acme": f"<div id=col3>{links}", "new/cut.js": '{"name": '}
    redirects = {
        "acme": "new/acme",
        "new/old.js": "acme.js",
        "new/loop.js": "new/loop.js",
    }
    redirects |= {"gone": "gone", "bare": "nowhere"}
    recrawled_pages = [(path, html, None) for path, html in pages.items()]
    recrawled_pages += [
        (path, "<p>Moved", f"{BASE_URL}/{target}") for path, target in redirects.items()
    ]
    # The acme redirect ties with the original fetch on timestamp and ID; the later crawl wins.
    fetched_at = datetime.datetime(2012, 2, 1)
    rows = [
        (n, f"{BASE_URL}/{path}", *response, fetched_at)
        for n, (path, *response) in enumerate(recrawled_pages)
    ]
    combined_df = crawl.union_crawls(fetches, create_df(spark, "recrawl_pages", rows))

    rounds = moved.recover_redirected_funding(combined_df, DIRECTORY, output)
    urls = (f"{BASE_URL}/{path}" for path in ("acme", "new/acme", "acme.js"))
    assert_same_rows(
        rounds, [(*urls, 1, COMPANY["name"], "2500.0", "EUR", "2010", "4", None)]
    )
    assert get_reject_reasons(output, "moved") == [
        ("after_bad_round", "/acme.js"),
        ("bad_round", "/acme.js"),
        ("loop", "/gone"),
        ("loop", "/new/loop.js"),
        ("missing_document", "/new/lost.js"),
        ("missing_page", "/nowhere"),
        ("not_object", "/new/cut.js"),
    ]
