"""Extract company listings from stored index pages and document links from company pages."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from marketmill.functions import html
from marketmill.functions.urls import resolve_url
from marketmill.operators.joins import salted_join
from marketmill.plans.funding.crawl import DirectoryConfig, base_url, get_latest_pages
from marketmill.runtime import create_literal_df, materialize, with_columns_once


def listed_items(pages: DataFrame, container: html.ElementSelector) -> DataFrame:
    """Return ``item_no``, ``item_text`` and ``link_url`` for each list item in a page's container.

    A page without items yields one row with null item fields; ``has_container`` distinguishes an
    empty container from a missing one.
    """
    return _explode_items(_with_items(pages, container))


def _with_items(pages: DataFrame, container: html.ElementSelector) -> DataFrame:
    """Replace each page's ``html`` with ``items``, the text and first link of each list item."""

    def parse_item(item: Column) -> Column:
        link = resolve_url(html.href(get(html.anchors(item), 0)), base_url(pages))
        return struct(
            html.extract_text(item).alias("item_text"), link.alias("link_url")
        )

    items = transform(html.extract_list_items(col("html"), container), parse_item)
    return with_columns_once(pages, items=items).drop("html")


def _explode_items(pages: DataFrame) -> DataFrame:
    items = pages.select(
        *pages.drop("items").columns,
        isnotnull("items").alias("has_container"),
        posexplode_outer("items").alias("index", "item"),
    )
    return items.select("*", (col("index") + 1).alias("item_no"), "item.*").drop(
        "index", "item"
    )


def list_companies(
    fetches: DataFrame, directory: DirectoryConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the companies on the index pages, and rejects for missing listings and links."""
    extract_items = partial(_with_items, container=directory.listing)
    pages = get_latest_pages(
        fetches.filter(directory.is_index(col("url"))), read=extract_items
    )
    items = materialize(_explode_items(pages))
    companies = items.filter(isnotnull("link_url")).select(
        col("url").alias("index_url"),
        "item_no",
        col("item_text").alias("company_name"),
        col("link_url").alias("company_url"),
    )
    reason = when(~col("has_container"), "no_listing").when(
        isnotnull("item_no") & isnull("link_url"), "no_link"
    )
    rejects = items.select("url", "item_no", "item_text", reason.alias("reason"))
    return companies, rejects.filter(isnotnull("reason"))


def find_document_links(
    companies: DataFrame, fetches: DataFrame, directory: DirectoryConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each listed company's document links, and rejects for companies with none.

    ``companies`` requires a ``company_url`` column; ``company_name`` is optional. Each fetch is
    parsed once, regardless of how often its company is listed.
    """

    def extract_links(pages: DataFrame) -> DataFrame:
        def resolve_document_url(anchor: Column) -> Column:
            has_label = html.extract_text(anchor).contains(directory.link_label)
            return when(has_label, resolve_url(html.href(anchor), base_url(pages)))

        link_box = html.extract_first_element(col("html"), directory.link_box)
        links = array_compact(transform(html.anchors(link_box), resolve_document_url))
        return pages.withColumn("json_urls", links).drop("html")

    pages = get_latest_pages(fetches, companies.select("company_url"), extract_links)
    page_links = pages.selectExpr("url AS company_url", "true AS has_page", "json_urls")
    name_columns = [column for column in companies.columns if column == "company_name"]
    listed_companies = companies.select(*name_columns, "company_url")
    joined = salted_join(
        listed_companies, materialize(page_links), "company_url", "left"
    )
    links = joined.select(
        *listed_companies.columns, explode("json_urls").alias("json_url")
    )
    reason = (
        when(isnull("has_page"), "missing_page")
        .when(isnull("json_urls"), "no_link_box")
        .when(size("json_urls") == 0, "no_link")
    )
    rejects = joined.select(
        col("company_url").alias("url"), *name_columns, reason.alias("reason")
    )
    return links, rejects.filter(isnotnull("reason"))


def find_missing_pages(fetches: DataFrame, directory: DirectoryConfig) -> DataFrame:
    """Return the URLs required by each extraction stage that have no stored page."""
    companies, _ = list_companies(fetches, directory)
    links, _ = find_document_links(companies, fetches, directory)
    seed_urls = [(url,) for url in directory.first_index_urls()]
    urls_by_stage = {
        "index": create_literal_df(fetches.sparkSession, seed_urls, "url string"),
        "company": companies.select("company_url"),
        "document": links.select("json_url"),
    }
    requests = (
        urls.toDF("url").withColumn("stage", lit(stage))
        for stage, urls in urls_by_stage.items()
    )
    grouped_requests = reduce(DataFrame.union, requests).groupBy("stage", "url")
    attempts = fetches.groupBy("url").agg(
        count("*").alias("n_attempts"), count("html").alias("n_stored")
    )
    return (
        grouped_requests.agg(count("*").alias("n_references"))
        .join(attempts, "url", "left")
        .fillna(0)
        .filter(col("n_stored") == 0)
        .select("stage", "url", "n_references", "n_attempts")
    )
