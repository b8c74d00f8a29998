"""Query a stored crawl for the latest page per URL, redirects and link reachability."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    transform,
    when,
)

from marketmill.functions import html
from marketmill.functions.urls import resolve_url, strip_fragment
from marketmill.operators.bloom import bloom_filter_rows
from marketmill.operators.graph import breadth_first_search, resolve_chains
from marketmill.operators.joins import salted_join
from marketmill.operators.latest import get_latest_records
from marketmill.runtime import materialize, spread

FETCH_ORDER = ("fetched_at", "fetch_id")
FINAL_URL = "final_url"
DOCUMENT_SUFFIX = ".js"


@dataclass(frozen=True)
class DirectoryConfig:
    """URL layout and HTML selectors of a company directory.

    Index page URLs are ``index_url`` plus a letter, paginated with ``&page=<n>``. ``listing``
    selects the company list on an index page. On a company page, document links are the anchors
    inside ``link_box`` whose text contains ``link_label``.
    """

    index_url: str
    listing: html.ElementSelector = html.ElementSelector(
        "table", "class", "col2_table_listing"
    )
    link_box: html.ElementSelector = html.ElementSelector("div", "id", "col3")
    link_label: str = "JSON"

    def first_index_urls(self) -> list[str]:
        """Return the URL of the first index page for each letter."""
        return [self.index_url + letter for letter in string.ascii_lowercase]

    def is_index(self, url: Column) -> Column:
        """Return whether a URL points to an index page, including paginated ones."""
        suffix = substr(url, lit(len(self.index_url) + 1))
        return url.startswith(self.index_url) & suffix.rlike(
            r"\A[a-z](?:&page=[0-9]+)?\z"
        )


def is_document(url: Column) -> Column:
    """Return whether a URL points to a JSON document."""
    return url.endswith(DOCUMENT_SUFFIX)


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    """Keep the fetches that returned a page."""
    content_columns = [
        column for column in ("html", FINAL_URL) if column in fetches.columns
    ]
    return fetches.filter(isnotnull("html")).select(
        "url", *FETCH_ORDER, *content_columns
    )


def base_url(pages: DataFrame) -> Column:
    """Return the base URL for resolving a page's relative links."""
    return coalesce(FINAL_URL, "url") if FINAL_URL in pages.columns else col("url")


def union_crawls(*crawls: DataFrame) -> DataFrame:
    """Union several crawls. On ties in fetch time and ID, the later crawl sorts as newer."""
    indexed_crawls = (
        crawl.withColumn("fetch_id", struct("fetch_id", lit(index).alias("crawl")))
        for index, crawl in enumerate(crawls)
    )
    return reduce(DataFrame.unionByName, indexed_crawls)


def get_latest_pages(
    fetches: DataFrame,
    urls: DataFrame | None = None,
    read: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the latest ``html`` per ``url``, optionally limited to the single-column ``urls``.

    ``read`` replaces each row's ``html`` with the fields extracted from it. The required fetches
    are identified by URL and fetch order alone, then selected from the scan with a Bloom filter,
    so ``read`` processes very few other pages and only its results are shuffled.
    """
    pages = filter_successful_fetches(fetches)
    if urls is None and read is None:
        return spread(
            get_latest_records(pages, ["url"], FETCH_ORDER).drop(*FETCH_ORDER)
        )

    def filter_requested_urls(df: DataFrame) -> DataFrame:
        return (
            df
            if urls is None
            else df.join(urls.toDF("url").distinct(), "url", "left_semi")
        )

    latest_keys = filter_requested_urls(
        get_latest_records(pages.select("url", *FETCH_ORDER), ["url"], FETCH_ORDER)
    )
    pages = spread(bloom_filter_rows(pages, latest_keys))
    # Bloom filter false positives may include superseded fetches or unrequested URLs.
    results = get_latest_records(read(pages) if read else pages, ["url"], FETCH_ORDER)
    return filter_requested_urls(results).drop(*FETCH_ORDER)


def get_latest_url_states(fetches: DataFrame, *columns: str) -> DataFrame:
    """Return each URL with ``columns`` from its latest fetch that gave a page or a redirect."""
    responses = fetches.filter(isnotnull("html") | isnotnull("redirect_url"))
    states = get_latest_records(
        responses.select("url", *FETCH_ORDER, *columns), ["url"], FETCH_ORDER
    )
    return states.drop(*FETCH_ORDER)


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Resolve each redirect chain to a stored ``page``, a ``missing`` page or a ``loop``."""
    states = materialize(get_latest_url_states(fetches, "redirect_url"))
    chains = resolve_chains(states.dropna().toDF("source", "target"))
    stored_urls = states.select(
        col("url").alias("target"), lit(True).alias("is_stored")
    )
    outcome = when(isnull("target"), "loop").when(col("is_stored"), "page")
    return salted_join(chains, stored_urls, "target", "left").select(
        col("source").alias("url"),
        outcome.otherwise("missing").alias("outcome"),
        col("target").alias(FINAL_URL),
        col("n_hops").cast("int"),
    )


def apply_redirects(fetches: DataFrame) -> DataFrame:
    """Return the stored fetches with redirects followed, as a browser would follow them.

    A URL whose redirect chain ends at a stored page takes that page's content, with the target in
    ``final_url``. URLs that redirect to a missing page or into a loop are dropped.
    """
    redirects = materialize(resolve_redirects(fetches))
    stored_pages = filter_successful_fetches(fetches)
    target_urls = redirects.select(col(FINAL_URL).alias("url")).distinct()
    target_pages = get_latest_records(
        salted_join(stored_pages, target_urls, "url", "left_semi"), ["url"], FETCH_ORDER
    )
    redirected_pages = salted_join(
        redirects.select("url", FINAL_URL),
        target_pages.withColumnRenamed("url", FINAL_URL),
        FINAL_URL,
    )
    direct_pages = salted_join(stored_pages, redirects, "url", "left_anti")
    return direct_pages.unionByName(
        materialize(redirected_pages), allowMissingColumns=True
    )


def compute_link_depths(fetches: DataFrame, directory: DirectoryConfig) -> DataFrame:
    """Compute the depth of each stored URL reachable from the index pages by links and redirects."""
    url = col("url")
    anchors = html.extract_page_anchors(col("html"))
    targets = transform(
        anchors, lambda a: strip_fragment(resolve_url(html.href(a), url))
    )
    links = when(isnotnull("redirect_url"), array("redirect_url")).when(
        ~is_document(url), array_distinct(targets)
    )
    states = spread(get_latest_url_states(fetches, "redirect_url", "html"))
    pages = materialize(states.select("url", links.alias("links")))
    edges = pages.select(url.alias("source"), explode("links").alias("target")).dropna()
    reachable = breadth_first_search(
        pages.filter(directory.is_index(url)).select("url"), edges
    )
    return reachable.toDF("url", "depth", "parent_url").join(pages, "url", "left_semi")
