"""Recover funding rounds for companies whose page or document URL redirects."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from marketmill.operators.joins import salted_join
from marketmill.plans.funding import extraction, listings
from marketmill.plans.funding.crawl import FINAL_URL, DirectoryConfig, resolve_redirects
from marketmill.plans.funding.documents import ROUND_KEYS
from marketmill.runtime import run_concurrently, materialize
from marketmill.sources.output import OutputFolder

_URL_COLUMNS = ("company_url", "page_url", "json_url")


def recover_redirected_funding(
    fetches: DataFrame, directory: DirectoryConfig, output: OutputFolder
) -> DataFrame:
    """Return the rounds reachable from the directory only by following stored redirects.

    A company is included if its listed page, or a document link on its final page, redirects. Links
    are resolved against the final page. Overwrites ``moved_rounds`` with the recovered rounds and
    ``rejects/moved`` with each company's redirect loops, missing targets, pages without a link, and
    invalid documents and rounds.
    """

    def get_company_urls() -> DataFrame:
        companies, _ = listings.list_companies(fetches, directory)
        return materialize(companies.select("company_url").distinct())

    company_urls, redirects = run_concurrently(
        output.spark, get_company_urls, lambda: materialize(resolve_redirects(fetches))
    )
    companies = _with_final_url(
        company_urls, redirects, "company_url", "page_url", "page_has_moved"
    )
    links, rejected_pages = _extract_final_page_links(companies, fetches, directory)
    links = _with_final_url(
        materialize(links), redirects, "link_url", "json_url", "link_has_moved"
    )
    redirected_links = (
        links.filter("page_has_moved OR link_has_moved")
        .select(*_URL_COLUMNS)
        .dropna()
        .distinct()
    )
    rounds, rejected_rounds = extraction.extract_linked_rounds(
        materialize(redirected_links), fetches
    )

    rejects = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        [
            _find_redirect_loops(companies, "company_url", "page_url"),
            _find_redirect_loops(links, "link_url", "json_url"),
            rejected_pages,
            rejected_rounds.drop("page_url"),
        ],
    )
    recovered = rounds.select(*_URL_COLUMNS, "round_no", "company_name", *ROUND_KEYS)
    tables = output.replace_tables(
        {"moved_rounds": recovered, "rejects/moved": rejects}
    )
    return tables["moved_rounds"]


def _with_final_url(
    df: DataFrame,
    redirects: DataFrame,
    url_col: str,
    final_url_col: str,
    redirected_col: str,
) -> DataFrame:
    """Add the final URL for ``url_col`` (null for a loop) and a flag for whether it redirects."""
    targets = redirects.select("url", FINAL_URL, lit(True)).toDF(
        url_col, final_url_col, redirected_col
    )
    joined = salted_join(df, targets, url_col, "left").fillna(False, redirected_col)
    final_url = when(col(redirected_col), col(final_url_col)).otherwise(col(url_col))
    return materialize(joined.withColumn(final_url_col, final_url))


def _find_redirect_loops(df: DataFrame, url_col: str, final_url_col: str) -> DataFrame:
    loops = df.filter(isnull(final_url_col)).select(
        "company_url", col(url_col).alias("url")
    )
    return loops.distinct().withColumn("reason", lit("loop"))


def _extract_final_page_links(
    companies: DataFrame, fetches: DataFrame, directory: DirectoryConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each company's ``link_url``, and the redirected companies whose final page has none."""
    page_urls = (
        companies.select(col("page_url").alias("company_url")).dropna().distinct()
    )
    links, rejects = listings.find_document_links(
        materialize(page_urls), fetches, directory
    )
    links = materialize(links.toDF("page_url", "link_url").distinct())
    reasons = materialize(rejects.withColumnRenamed("url", "page_url"))
    rejected_pages = salted_join(
        companies.filter("page_has_moved"), reasons, "page_url"
    )
    rejected_pages = rejected_pages.select(
        "company_url", col("page_url").alias("url"), "reason"
    )
    return salted_join(companies, links, "page_url"), rejected_pages
