"""Funding queries that read input tables from a directory and write to a scratch folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from marketmill.functions.html import ElementSelector
from marketmill.plans.funding import (
    analysis,
    crawl,
    documents,
    extraction,
    follow_on,
    listings,
    moved,
    salvage,
    upkeep,
)
from marketmill.plans.funding.crawl import DirectoryConfig
from marketmill.runtime import spread
from marketmill.sources.catalog import read_table
from marketmill.sources.output import OutputFolder

# Default query parameters.
DIRECTORY = DirectoryConfig("http://www.startups.example/companies?c=")
REFRESH_DATE = date(2012, 3, 1)
LAST_TRAINING_YEAR = 2008


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def _read_latest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.get_latest_documents(_read_fetches(spark, data_dir))


def _read_current_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.get_current_rounds(_read_fetches(spark, data_dir))


def _run_extraction(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig, stage: str
) -> DataFrame:
    fetches = _read_fetches(spark, data_dir)
    output = OutputFolder.scratch(spark)
    return extraction.extract_funding(fetches, directory, output, stop_after=stage)


def funding_extraction(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig = DIRECTORY
) -> DataFrame:
    """Run the full extraction and return one row of strings per round of each listed company."""
    return _run_extraction(spark, data_dir, directory, "rounds")


def company_directory_listing(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig = DIRECTORY
) -> DataFrame:
    """Extract each company's name and page URL from the directory's index pages."""
    return _run_extraction(spark, data_dir, directory, "companies")


def company_json_links(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig = DIRECTORY
) -> DataFrame:
    """Extract the JSON document links from each listed company's page."""
    return _run_extraction(spark, data_dir, directory, "links")


def funding_extraction_funnel(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig = DIRECTORY
) -> DataFrame:
    """Count the rows retained at each extraction stage and the rows dropped for each reason."""
    output = OutputFolder.scratch(spark)
    extraction.extract_funding(_read_fetches(spark, data_dir), directory, output)
    return extraction.funnel(output)


def funding_rounds_from_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract funding rounds for the companies in a manually maintained link file."""
    lines = read_table(spark, data_dir, "link_lines")
    fetches = _read_fetches(spark, data_dir)
    return extraction.extract_from_link_lines(
        lines, fetches, OutputFolder.scratch(spark)
    )


def funding_round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the amount, currency, month and day of every round in every stored document."""
    return extraction.export_round_amounts(
        _read_fetches(spark, data_dir), OutputFolder.scratch(spark)
    )


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract company details and the first office from each valid document, funded or not."""
    return documents.extract_profiles(_read_latest_documents(spark, data_dir))


def company_document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document and round rejected by the export, with the rejection reason."""
    fetches = _read_fetches(spark, data_dir)
    return extraction.quarantine_documents(fetches, OutputFolder.scratch(spark)).drop(
        "raw_text"
    )


def damaged_document_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the funding rounds that can still be parsed from rejected documents."""
    return salvage.salvage_rounds(_read_latest_documents(spark, data_dir))


def crawl_missing_pages(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig = DIRECTORY
) -> DataFrame:
    """Find pages that the extraction requires but that are missing from the crawl."""
    return listings.find_missing_pages(_read_fetches(spark, data_dir), directory)


def crawl_link_depth(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig = DIRECTORY
) -> DataFrame:
    """Compute the link depth of every stored URL reachable from the index pages."""
    return crawl.compute_link_depths(_read_fetches(spark, data_dir), directory)


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored redirect chain to its final URL."""
    return crawl.resolve_redirects(_read_fetches(spark, data_dir))


def moved_company_funding(
    spark: SparkSession, data_dir: str, directory: DirectoryConfig = DIRECTORY
) -> DataFrame:
    """Recover funding rounds for listed companies whose page or document was redirected."""
    fetches = crawl.union_crawls(
        _read_fetches(spark, data_dir), read_table(spark, data_dir, "recrawl_pages")
    )
    return moved.recover_redirected_funding(
        fetches, directory, OutputFolder.scratch(spark)
    )


def page_navigation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract navigation items from pages of any site, reusing the listing extraction."""
    items = listings.listed_items(
        spread(read_table(spark, data_dir, "pages")), ElementSelector("nav")
    )
    return items.filter(isnotnull("item_no")).select(
        "page_id", "item_no", "item_text", "link_url"
    )


def typed_funding_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the funding rounds to a typed table for analysis and return it."""
    return upkeep.write_funding_table(
        _read_fetches(spark, data_dir), OutputFolder.scratch(spark)
    )


def funding_table_refresh(
    spark: SparkSession, data_dir: str, since: date = REFRESH_DATE
) -> DataFrame:
    """Merge fetches from ``since`` onward into the funding table and return the changed rounds."""
    fetches = _read_fetches(spark, data_dir)
    output = OutputFolder.scratch(spark)
    is_new = col("fetched_at") >= since
    upkeep.write_funding_table(fetches.filter(~is_new), output)
    return upkeep.refresh_funding_table(fetches, fetches.filter(is_new), output)


def funding_by_location_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate funding per year and currency at the state, country and overall levels."""
    return analysis.aggregate_by_location_and_year(
        _read_current_rounds(spark, data_dir)
    )


def top_funded_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by funding for each country and currency."""
    return analysis.get_top_funded_companies(_read_current_rounds(spark, data_dir))


def funding_growth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by applying the stock ranking's growth score to their funding rounds."""
    return analysis.rank_by_funding_growth(_read_current_rounds(spark, data_dir))


def funding_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each company's stated total with the sum of its rounds."""
    return analysis.check_stated_totals(
        documents.parse_documents(_read_latest_documents(spark, data_dir))
    )


def company_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the change history of each company's profile across fetches."""
    return analysis.build_profile_history(_read_fetches(spark, data_dir))


def company_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group directory entries that describe the same company."""
    return analysis.assign_duplicate_groups(company_profiles(spark, data_dir))


def deduplicated_funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly funding totals, deduplicating rounds across entries for the same company."""
    parsed = documents.parse_documents(_read_latest_documents(spark, data_dir))
    return analysis.compute_deduplicated_totals(parsed)


def follow_on_funding_model(
    spark: SparkSession, data_dir: str, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Predict the probability that each round has a follow-on round within two years."""
    rounds = _read_current_rounds(spark, data_dir)
    return follow_on.score_follow_on(
        rounds, last_training_year, OutputFolder.scratch(spark)
    )
