"""Commands for funding extraction."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmill.cli.options import (
    OUTPUT_OPTION,
    command,
    date,
    input_path_option,
    option,
    flag_option,
)
from marketmill.plans.funding import extraction, moved, upkeep
from marketmill.plans.funding.crawl import (
    DirectoryConfig,
    apply_redirects,
    union_crawls,
)
from marketmill.plans.funding.extraction import STAGES
from marketmill.sources.catalog import read_validated_parquet
from marketmill.sources.delimited import read_lines
from marketmill.sources.output import OutputFolder

PAGES_OPTION = input_path_option(
    "--pages", "the stored fetches of the crawl, as Parquet"
)
INDEX_URL_OPTION = option(
    "--index-url", "the url of the index pages, without their letter", required=True
)
FOLLOW_REDIRECTS_OPTION = flag_option(
    "--follow-redirects", "read a moved page where its redirects end"
)


def _read_crawled_pages(spark: SparkSession, options: Namespace) -> DataFrame:
    fetches_df = read_validated_parquet(spark, options.pages, "crawl_pages")
    return apply_redirects(fetches_df) if options.follow_redirects else fetches_df


@command(
    PAGES_OPTION,
    INDEX_URL_OPTION,
    OUTPUT_OPTION,
    option("--start-at", "the first stage to run", choices=STAGES, default=STAGES[0]),
    option("--stop-after", "the last stage to run", choices=STAGES, default=STAGES[-1]),
    FOLLOW_REDIRECTS_OPTION,
)
def extract_funding(spark: SparkSession, options: Namespace) -> None:
    """Export funding rounds for all companies listed in a crawled directory."""
    fetches_df = _read_crawled_pages(spark, options)
    directory = DirectoryConfig(options.index_url)
    output = OutputFolder(spark, options.output)
    extraction.extract_funding(
        fetches_df, directory, output, options.start_at, options.stop_after
    )
    stages = STAGES[
        STAGES.index(options.start_at) : STAGES.index(options.stop_after) + 1
    ]
    output.replace_table("funnel", extraction.funnel(output, stages))


@command(
    input_path_option("--links", "lines of company name, page url and document url"),
    PAGES_OPTION,
    OUTPUT_OPTION,
    FOLLOW_REDIRECTS_OPTION,
)
def export_funding(spark: SparkSession, options: Namespace) -> None:
    """Export funding rounds for the companies listed in a link file."""
    lines_df = read_lines(spark, options.links)
    fetches_df = _read_crawled_pages(spark, options)
    extraction.extract_from_link_lines(
        lines_df, fetches_df, OutputFolder(spark, options.output)
    )


@command(
    PAGES_OPTION,
    OUTPUT_OPTION,
    date("--since", "apply only the fetches from this day on"),
)
def update_funding(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the typed funding rounds table, or incrementally merge recent fetches into it."""
    fetches_df = read_validated_parquet(spark, options.pages, "crawl_pages")
    output = OutputFolder(spark, options.output)
    if options.since:
        incremental_df = fetches_df.filter(col("fetched_at") >= options.since)
        upkeep.refresh_funding_table(fetches_df, incremental_df, output)
    else:
        upkeep.write_funding_table(fetches_df, output)


@command(
    PAGES_OPTION,
    input_path_option("--later-pages", "the fetches of a later crawl"),
    INDEX_URL_OPTION,
    OUTPUT_OPTION,
)
def recover_moved(spark: SparkSession, options: Namespace) -> None:
    """Recover funding rounds for companies whose page or document was redirected."""
    crawl_dfs = (
        read_validated_parquet(spark, path, "crawl_pages")
        for path in (options.pages, options.later_pages)
    )
    output = OutputFolder(spark, options.output)
    moved.recover_redirected_funding(
        union_crawls(*crawl_dfs), DirectoryConfig(options.index_url), output
    )


COMMANDS = (extract_funding, export_funding, update_funding, recover_moved)
