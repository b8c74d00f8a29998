"""Commands for running predefined queries and streaming jobs."""

from __future__ import annotations

import datetime
import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from marketmill.cli.options import OUTPUT_OPTION, TABLES_OPTION, command, date, option
from marketmill.plans.funding.crawl import DirectoryConfig
from marketmill.plans.ranking.history import list_month_ends
from marketmill.queries import QUERIES
from marketmill.sources.output import OutputFolder
from marketmill.streaming.funding import FundingTotals, LinkResolution
from marketmill.streaming.lookups import LookupService
from marketmill.streaming.orders import OrderImport
from marketmill.streaming.prices import (
    FeedHealth,
    LiveValuation,
    PriceFileImport,
    ReturnScores,
)

PRICE_STREAMING_JOBS = (ReturnScores, LiveValuation, FeedHealth, PriceFileImport)
OTHER_STREAMING_JOBS = (FundingTotals, LinkResolution, OrderImport, LookupService)
STREAMING_JOBS = {job.name: job for job in PRICE_STREAMING_JOBS + OTHER_STREAMING_JOBS}


def month_span(text: str) -> list[datetime.date]:
    """Parse a month range such as 2011-03..2012-04 into month-end dates."""
    start_month, end_month = (
        datetime.date.fromisoformat(f"{month}-01") for month in text.split("..")
    )
    if start_month > end_month:
        raise ValueError(f"{text} ends before it starts")
    return list_month_ends(start_month, end_month)


# Options that override query defaults, keyed by query parameter name.
QUERY_OPTIONS = {
    "valuation_date": date(
        "--valuation-date", "the day whose prices are set against earnings"
    ),
    "start_date": date("--start-date", "prices up to this day are ignored"),
    "months": option(
        "--months", "the months to rank, such as 2011-03..2012-04", type=month_span
    ),
    "since": date("--since", "the first day of the later load"),
    "directory": option(
        "--index-url",
        "the url of the index pages",
        type=DirectoryConfig,
        dest="directory",
        metavar="URL",
    ),
    "last_training_year": option(
        "--last-training-year", "the last year to learn from", type=int
    ),
}


@command(
    option("name", f"one of {', '.join(QUERIES)}", choices=QUERIES, metavar="NAME"),
    TABLES_OPTION,
    option("--output", "a folder to store the whole result in", metavar="PATH"),
    *QUERY_OPTIONS.values(),
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query and either write its result or show the first rows."""
    query_fn = QUERIES[options.name]
    query_kwargs = {
        name: value for name in QUERY_OPTIONS if (value := getattr(options, name))
    }
    if (
        unsupported_params := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        flags = sorted(QUERY_OPTIONS[name][0] for name in unsupported_params)
        raise ValueError(f"{options.name} does not take {', '.join(flags)}")
    result_df = query_fn(spark, options.tables, **query_kwargs)
    if options.output:
        OutputFolder(spark, options.output).replace_table(options.name, result_df)
    else:
        result_df.show()


@command(
    option("name", "the stream to run", choices=STREAMING_JOBS),
    TABLES_OPTION,
    OUTPUT_OPTION,
    option("--interval", "keep running with a batch this often, such as '1 minute'"),
    date("--start-date", f"for {ReturnScores.name}: prices up to this day are ignored"),
)
def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates tables from new files, resuming from its last checkpoint."""
    output = OutputFolder(spark, options.output)
    job_cls = STREAMING_JOBS[options.name]
    job = (
        ReturnScores(output, options.start_date)
        if job_cls is ReturnScores
        else job_cls(output)
    )
    job.start(
        *job.inputs_in(options.tables), interval=options.interval
    ).awaitTermination()


COMMANDS = (query, stream)
