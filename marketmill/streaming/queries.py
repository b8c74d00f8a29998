"""Queries that run each streaming job over all available input and return its stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans.keys.loading import load_batches
from marketmill.plans.ranking.queries import START_DATE
from marketmill.sources.catalog import read_table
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


def stream_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's risk-adjusted return since the start date, including late quotes."""
    return (
        ReturnScores(OutputFolder.scratch(spark), START_DATE)
        .catch_up(data_dir)
        .table.read()
    )


def stream_live_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close and price-to-earnings ratio."""
    return LiveValuation(OutputFolder.scratch(spark)).catch_up(data_dir).table.read()


def stream_price_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, tickers, late arrivals and invalid prices for each trading day."""
    return FeedHealth(OutputFolder.scratch(spark)).catch_up(data_dir).table.read()


def stream_price_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per ticker and date from the ingested price files."""
    prices = (
        PriceFileImport(OutputFolder.scratch(spark)).catch_up(data_dir).table.read()
    )
    return prices.drop("received_at", "record_no")


def stream_funding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funding totals per currency and year across new and refetched documents."""
    return FundingTotals(OutputFolder.scratch(spark)).catch_up(data_dir).totals()


def stream_link_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watch-list link with its document's latest fetch, or nulls if not yet fetched."""
    return LinkResolution(OutputFolder.scratch(spark)).catch_up(data_dir).table.read()


def stream_order_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily control totals for order messages after deduplicating redeliveries."""
    return OrderImport(OutputFolder.scratch(spark)).catch_up(data_dir).table.read()


def stream_lookup_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily keyed-table lookup totals: hits, misses from rejected batches and other misses."""
    output = OutputFolder.scratch(spark)
    load_batches(read_table(spark, data_dir, "key_inserts"), output, index_refused=True)
    return LookupService(output).catch_up(data_dir).table.read()
