"""Streaming jobs that process incoming quotes and price files."""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    lit,
    struct,
    when,
    year,
)

from marketmill.functions.moments import (
    SUMMARY_COLUMNS,
    merge_summaries,
    sharpe,
    summarize,
)
from marketmill.functions.numbers import finite, relative_change
from marketmill.operators.latest import get_latest_records
from marketmill.operators.ordering import lowest_first, order_rows
from marketmill.plans.factors import (
    RETURN,
    TICKER,
    VALUATION,
    trailing_earnings,
    clean_factor_rows,
)
from marketmill.plans.files.imports import (
    PRICE_HEADERS,
    PRICE_BINDING,
    bind_and_validate_files,
)
from marketmill.plans.prices.quotes import QUOTE_KEY
from marketmill.plans.prices.upkeep import FILE_PRECEDENCE, has_null_key
from marketmill.runtime import run_concurrently
from marketmill.sources.merged import MergedTable, month_partition
from marketmill.sources.output import OutputFolder
from marketmill.streaming.batches import BatchLog, StreamJob


class ReturnScores(StreamJob):
    """Incrementally updates each ticker's risk-adjusted return, allowing arbitrarily late quotes.

    A late quote changes the next quote's return, so running sums are not enough. Quotes are
    partitioned by month, as are per-ticker summaries of the first price, last price and
    intra-month returns. Each batch recomputes summaries only for the affected months.
    """

    name = "return_scores"
    streams = ("eod_prices",)

    def __init__(self, output: OutputFolder, start_date: datetime.date | None = None):
        """Ignore prices on or before ``start_date``, which must not change between runs."""
        super().__init__(output)
        self.start_date = start_date

    @property
    def table(self) -> MergedTable:
        """The current score of each ticker."""
        schema = (
            f"{TICKER} string, n_returns bigint, avg_return double, sharpe_ratio double"
        )
        return self.bucketed_table("live_scores", schema, TICKER)

    @property
    def months(self) -> MergedTable:
        """Summary statistics per ticker and month."""
        schema = (
            f"{TICKER} string, month int, first_price double, last_price double,"
            " n_rows bigint, n_values bigint, mean double, m2 double"
        )
        key = [TICKER, "month"]
        return MergedTable(self.output, "month_summaries", schema, key, col("month"))

    def prepare(self, quotes: DataFrame) -> DataFrame:
        clean_quotes = clean_factor_rows(quotes.select(*QUOTE_KEY, "adj_close"), RETURN)
        if self.start_date:
            clean_quotes = clean_quotes.filter(col("eod_date") > self.start_date)
        return clean_quotes.withColumn("month", month_partition("eod_date"))

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(self.output, "quotes", ["month"])
        new_quotes = log.store(batch, batch_id)
        self.months.upsert(
            _summarize_months(log.with_earlier(new_quotes, batch_id, [TICKER, "month"]))
        )
        affected_summaries = self.months.read().join(
            new_quotes.select(TICKER).distinct(), TICKER, "left_semi"
        )
        self.table.upsert(_score_monthly_summaries(affected_summaries))


def _summarize_months(quotes: DataFrame) -> DataFrame:
    sort_keys = ["eod_date", *lowest_first("adj_close")]
    lagged = (
        order_rows(quotes, sort_keys, [TICKER, "month"])
        .with_previous("previous", "adj_close")
        .rows()
    )
    return lagged.groupBy(TICKER, "month").agg(
        F.min(struct(*sort_keys))["adj_close"].alias("first_price"),
        F.max(struct(*sort_keys))["adj_close"].alias("last_price"),
        *summarize(relative_change(col("adj_close"), col("previous.adj_close"))),
    )


def _score_monthly_summaries(summaries: DataFrame) -> DataFrame:
    """Score each ticker by merging intra-month statistics with returns across month boundaries."""
    previous_close = lag("last_price").over(Window.partitionBy(TICKER).orderBy("month"))
    boundary_returns = summaries.select(
        TICKER, relative_change(col("first_price"), previous_close).alias("x")
    )
    # Zero out n_rows to avoid double counting: the monthly summaries already count every quote.
    boundary_stats = (
        boundary_returns.groupBy(TICKER)
        .agg(*summarize("x"))
        .withColumn("n_rows", lit(0))
    )
    merged = (
        summaries.select(TICKER, *SUMMARY_COLUMNS)
        .union(boundary_stats)
        .groupBy(TICKER)
        .agg(*merge_summaries())
    )
    scores = merged.filter(col("n_rows") > 1).select(
        TICKER, "n_values", "mean", sharpe()
    )
    return scores.toDF(TICKER, "n_returns", "avg_return", "sharpe_ratio")


class LiveValuation(StreamJob):
    """Maintains each ticker's latest close and price-to-earnings ratio.

    The streaming state holds one quote per ticker, so late quotes for earlier dates have no effect.
    """

    name = "live_valuation"
    streams = ("eod_prices",)
    lookups = ("fiscal_eps",)

    @property
    def table(self) -> MergedTable:
        """The latest close and P/E ratio of each ticker."""
        schema = f"{TICKER} string, eod_date date, close double, diluted_eps double, {VALUATION} double"
        return self.bucketed_table("live_valuation", schema, TICKER)

    def prepare(self, quotes: DataFrame, earnings: DataFrame) -> DataFrame:
        closes = clean_factor_rows(quotes.drop("adj_close"), RETURN).filter(
            isnotnull("close")
        )
        latest_closes = get_latest_records(
            closes, [TICKER], ["eod_date", "loaded_at", "close"]
        )
        max_eps = F.max("diluted_eps").alias("diluted_eps")
        trailing_eps = trailing_earnings(earnings).groupBy(TICKER).agg(max_eps)
        closes_with_eps = latest_closes.join(trailing_eps, TICKER, "left")
        positive_eps = when(col("diluted_eps") > 0, col("diluted_eps"))
        return closes_with_eps.withColumn(VALUATION, col("close") / positive_eps)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch)


class FeedHealth(StreamJob):
    """Tracks counts of rows, tickers, late arrivals and invalid prices for each trading day.

    Each batch logs its counts per date and ticker, and exact totals for the affected dates are
    recomputed from that log. Rows with a null ticker or date are quarantined in ``unkeyed_quotes``.
    """

    name = "feed_health"
    streams = ("eod_prices",)

    @property
    def table(self) -> MergedTable:
        """Feed health metrics per trading day."""
        schema = (
            "eod_date date, n_rows bigint, n_tickers bigint, n_late bigint, n_unusable bigint,"
            " last_loaded_at timestamp_ntz"
        )
        return MergedTable(
            self.output, "feed_health", schema, ["eod_date"], year("eod_date")
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        is_valid_price = (finite(col("adj_close")) > 0).eqNullSafe(True)
        counts = (
            batch.filter(~has_null_key())
            .groupBy(*QUOTE_KEY)
            .agg(
                count("*").alias("n_rows"),
                count_if(col("loaded_at").cast("date") > col("eod_date")).alias(
                    "n_late"
                ),
                count_if(~is_valid_price).alias("n_unusable"),
                F.max("loaded_at").alias("last_loaded_at"),
            )
            .withColumn("month", month_partition("eod_date"))
        )
        log = BatchLog(self.output, "quote_counts", ["month"])
        quarantine = BatchLog(self.output, "unkeyed_quotes")
        new_counts, _ = run_concurrently(
            self.output.spark,
            partial(log.store, counts, batch_id),
            partial(quarantine.store, batch.filter(has_null_key()), batch_id),
        )
        by_day = log.with_earlier(new_counts, batch_id, ["eod_date"]).groupBy(
            "eod_date"
        )
        self.table.upsert(
            by_day.agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("n_rows", "n_late", "n_unusable")
                ),
                count_distinct(TICKER).alias("n_tickers"),
                F.max("last_loaded_at").alias("last_loaded_at"),
            )
        )


class PriceFileImport(StreamJob):
    """Ingests price files as they arrive, keeping the latest row per ticker and date.

    Rejected files go to ``refused_price_files`` and unreadable files to ``faulty_price_files``.
    """

    name = "price_file_import"
    streams = ("csv_files",)

    @property
    def table(self) -> MergedTable:
        """The latest row per ticker and date, with its source file and record number."""
        schema = f"{PRICE_BINDING.schema}, file_id bigint, received_at timestamp_ntz, record_no int"
        month = month_partition("eod_date")
        return MergedTable(self.output, "file_prices", schema, QUOTE_KEY, month)

    def prepare(self, files: DataFrame) -> DataFrame:
        return files.filter(col("feed") == "prices")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        prices, rejected_files, file_errors = bind_and_validate_files(
            batch, PRICE_BINDING, PRICE_HEADERS
        )
        run_concurrently(
            self.output.spark,
            partial(self.table.merge, prices.filter(~has_null_key()), FILE_PRECEDENCE),
            partial(
                BatchLog(self.output, "refused_price_files").store,
                rejected_files,
                batch_id,
            ),
            partial(
                BatchLog(self.output, "faulty_price_files").store, file_errors, batch_id
            ),
        )
