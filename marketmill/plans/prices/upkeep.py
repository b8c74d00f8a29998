"""Maintenance and incremental updates for the stored price and score tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    expr,
    greatest,
    isnull,
    lit,
    when,
)

from marketmill.operators.joins import salted_join
from marketmill.operators.latest import get_latest_records
from marketmill.plans import factors
from marketmill.plans.factors import RETURN, TICKER, clean_factor_rows
from marketmill.plans.prices.quotes import QUOTE_KEY, QUOTE_PRECEDENCE, month_start
from marketmill.runtime import run_concurrently, materialize
from marketmill.sources.catalog import SCHEMAS
from marketmill.sources.merged import MergedTable, month_partition, hash_bucket
from marketmill.sources.output import OutputFolder

LAYOUTS = {"by_ticker": (TICKER, "eod_date"), "by_date": ("eod_date", TICKER)}
FILE_PRECEDENCE = ("received_at", "file_id", "record_no")
SCORE_SCHEMA = (
    "ticker_symbol string, n_rows bigint, n_returns bigint, avg_return double,"
    " sharpe_ratio double, sharpe_skip_nulls double"
)


def get_price_table(output: OutputFolder) -> MergedTable:
    """Return the ``prices`` table, keyed by ticker and date."""
    return MergedTable(
        output, "prices", SCHEMAS["eod_prices"], QUOTE_KEY, month_partition("eod_date")
    )


def get_score_table(output: OutputFolder) -> MergedTable:
    """Return the ``return_scores`` table, keyed by ticker."""
    return MergedTable(
        output, "return_scores", SCORE_SCHEMA, [TICKER], hash_bucket(output, TICKER)
    )


def has_null_key() -> Column:
    return isnull(TICKER) | isnull("eod_date")


def write_layouts(prices: DataFrame, output: OutputFolder) -> dict[str, DataFrame]:
    """Overwrite two full copies of the prices, one sorted by ticker and one by date."""
    writes = (
        partial(output.replace_table, name, prices, keys)
        for name, keys in LAYOUTS.items()
    )
    return dict(zip(LAYOUTS, run_concurrently(output.spark, *writes)))


def summarize_layouts(layouts: dict[str, DataFrame]) -> DataFrame:
    """Count rows and distinct tickers per layout and month to reconcile the stored copies."""
    labelled = (
        df.select(lit(name).alias("layout"), month_start(), TICKER)
        for name, df in layouts.items()
    )
    grouped = reduce(DataFrame.union, labelled).groupBy("layout", "month_start")
    counts = grouped.agg(
        count("*").alias("n_rows"), count_distinct(TICKER).alias("n_tickers")
    )
    label = coalesce(date_format("month_start", "yyyy-MM"), lit("unknown"))
    return counts.select("layout", label.alias("month_label"), "n_rows", "n_tickers")


def upsert_prices(batch: DataFrame, load_name: str, output: OutputFolder) -> DataFrame:
    """Upsert new, late-arriving and corrected quotes, and return the updated price table.

    Rows with a null ticker or date are quarantined in ``unkeyed_prices/load=<load_name>``.
    """
    table = get_price_table(output)
    run_concurrently(
        output.spark,
        partial(table.merge, clean_factor_rows(batch, RETURN), QUOTE_PRECEDENCE),
        partial(
            output.replace_table,
            f"unkeyed_prices/load={load_name}",
            batch.filter(has_null_key()),
        ),
    )
    return table.read()


def get_latest_imported_quotes(imported: DataFrame) -> DataFrame:
    """Drop incomplete imported quotes, then keep each key's last record from its latest file."""
    complete = imported.dropna(subset=[*QUOTE_KEY, "close", "adj_close"])
    return get_latest_records(complete, QUOTE_KEY, FILE_PRECEDENCE)


def price_changes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Classify incoming quotes as ``inserted``, ``updated`` or ``unchanged``, adding old prices.

    ``loaded_at`` is the later of the file's ``received_at`` and the existing quote's ``loaded_at``.
    """
    existing = existing.withColumnsRenamed(
        {"close": "old_close", "adj_close": "old_adj_close"}
    )
    is_unchanged = expr("close = old_close AND adj_close = old_adj_close")
    outcome = when(isnull("loaded_at"), "inserted").when(is_unchanged, "unchanged")
    return incoming.join(existing, list(QUOTE_KEY), "left").select(
        *QUOTE_KEY,
        outcome.otherwise("updated").alias("outcome"),
        "close",
        "adj_close",
        "old_close",
        "old_adj_close",
        greatest("received_at", "loaded_at").alias("loaded_at"),
    )


def upsert_imported_quotes(imported: DataFrame, output: OutputFolder) -> DataFrame:
    """Upsert the latest imported quotes into the price table and overwrite ``price_changes``."""
    table = get_price_table(output)
    incoming = materialize(get_latest_imported_quotes(imported))
    diff = price_changes(incoming, table.read_partitions_of(incoming))
    changes = output.replace_table("price_changes", diff)
    table.upsert(changes.filter(col("outcome") != "unchanged"))
    return changes.drop("loaded_at")


def refresh_scores(
    history: DataFrame, batch: DataFrame, output: OutputFolder
) -> DataFrame:
    """Refresh the stored scores for the tickers in ``batch`` and report old and new values.

    ``history`` holds all quotes, including the batch. A late-arriving quote changes the next
    quote's return, so affected tickers are rescored from their full history. Others are untouched.
    """
    table = get_score_table(output)
    by_ticker = batch.filter(~has_null_key()).groupBy(TICKER)
    batch_counts = materialize(by_ticker.agg(count("*").alias("n_new_rows")))
    series = factors.validate_factor_input(history, RETURN).drop("close")
    affected = materialize(salted_join(series, batch_counts, TICKER, "left_semi"))
    old_scores = table.read_partitions_of(batch_counts).select(
        TICKER, col("sharpe_ratio").alias("old_sharpe_ratio")
    )
    refreshed = materialize(
        factors.return_scores(affected)
        .join(batch_counts, TICKER)
        .join(old_scores, TICKER, "left")
    )
    table.upsert(refreshed)
    return refreshed.select(
        TICKER, "n_new_rows", "old_sharpe_ratio", "avg_return", "sharpe_ratio"
    )
