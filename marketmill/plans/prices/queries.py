"""Price job entry points that read an input directory and write to temporary storage."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmill.plans import factors
from marketmill.plans.files.imports import import_prices
from marketmill.plans.prices import analysis, comovement, upkeep
from marketmill.runtime import run_concurrently
from marketmill.sources.catalog import read_feed, read_table
from marketmill.sources.output import OutputFolder

# Default cutoffs: quotes loaded on or after these dates belong to the incremental load.
SECOND_LOAD_DATE = date(2012, 3, 1)
LATE_LOAD_DATE = date(2012, 5, 1)


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "eod_prices")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the full price history by ticker and date and compute each row's return."""
    return analysis.write_daily_returns(
        _read_prices(spark, data_dir), OutputFolder.scratch(spark)
    )


def rolling_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's risk-adjusted return over a rolling 90-day window."""
    return analysis.compute_rolling_scores(_read_prices(spark, data_dir))


def clipped_return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute risk-adjusted returns, using sigma clipping to limit the effect of bad ticks."""
    return analysis.compute_sigma_clipped_scores(_read_prices(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample prices to month ends and compute month-over-month returns."""
    return analysis.compute_monthly_returns(_read_prices(spark, data_dir))


def price_to_earnings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's P/E ratio using the latest fiscal year completed as of its date."""
    earnings = read_table(spark, data_dir, "fiscal_eps")
    return analysis.compute_valuation_history(_read_prices(spark, data_dir), earnings)


def price_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of consecutive missing trading days that the computed returns span."""
    return analysis.find_price_gaps(_read_prices(spark, data_dir))


def price_adjustment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect splits and similar corporate actions where close and adjusted close diverge."""
    return analysis.find_adjustment_events(_read_prices(spark, data_dir))


def price_spike_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad ticks: prices that deviate sharply from both the previous and next price."""
    return analysis.find_price_spikes(_read_prices(spark, data_dir))


def price_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    return analysis.compute_max_drawdowns(_read_prices(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each ticker's return into market (beta) and idiosyncratic components."""
    return analysis.compute_market_beta(_read_prices(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles per month to measure dispersion and tails."""
    return analysis.estimate_return_quantiles(_read_prices(spark, data_dir))


def approx_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of tickers with prices."""
    return analysis.estimate_ticker_coverage(_read_prices(spark, data_dir))


def correlated_ticker_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated ticker pairs, such as two share classes of a company."""
    return comovement.find_correlated_pairs(_read_prices(spark, data_dir))


def return_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of daily returns."""
    return comovement.compute_principal_components(_read_prices(spark, data_dir))


def clustered_price_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write price tables clustered by ticker and by date, and return monthly counts for each."""
    layouts = upkeep.write_layouts(
        _read_prices(spark, data_dir), OutputFolder.scratch(spark)
    )
    return upkeep.summarize_layouts(layouts)


def price_upsert(
    spark: SparkSession, data_dir: str, since: date = SECOND_LOAD_DATE
) -> DataFrame:
    """Run an initial load, upsert late and corrected quotes, and return the price table."""
    prices = _read_prices(spark, data_dir)
    output = OutputFolder.scratch(spark)
    is_incremental = col("loaded_at") >= since
    upkeep.upsert_prices(prices.filter(~is_incremental), "initial", output)
    return upkeep.upsert_prices(prices.filter(is_incremental), "second", output)


def imported_price_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge secondary-source price files and report inserted, updated and unchanged quotes."""
    output = OutputFolder.scratch(spark)
    imported, _ = run_concurrently(
        spark,
        lambda: import_prices(read_feed(spark, data_dir, "prices"), output),
        lambda: upkeep.upsert_prices(_read_prices(spark, data_dir), "initial", output),
    )
    return upkeep.upsert_imported_quotes(imported, output)


def incremental_score_refresh(
    spark: SparkSession, data_dir: str, since: date = LATE_LOAD_DATE
) -> DataFrame:
    """Refresh return scores affected by late-arriving prices and report old and new values."""
    prices = _read_prices(spark, data_dir)
    output = OutputFolder.scratch(spark)
    is_late = col("loaded_at") >= since
    upkeep.get_score_table(output).replace(
        factors.return_scores(prices.filter(~is_late))
    )
    return upkeep.refresh_scores(prices, prices.filter(is_late), output)
