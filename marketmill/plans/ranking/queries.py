"""Ranking queries that read a directory of input tables and write to scratch space."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketmill.operators.records import decode_files
from marketmill.plans import factors
from marketmill.plans.factors import (
    EARNINGS,
    FISCAL_FACTORS,
    RETURN,
    REVENUE,
    TICKER,
    GrowthFactor,
)
from marketmill.plans.prices.analysis import (
    numbered_prices,
    get_returns_table,
    write_daily_returns,
)
from marketmill.plans.prices.worst_days import worst_days
from marketmill.plans.ranking import cleaning, deliveries, history, job, models, tuning
from marketmill.plans.ranking.job import (
    RankingJob,
    RankingSpec,
    main_spec,
    two_factor_spec,
)
from marketmill.plans.ranking.release import read_ranking_with_details, publish_ranking
from marketmill.runtime import run_concurrently, materialize
from marketmill.sources.catalog import read_feed, read_table, read_tables
from marketmill.sources.output import OutputFolder
from marketmill.sources.releases import ReleaseStore

# Default query parameters.
START_DATE = date(2011, 1, 1)
REPUBLISHED_START_DATE = date(2011, 7, 1)
VALUATION_DATE = date(2012, 3, 8)
STORED_VALUATION_DATE = date(2012, 3, 30)
SECOND_RELEASE_LOAD_DATE = date(2012, 4, 1)
MONTH_ENDS = tuple(history.list_month_ends(date(2011, 3, 1), date(2012, 4, 1)))


def _build_job(
    spark: SparkSession, data_dir: str, spec: RankingSpec, stored: bool = False
) -> RankingJob:
    output = OutputFolder.scratch(spark) if stored else None
    return RankingJob(spec.read_inputs(spark, data_dir), spec, output)


def _six_factor_spec(valuation_date: date) -> RankingSpec:
    return main_spec(valuation_date, net_margin=True, earnings_growth=True)


def _read_factor_inputs(
    spark: SparkSession, data_dir: str, *chosen: GrowthFactor
) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, [factor.table for factor in chosen])


def _compute_per_factor(
    spark: SparkSession,
    data_dir: str,
    chosen: Sequence[GrowthFactor],
    label: str,
    compute: Callable[[DataFrame, GrowthFactor], DataFrame],
) -> DataFrame:
    def compute_with_label(factor: GrowthFactor) -> DataFrame:
        df = compute(read_table(spark, data_dir, factor.table, factor.schema), factor)
        return df.select(lit(factor.name).alias(label), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(compute_with_label, f) for f in chosen)),
    )


def _scores(table: DataFrame, factor: GrowthFactor) -> DataFrame:
    return factors.scores(factors.compute_series_growth(table, factor), factor)


def four_factor_ranking(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Run the main ranking on returns, revenue growth, cash-flow growth and P/E ratio.

    Only tickers with all four ranks are included. ``norm_rank`` is the sum of squared ranks, and
    lower is better. A ticker with multiple quotes on the valuation date has one row per quote.
    """
    return _build_job(spark, data_dir, main_spec(valuation_date), stored=True).run()


def two_factor_ranking(
    spark: SparkSession, data_dir: str, start_date: date = START_DATE
) -> DataFrame:
    """Rank on returns after ``start_date`` and revenue growth, combined by Euclidean norm."""
    ranking_df = _build_job(
        spark, data_dir, two_factor_spec(start_date), stored=True
    ).run()
    return ranking_df.select(TICKER, "norm_rank")


def six_factor_ranking(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Run the main ranking with net-margin growth and earnings growth enabled."""
    return _build_job(
        spark, data_dir, _six_factor_spec(valuation_date), stored=True
    ).run()


def ranking_with_stored_valuation(
    spark: SparkSession, data_dir: str, valuation_date: date = STORED_VALUATION_DATE
) -> DataFrame:
    """Run the main ranking with P/E ratios read from a table written by the valuation job."""
    output = OutputFolder.scratch(spark)
    spec = main_spec(valuation_date=None)
    output.replace_table(
        "stored_ratios", price_to_earnings(spark, data_dir, valuation_date)
    )
    tables = spec.read_inputs(spark, data_dir)
    return RankingJob(tables, spec, output, output.read_table("stored_ratios")).run()


def ranking_from_deliveries(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return changes in the main ranking after applying the delivered price and statement files."""
    return deliveries.rank_with_deliveries(
        _read_factor_inputs(spark, data_dir, RETURN, *FISCAL_FACTORS),
        read_feed(spark, data_dir, "prices"),
        decode_files(read_table(spark, data_dir, "statement_files")),
        valuation_date,
        OutputFolder.scratch(spark),
    )


def ranking_release(
    spark: SparkSession,
    data_dir: str,
    valuation_date: date = VALUATION_DATE,
    since: date = SECOND_RELEASE_LOAD_DATE,
) -> DataFrame:
    """Return the main ranking as readers see it after an interrupted run and after its rerun.

    The first release uses the prices loaded before ``since``, and the second uses all prices.
    """
    spec = main_spec(valuation_date)
    release_store = ReleaseStore(OutputFolder.scratch(spark))
    tables = read_tables(spark, data_dir, spec.inputs)
    initial_prices_df = tables[RETURN.table].filter(
        col("loaded_at") < lit(since).cast("timestamp_ntz")
    )

    def read_current_release(label: str) -> DataFrame:
        return read_ranking_with_details(release_store.current()).select(
            lit(label).alias("reading"), "*"
        )

    publish_ranking(tables | {RETURN.table: initial_prices_df}, spec, release_store)
    RankingJob(tables, spec, release_store.begin().folder).score()
    after_stop_df = read_current_release("after_stop")
    publish_ranking(tables, spec, release_store)
    return after_stop_df.union(read_current_release("after_rerun"))


def factor_ranks(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Return the ranks for all six factors, including tickers dropped from the final ranking."""
    return _build_job(
        spark, data_dir, _six_factor_spec(valuation_date), stored=True
    ).rank()


def return_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's mean and risk-adjusted return under both null policies.

    In the standard deviation, ``sharpe_ratio`` treats a null return as 0 and ``sharpe_skip_nulls``
    excludes it. The main ranking uses the former and the two-factor ranking the latter.
    """
    return factors.return_scores(
        read_table(spark, data_dir, RETURN.table, RETURN.schema)
    )


def fiscal_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period growth of revenue, free cash flow, net margin and EPS.

    ``idx`` is the row number across the whole source table, ordered by ticker and period. Rows
    without a positive previous value for the same ticker have no growth and are excluded.
    """

    def compute_numbered_growth(table: DataFrame, factor: GrowthFactor) -> DataFrame:
        df = factors.compute_series_growth(table, factor, numbered=True)
        return df.select(
            "idx", TICKER, "period", col(factor.value).alias("amount"), "growth"
        )

    return _compute_per_factor(
        spark, data_dir, FISCAL_FACTORS, "measure", compute_numbered_growth
    )


def fiscal_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and risk-adjusted growth per ticker for each fiscal measure."""
    return _compute_per_factor(spark, data_dir, FISCAL_FACTORS, "measure", _scores)


def positive_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers eligible for ranking: those with positive return and revenue scores."""
    scores = _build_job(
        spark, data_dir, RankingSpec(required=(RETURN, REVENUE))
    ).score()
    return job.positive_scores(scores).toDF(TICKER, "sharpe_ratio", "sharpe_rev_growth")


def price_to_earnings(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Compute the P/E ratio of every profitable ticker on the valuation date."""
    tables = RankingSpec(required=(), valuation_date=valuation_date).read_inputs(
        spark, data_dir
    )
    return factors.price_to_earnings(
        tables[RETURN.table], tables[EARNINGS.table], valuation_date
    )


def ranking_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    months: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Compute the two-factor ranking as of each month end."""
    tables = _read_factor_inputs(spark, data_dir, RETURN, REVENUE)
    return history.with_norm_ranks(
        history.compute_two_factor_ranks(tables, start_date, months)
    )


def ranking_backtest(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    months: Sequence[date] = MONTH_ENDS[:-1],
) -> DataFrame:
    """Backtest each monthly ranking by comparing forward returns across quintiles."""
    return history.backtest(
        _read_factor_inputs(spark, data_dir, RETURN, REVENUE), start_date, months
    )


def ranking_transitions(
    spark: SparkSession,
    data_dir: str,
    start_date: date = START_DATE,
    months: Sequence[date] = MONTH_ENDS,
) -> DataFrame:
    """Compute month-over-month ticker transitions between ranking quintiles."""
    return history.compute_quintile_transitions(
        _read_factor_inputs(spark, data_dir, RETURN, REVENUE), start_date, months
    )


def ranking_weight_search(
    spark: SparkSession, data_dir: str, months: Sequence[date] = MONTH_ENDS
) -> DataFrame:
    """Select factor weights per month end by walk-forward search and report their performance.

    Each month uses the weights with the best prior performance, so ``test_return`` is out of
    sample. ``baseline_return`` is the return of the four equally weighted factors.
    """
    tables = _read_factor_inputs(spark, data_dir, RETURN, *FISCAL_FACTORS)
    return tuning.search_weights(tables, months, OutputFolder.scratch(spark))


def factor_weight_regression(
    spark: SparkSession, data_dir: str, valuation_date: date = VALUATION_DATE
) -> DataFrame:
    """Estimate weights for the four factor ranks by regressing forward returns on them."""
    tables = read_tables(spark, data_dir, main_spec(valuation_date).inputs)
    return models.fit_rank_weights(tables, valuation_date, OutputFolder.scratch(spark))


def ticker_factor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into styles by their return, revenue and cash-flow scores."""
    scores = _build_job(spark, data_dir, main_spec(valuation_date=None)).score()
    return models.cluster_styles(scores, OutputFolder.scratch(spark))


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each ticker's revenue trend and forecast its next fiscal year."""
    return models.fit_revenue_trends(read_table(spark, data_dir, REVENUE.table))
