"""Historical month-end rankings, backtests and quintile transitions.

Growth is backward-looking, so truncating a series at a month end does not change its growth values
up to that date. Each factor is therefore computed once, summarized per month and aggregated
cumulatively, instead of being recomputed for every month end.
"""

from __future__ import annotations

import calendar
import datetime
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    last_day,
    lead,
    lit,
    when,
)

from marketmill.functions.moments import (
    SUMMARY_COLUMNS,
    merge_summaries,
    sharpe,
    summarize,
)
from marketmill.functions.numbers import euclidean_norm, squared_norm
from marketmill.operators.ordering import order_rows
from marketmill.plans import factors
from marketmill.plans.factors import RETURN, REVENUE, TICKER, GrowthFactor
from marketmill.plans.prices.quotes import get_month_end_prices
from marketmill.plans.ranking import job
from marketmill.runtime import run_concurrently, materialize

AS_OF = "as_of"
RANK_COLUMNS = {RETURN.name: "return_rank", REVENUE.name: "revenue_rank"}


def list_month_ends(start: datetime.date, end: datetime.date) -> list[datetime.date]:
    """List month-end dates from the month of ``start`` through the month of ``end``."""
    months = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    year_months = ((month // 12, month % 12 + 1) for month in months)
    return [datetime.date(y, m, calendar.monthrange(y, m)[1]) for y, m in year_months]


def compute_scores_as_of(
    df: DataFrame, factor: GrowthFactor, dates: Sequence[datetime.date]
) -> DataFrame:
    """Compute a factor's ``score`` per ticker and as-of date, using rows up to that date.

    A fiscal period is included once its label sorts at or before the date's year and month, so the
    trailing (TTM) period is always excluded.
    """
    dates = sorted(dates)
    time_col = col(factor.time)
    cutoffs = [date.strftime("%Y-%m") if factor.is_fiscal else date for date in dates]
    start_idx = coalesce(
        *(when(time_col <= cutoff, i) for i, cutoff in enumerate(cutoffs))
    )
    growth = factors.compute_series_growth(df.filter(time_col <= cutoffs[-1]), factor)
    partial_aggs = growth.groupBy(TICKER, start_idx.alias("since")).agg(
        *summarize("growth")
    )

    window = Window.partitionBy(TICKER).orderBy("since")
    end_idx = lead("since", default=len(dates)).over(window)
    valid_dates = F.slice(lit(dates), col("since") + 1, col("until") - col("since"))
    return (
        partial_aggs.select(
            TICKER, "since", end_idx.alias("until"), *merge_summaries(window)
        )
        .filter(col("n_rows") >= factor.min_rows)
        .select(explode(valid_dates).alias(AS_OF), TICKER, *SUMMARY_COLUMNS)
        .select(AS_OF, TICKER, sharpe(factor.nulls).alias("score"))
    )


def compute_ranks_as_of(
    tables: Mapping[str, DataFrame],
    spec: job.RankingSpec,
    dates: Sequence[datetime.date],
    valuations: DataFrame | None = None,
) -> DataFrame:
    """Rank tickers by each factor at each date. ``valuations`` holds the ratios per ``as_of``."""

    def score_factor(factor: GrowthFactor) -> DataFrame:
        series = spec.rows_in_range(
            factors.validate_factor_input(tables[factor.table], factor), factor
        )
        return materialize(compute_scores_as_of(series, factor, dates))

    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, *(partial(score_factor, f) for f in spec.growth_factors)
    )
    scores = {factor.name: df for factor, df in zip(spec.growth_factors, results)}
    positive_scores = job.positive_scores(
        {f.name: scores[f.name] for f in spec.required}, [AS_OF]
    )
    extra_scores = {factor.name: scores[factor.name] for factor in spec.further}
    entries = materialize(
        job.build_rank_entries(positive_scores, extra_scores, valuations, [AS_OF])
    )
    return job.rank_by_factor(entries, [AS_OF])


def compute_two_factor_ranks(
    tables: Mapping[str, DataFrame],
    start_date: datetime.date,
    dates: Sequence[datetime.date],
) -> DataFrame:
    """Compute ``return_rank`` and ``revenue_rank`` for each ranked ticker at each month end."""
    ranks = compute_ranks_as_of(tables, job.two_factor_spec(start_date), dates)
    return job.pivot_best_ranks(ranks, RANK_COLUMNS, [AS_OF])


def with_norm_ranks(ranks: DataFrame) -> DataFrame:
    """Add ``norm_rank`` and its prior-month value to :func:`compute_two_factor_ranks` output."""
    ranked = ranks.withColumn(
        "norm_rank", euclidean_norm(*map(col, RANK_COLUMNS.values()))
    )
    return ranked.withColumn(
        "previous_norm_rank", _value_at_month_offset("norm_rank", -1)
    )


def _value_at_month_offset(column: str, offset: int) -> Column:
    """Return a ticker's value at the previous or next month end, or null if that row is missing."""
    window = Window.partitionBy(TICKER).orderBy(AS_OF)
    is_adjacent = lead(AS_OF, offset).over(window) == last_day(
        add_months(AS_OF, offset)
    )
    return when(is_adjacent, lead(column, offset).over(window))


def assign_quintiles(ranks: DataFrame) -> DataFrame:
    """Assign each row of :func:`compute_two_factor_ranks` a quintile in its month; 1 is best."""
    norm = squared_norm(*map(col, RANK_COLUMNS.values())).alias("norm")
    ordered = order_rows(materialize(ranks), [norm, TICKER], [AS_OF])
    quintile = expr("5 * (place - 1) div n + 1").cast("int").alias("quintile")
    return (
        ordered.with_position("place", total="n").rows().select(AS_OF, TICKER, quintile)
    )


def compute_forward_returns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's return for the month after ``as_of``, if both months have a price."""
    monthly_prices = get_month_end_prices(prices).withColumn(
        AS_OF, last_day("month_start")
    )
    forward_return = _value_at_month_offset("adj_close", 1) / col("adj_close") - 1
    return monthly_prices.select(
        AS_OF, TICKER, forward_return.alias("forward_return")
    ).dropna()


def backtest(
    tables: Mapping[str, DataFrame],
    start_date: datetime.date,
    dates: Sequence[datetime.date],
) -> DataFrame:
    """Compute the mean one-month forward return for each quintile of each monthly ranking."""
    prices = tables[RETURN.table]
    quintiles, forward_returns = run_concurrently(
        prices.sparkSession,
        lambda: assign_quintiles(compute_two_factor_ranks(tables, start_date, dates)),
        lambda: materialize(compute_forward_returns(prices)),
    )
    return (
        quintiles.join(forward_returns, [AS_OF, TICKER], "left")
        .groupBy(AS_OF, "quintile")
        .agg(
            count("*").alias("n_tickers"),
            count("forward_return").alias("n_priced"),
            avg("forward_return").alias("avg_forward_return"),
        )
    )


def compute_quintile_transitions(
    tables: Mapping[str, DataFrame],
    start_date: datetime.date,
    dates: Sequence[datetime.date],
) -> DataFrame:
    """Compute the monthly quintile transition matrix. A null ``next_quintile`` means unranked.

    The ``share`` leaving the top quintile is the portfolio turnover needed to follow the ranking.
    """
    quintiles = assign_quintiles(compute_two_factor_ranks(tables, start_date, dates))
    transitions = quintiles.withColumn(
        "next_quintile", _value_at_month_offset("quintile", 1)
    )
    counts = (
        transitions.filter(col(AS_OF) < max(dates))
        .groupBy("quintile", "next_quintile")
        .agg(count("*").alias("n_moves"))
    )
    quintile_total = F.sum("n_moves").over(Window.partitionBy("quintile"))
    return counts.withColumn("share", col("n_moves") / quintile_total)
