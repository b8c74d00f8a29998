"""Assess whether a top-ranked ticker's worst daily return was idiosyncratic or market-wide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    min_by,
    struct,
    when,
)

from marketmill.operators.ordering import order_rows
from marketmill.plans.factors import TICKER
from marketmill.runtime import materialize
from marketmill.sources.series import SeriesTable

MAX_LEADERS = 1000


def worst_days(leaders: DataFrame, returns: SeriesTable) -> DataFrame:
    """Compare each leader's lowest return with all other tickers' returns on the same day.

    ``leaders`` has ``place`` and ticker columns and at most 1,000 rows. Reads are limited to the
    leaders' own returns, then all returns on their worst days. Ties for the lowest return resolve
    to the earliest row, and only each peer's first return of the day is used. ``n_worse`` counts
    peers with a strictly lower return, and ``peer_median`` is exact.
    """
    leaders = materialize(leaders.select("place", TICKER))
    tickers = [row[TICKER] for row in leaders.take(MAX_LEADERS + 1)]
    if len(tickers) > MAX_LEADERS:
        raise ValueError(f"a leaderboard has at most {MAX_LEADERS} places")

    by_ticker = returns.read(series=tickers).dropna(subset="day_change").groupBy(TICKER)
    lowest_return = F.min(struct("day_change", "idx", "eod_date")).alias("lowest")
    worst_returns = materialize(
        by_ticker.agg(count("*").alias("n_returns"), lowest_return).select(
            TICKER,
            "n_returns",
            "lowest.eod_date",
            col("lowest.day_change").alias("worst_return"),
        )
    )
    dates = {row["eod_date"] for row in worst_returns.collect()}
    peer_stats = _compare_with_peers(
        worst_returns, _rank_daily_returns(returns.read(days=dates))
    )
    report = leaders.join(peer_stats, TICKER, "left").select(
        "place", *peer_stats.columns
    )
    return report.fillna(0, ["n_returns", "n_peers", "n_worse"])


def _rank_daily_returns(returns: DataFrame) -> DataFrame:
    """Rank each ticker's first return within each day, adding ``position`` and ``n_tickers``."""
    grouped = returns.dropna(subset="day_change").groupBy("eod_date", TICKER)
    first_returns = materialize(
        grouped.agg(min_by("day_change", "idx").alias("day_change"))
    )
    ordered = order_rows(first_returns, ["day_change", TICKER], within=["eod_date"])
    return materialize(ordered.with_position("position", total="n_tickers").rows())


def _compare_with_peers(worst_returns: DataFrame, daily_ranks: DataFrame) -> DataFrame:
    """Compute peer statistics, reusing one sort per day by shifting ranks to skip each leader."""
    leader_ranks = daily_ranks.join(
        broadcast(worst_returns), ["eod_date", TICKER]
    ).select(
        *worst_returns.columns,
        col("position").alias("gap"),
        (col("n_tickers") - 1).alias("n_peers"),
    )
    rank = col("position")
    leader_rank = col("gap")
    daily_return = col("day_change")
    peer_rank = when(rank < leader_rank, rank).when(rank > leader_rank, rank - 1)
    is_median_row = F.abs(2 * peer_rank - col("n_peers") - 1) <= 1
    pairs = daily_ranks.drop(TICKER).join(broadcast(leader_ranks), "eod_date")
    peer_stats = pairs.groupBy(*worst_returns.columns, "n_peers").agg(
        count_if(daily_return < col("worst_return")).alias("n_worse"),
        avg(when(is_median_row, daily_return)).alias("peer_median"),
    )
    return peer_stats.withColumnRenamed("eod_date", "worst_date")
