"""Publish the tables of a ranking run atomically as a single release."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marketmill.operators.joins import salted_join
from marketmill.plans.factors import RETURN, TICKER, VALUATION, VALUATION_RANK
from marketmill.plans.ranking import reports
from marketmill.plans.ranking.job import RankingJob, RankingSpec
from marketmill.sources.releases import Release, ReleaseStore


def publish_ranking(
    tables: Mapping[str, DataFrame],
    spec: RankingSpec,
    release_store: ReleaseStore,
    top_n: int = 0,
) -> Release:
    """Run a ranking and atomically publish its growth, score, valuation, rank and final tables.

    If ``top_n`` is nonzero, the release also includes the leaderboard file. Readers see the
    previous release until all tables are written, and continue to see it if the run is interrupted.
    """
    draft = release_store.begin()
    job = RankingJob(tables, spec, draft.folder)
    ranking_df = job.run()
    if top_n:
        reports.publish_leaderboard(ranking_df, draft.folder, top_n)
    dates = {"valuation_date": spec.valuation_date, "start_date": spec.start_date}
    return draft.publish(factors=list(job.rank_columns), **dates)


def read_ranking_with_details(release: Release) -> DataFrame:
    """Read a published ranking, enriched with metrics from other tables in the same release.

    Adds ``n_return_rows`` and ``sharpe_ratio`` per ticker, and ``price_to_deps`` per row.
    """
    returns_by_ticker = release.read_table(f"{RETURN.name}_growth").groupBy(TICKER)
    scores_df = release.read_table(f"{RETURN.name}_scores").select(TICKER, "score")
    ticker_stats_df = (
        returns_by_ticker.count()
        .join(scores_df, TICKER)
        .toDF(TICKER, "n_return_rows", "sharpe_ratio")
    )
    ratios_df = release.read_table(f"{VALUATION}_ranks").select(
        col("idx").alias(VALUATION_RANK), col("score").alias(VALUATION)
    )
    ranking_df = release.read_table("ranking")
    joined_df = salted_join(ranking_df, ticker_stats_df, TICKER).join(
        ratios_df, VALUATION_RANK
    )
    return joined_df.select(
        *ranking_df.columns, "n_return_rows", "sharpe_ratio", VALUATION
    )
