"""Models fitted to the factors: rank weights, ticker styles and revenue trends."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    exp,
    isnotnull,
    log,
    max_by,
    regr_slope,
    sqrt,
    substring,
    when,
)

from marketmill.functions.numbers import round_score
from marketmill.operators.ordering import order_rows
from marketmill.plans.factors import (
    CASH_FLOW,
    RETURN,
    REVENUE,
    TICKER,
    YEAR_END,
    clean_factor_rows,
)
from marketmill.plans.prices.quotes import get_adjusted_closes
from marketmill.plans.ranking import job
from marketmill.runtime import create_literal_df, materialize, materialize_and_count
from marketmill.sources.output import OutputFolder

STYLE_FEATURES = {
    RETURN.name: "return_pct",
    REVENUE.name: "revenue_pct",
    CASH_FLOW.name: "fcf_pct",
}
_POINTS_PER_PARTITION = 25_000


def compute_returns_after(prices_df: DataFrame, as_of_date: datetime.date) -> DataFrame:
    """Compute ``target``, each ticker's return from ``as_of_date`` to its last subsequent price."""
    closes_df = get_adjusted_closes(prices_df.filter(col("eod_date") >= as_of_date))
    start_price = F.max(when(col("eod_date") == as_of_date, col("adj_close")))
    end_price = max_by("adj_close", when(col("eod_date") > as_of_date, col("eod_date")))
    return (
        closes_df.groupBy(TICKER)
        .agg((end_price / start_price - 1).alias("target"))
        .dropna()
    )


def fit_rank_weights(
    tables: Mapping[str, DataFrame],
    as_of_date: datetime.date,
    output: OutputFolder,
    l2_penalty: float = 0.001,
) -> DataFrame:
    """Fit a ridge regression of forward returns on the four factor ranks at ``as_of_date``.

    Each rank is divided by its maximum. A single aggregation computes the means and covariances
    for the closed-form solution. Overwrites ``rank_weights`` with the coefficients.
    """
    prices_df = tables[RETURN.table]
    as_of_tables = {
        **tables,
        RETURN.table: prices_df.filter(col("eod_date") <= as_of_date),
    }
    ranking_job = job.RankingJob(as_of_tables, job.main_spec(as_of_date))
    feature_cols = list(ranking_job.rank_columns.values())
    ranks_df = job.select_best_row_per_ticker(ranking_job.run())
    training_df = ranks_df.join(
        compute_returns_after(prices_df, as_of_date), TICKER, "left"
    )

    values = [
        when(isnotnull("target"), col(name)) for name in (*feature_cols, "target")
    ]
    n_tickers, maxima, means, covariances = training_df.agg(
        count("target"),
        array(*map(F.max, feature_cols)),
        array(*map(avg, values)),
        array(*(covar_pop(a, b) for a in values for b in values)),
    ).collect()[0]

    rows = []
    if n_tickers:
        scale = np.array([*maxima, 1.0])
        mean = np.array(means) / scale
        covariance = np.reshape(covariances, (len(scale), -1)) / np.outer(scale, scale)
        regularized_cov = covariance[:-1, :-1] + l2_penalty * np.eye(len(feature_cols))
        weights = np.linalg.solve(regularized_cov, covariance[:-1, -1])
        coefficients = {
            "intercept": mean[-1] - weights @ mean[:-1],
            **dict(zip(feature_cols, weights)),
        }
        rows = [
            (term, coefficient, n_tickers) for term, coefficient in coefficients.items()
        ]
    model_df = create_literal_df(
        output.spark, rows, "term string, coefficient double, n_tickers bigint"
    )
    return output.replace_table("rank_weights", model_df)


def build_style_features(scores: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each score's percentile rank among the tickers that have all three scores."""
    score_dfs = (
        scores[factor].select(TICKER, round_score("score").alias(feature)).dropna()
        for factor, feature in STYLE_FEATURES.items()
    )
    joined_df = materialize(
        reduce(lambda left, right: left.join(right, TICKER), score_dfs)
    )
    long_df = joined_df.unpivot(TICKER, None, "feature", "score")
    ranked = order_rows(long_df, ["score", TICKER], ["feature"]).with_position(
        "place", total="n"
    )
    percentile = (col("place") - 0.5) / col("n")
    feature_exprs = (
        F.max(when(col("feature") == name, percentile)).alias(name)
        for name in STYLE_FEATURES.values()
    )
    return ranked.rows().groupBy(TICKER).agg(*feature_exprs)


def cluster_styles(
    scores: Mapping[str, DataFrame], output: OutputFolder, n_clusters: int = 6
) -> DataFrame:
    """Cluster tickers by k-means on score percentiles. Centroids overwrite ``style_centres``."""
    feature_cols = list(STYLE_FEATURES.values())
    features_df, n_tickers = materialize_and_count(build_style_features(scores))
    if n_tickers <= n_clusters:
        centroids = sorted(features_df.select(*feature_cols).collect())
    else:
        # Seeded initialization depends on partitioning and row order, so make both deterministic.
        n_partitions = n_tickers // _POINTS_PER_PARTITION + 1
        sorted_df = features_df.repartition(n_partitions, TICKER).sortWithinPartitions(
            TICKER
        )
        vectors_df = VectorAssembler(
            inputCols=feature_cols, outputCol="features"
        ).transform(sorted_df)
        model = KMeans(k=n_clusters, seed=0, tol=0.005).fit(vectors_df)
        centroids = sorted(
            centroid.round(12).tolist() for centroid in model.clusterCenters()
        )
    schema = ", ".join(["cluster_no int", *(f"{name} double" for name in feature_cols)])
    centroid_rows = [
        (cluster_no, *centroid) for cluster_no, centroid in enumerate(centroids)
    ]
    output.replace_table(
        "style_centres", create_literal_df(output.spark, centroid_rows, schema)
    )

    distances = array(
        *(
            sqrt(sum((col(c) - x) ** 2 for c, x in zip(feature_cols, centroid)))
            for centroid in centroids
        )
    ).cast("array<double>")
    nearest = array_position("distances", array_min("distances")).cast("int") - 1
    return features_df.withColumn("distances", distances).select(
        *features_df.columns,
        nearest.alias("cluster_no"),
        array_min("distances").alias("distance"),
    )


def fit_revenue_trends(revenue_df: DataFrame, min_years: int = 3) -> DataFrame:
    """Regress log revenue on year for each ticker and forecast its next fiscal year."""
    annual_df = clean_factor_rows(revenue_df, REVENUE).filter(
        (col("revenue") > 0) & col("period").rlike(YEAR_END)
    )
    year = substring("period", 1, 4).cast("int")
    log_revenue = log("revenue")
    slope = regr_slope(log_revenue, year)
    next_year = F.max(year) + 1
    trends_df = annual_df.groupBy(TICKER).agg(
        count("*").alias("n_points"),
        exp(slope).alias("yearly_factor"),
        next_year.alias("forecast_year"),
        exp(avg(log_revenue) + slope * (next_year - avg(year))).alias(
            "forecast_revenue"
        ),
        count_distinct(year).alias("n_years"),
    )
    return trends_df.filter(col("n_years") >= min_years).drop("n_years")
