"""Co-movement of daily returns across tickers: highly correlated pairs and principal components."""

from __future__ import annotations

import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    transform,
    zeroifnull,
)

from marketmill.functions.numbers import finite
from marketmill.operators.vectors import truncated_svd, find_similar_pairs
from marketmill.plans.factors import TICKER
from marketmill.plans.prices.quotes import (
    calendar_index,
    compute_daily_returns,
    collect_trading_calendar,
)
from marketmill.runtime import create_literal_df, materialize


def build_return_vectors(
    prices: DataFrame, value_col: Column
) -> tuple[DataFrame, list[datetime.date]]:
    """Return one sparse vector of ``value_col`` per ticker, and the dates that the indexes map to."""
    daily_values = collect_list(struct("eod_date", value_col.alias("entry"))).alias(
        "days"
    )
    series = materialize(
        compute_daily_returns(prices).groupBy(TICKER).agg(daily_values)
    )
    calendar = collect_trading_calendar(
        series.select(explode("days.eod_date").alias("eod_date"))
    )
    indexes = transform("days.eod_date", lambda day: calendar_index(calendar, day))
    vectors = series.select(
        TICKER, indexes.alias("indexes"), col("days.entry").alias("values")
    )
    return vectors, calendar


def find_correlated_pairs(
    prices: DataFrame, min_cosine: float = 0.9, min_returns: int = 60
) -> DataFrame:
    """Find ticker pairs with highly similar daily returns, with their exact cosine similarity."""
    vectors, calendar = build_return_vectors(
        prices, zeroifnull(finite(col("day_change")))
    )
    is_eligible = (size("values") >= min_returns) & exists(
        "values", lambda value: value != 0
    )
    pairs = find_similar_pairs(
        vectors.filter(is_eligible), TICKER, len(calendar), min_cosine
    )
    return pairs.toDF("ticker_a", "ticker_b", "similarity")


def compute_principal_components(
    prices: DataFrame, n_components: int = 3, max_abs_return: float = 0.25
) -> DataFrame:
    """Compute the leading right singular vectors of the ticker-by-date return matrix.

    Returns are clipped to +/- ``max_abs_return`` so that a bad tick does not become a component.
    """
    clipped_return = greatest(
        least("day_change", lit(max_abs_return)), lit(-max_abs_return)
    )
    vectors, calendar = build_return_vectors(prices, clipped_return)
    eigenvalues, eigenvectors = truncated_svd(vectors, len(calendar), n_components)
    squared_norm = aggregate("values", lit(0.0), lambda acc, x: acc + x * x)
    sum_of_squares = vectors.agg(zeroifnull(F.sum(squared_norm))).first()[0]
    tolerance = sum_of_squares * len(calendar) * np.finfo(float).eps

    rows = []
    for component, (eigenvalue, eigenvector) in enumerate(
        zip(eigenvalues, eigenvectors), 1
    ):
        if eigenvalue > tolerance:
            loadings = eigenvector if eigenvector.sum() >= 0 else -eigenvector
            explained_share = eigenvalue / sum_of_squares
            rows += [
                (component, day, loading, explained_share)
                for day, loading in zip(calendar, loadings)
            ]
    schema = "component int, eod_date date, loading double, explained_share double"
    return create_literal_df(prices.sparkSession, rows, schema)
