"""Clean ranking inputs of data quality issues that the ranking job does not handle.

Without cleaning, a duplicate row counts as zero growth, a correction counts as a separate return,
and a single bad tick can dominate a ticker's score.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull

from marketmill.plans.factors import (
    TICKER,
    TRAILING_PERIOD,
    YEAR_END,
    GrowthFactor,
    clean_factor_rows,
)
from marketmill.plans.prices.analysis import flag_spikes
from marketmill.plans.prices.quotes import get_latest_quotes
from marketmill.plans.ranking.job import RankingSpec
from marketmill.runtime import run_concurrently, materialize


def clean_prices(prices: DataFrame) -> DataFrame:
    """Keep the latest quote per ticker and date, then drop non-positive prices and spikes."""
    positive_quotes = get_latest_quotes(prices).filter("close > 0 AND adj_close > 0")
    return (
        flag_spikes(positive_quotes).filter(isnull("direction")).select(*prices.columns)
    )


def clean_fiscal_values(df: DataFrame, factor: GrowthFactor) -> DataFrame:
    """Drop malformed periods and null values, then deduplicate by ticker and period.

    Restatements have no timestamp, so the maximum value is kept when a period has several.
    """
    period = col("period")
    is_valid_period = period.rlike(YEAR_END) | (period == TRAILING_PERIOD)
    valid_rows = clean_factor_rows(df, factor).filter(
        is_valid_period & isnotnull(factor.value)
    )
    return valid_rows.groupBy(TICKER, "period").agg(
        F.max(factor.value).alias(factor.value)
    )


def clean_inputs(
    tables: Mapping[str, DataFrame], spec: RankingSpec
) -> dict[str, DataFrame]:
    """Materialize cleaned ranking inputs in temporary storage. Prices must have ``loaded_at``."""

    def clean_table(factor: GrowthFactor) -> DataFrame:
        df = tables[factor.table]
        cleaned = (
            clean_fiscal_values(df, factor) if factor.is_fiscal else clean_prices(df)
        )
        return materialize(cleaned)

    spark = next(iter(tables.values())).sparkSession
    results = run_concurrently(
        spark, *(partial(clean_table, f) for f in spec.inputs.values())
    )
    return dict(zip(spec.inputs, results))
