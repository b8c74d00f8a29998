"""Walk-forward search for the factors and weights of the ranking.

Each candidate weighting selects a portfolio at every month end using point-in-time data, and is
evaluated on that portfolio's return over the next month. Each month then uses the candidate with
the best mean return over prior months, so the reported returns are out of sample.
"""

from __future__ import annotations

import datetime
import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    desc,
    get,
    greatest,
    isnotnull,
    last_day,
    posexplode,
    when,
)

from marketmill.functions.arrays import constant_array
from marketmill.functions.numbers import round_score
from marketmill.operators.latest import get_latest_records
from marketmill.plans.factors import (
    EARNINGS,
    FISCAL_FACTORS,
    RETURN,
    TICKER,
    VALUATION,
    clean_factor_rows,
)
from marketmill.plans.prices.analysis import compute_valuation_history
from marketmill.plans.prices.quotes import QUOTE_PRECEDENCE
from marketmill.plans.ranking import history, job
from marketmill.plans.ranking.history import AS_OF
from marketmill.runtime import (
    run_concurrently,
    create_literal_df,
    materialize,
    get_shuffle_partitions,
)
from marketmill.sources.output import OutputFolder

FACTORS = (RETURN.name, *(factor.name for factor in FISCAL_FACTORS), VALUATION)
WEIGHTS = tuple(f"{name}_weight" for name in FACTORS)
FOUR_FACTOR_WEIGHTS = (1.0, 1.0, 1.0, 0.0, 0.0, 1.0)


def default_candidates() -> list[tuple[float, ...]]:
    """Return equal weights for each non-empty factor subset, plus variants that double one rank."""
    candidates = [FOUR_FACTOR_WEIGHTS]
    for mask in itertools.product((0.0, 1.0), repeat=len(FACTORS)):
        active_indices = [index for index, weight in enumerate(mask) if weight]
        if active_indices:
            candidates.append(mask)
        if len(active_indices) > 1:
            candidates += [
                (*mask[:index], 4.0, *mask[index + 1 :]) for index in active_indices
            ]
    return list(dict.fromkeys(candidates))


def compute_six_factor_ranks(
    tables: Mapping[str, DataFrame], month_ends: Sequence[datetime.date]
) -> DataFrame:
    """Compute the six factor ranks per month end, keeping only tickers that have all six.

    Trailing earnings are undated, so valuation uses the last completed fiscal year.
    """
    quotes_df = clean_factor_rows(tables[RETURN.table], RETURN).withColumn(
        AS_OF, last_day("eod_date")
    )
    quotes_df = quotes_df.filter((col("close") > 0) & col(AS_OF).isin(*month_ends))
    closes_df = materialize(
        get_latest_records(quotes_df, [TICKER, AS_OF], ["eod_date", *QUOTE_PRECEDENCE])
    )
    valuations_df = compute_valuation_history(closes_df, tables[EARNINGS.table]).filter(
        isnotnull(VALUATION)
    )
    valuations_df = valuations_df.withColumn(AS_OF, last_day("eod_date"))
    spec = job.main_spec(None, net_margin=True, earnings_growth=True)
    ranks_df = history.compute_ranks_as_of(tables, spec, month_ends, valuations_df)
    return job.pivot_best_ranks(ranks_df, dict(zip(FACTORS, FACTORS)), [AS_OF]).dropna()


def run_trials(
    ranks_df: DataFrame,
    forward_returns_df: DataFrame,
    candidates: Sequence[Sequence[float]],
    size: int,
) -> DataFrame:
    """Compute the mean next-month return of the top ``size`` tickers per month and candidate."""
    weights = constant_array(candidates, "array<double>")
    squared_ranks = (col(name).cast("double") * col(name) for name in FACTORS)
    norm = sum(
        get("weights", index) * square for index, square in enumerate(squared_ranks)
    )
    # If a full portfolio has no rank worse than r, no selected norm can exceed total_weight * r^2.
    # This bound prunes most tickers before the sort, at the cost of one broadcast row per month.
    minimax_df = _top_n_per_group(ranks_df, size, [AS_OF], greatest(*FACTORS))
    bounds_df = minimax_df.groupBy(AS_OF).agg(
        (F.max(greatest(*FACTORS)) + 1.0).alias("r")
    )
    total_weight = sum(get("weights", index) for index in range(len(FACTORS)))
    scored_df = (
        ranks_df.join(forward_returns_df, [AS_OF, TICKER], "left")
        .join(broadcast(bounds_df), AS_OF)
        .repartition(get_shuffle_partitions(ranks_df.sparkSession), TICKER)
        .select("*", posexplode(weights).alias("candidate", "weights"))
        .filter(norm <= total_weight * col("r") * col("r"))
        .select("candidate", AS_OF, TICKER, norm.alias("norm"), "forward_return")
    )
    portfolios_df = _top_n_per_group(scored_df, size, ["candidate", AS_OF], col("norm"))
    return portfolios_df.groupBy("candidate", AS_OF).agg(
        count("forward_return").alias("n_priced"),
        round_score(avg("forward_return")).alias("test_return"),
    )


def _top_n_per_group(
    df: DataFrame, size: int, group_cols: Sequence[str], sort_key: Column
) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so the groups stay small.
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(sort_key, TICKER)
    )
    return df.withColumn("place", row_number).filter(col("place") <= size)


def walk_forward(trials_df: DataFrame, min_months: int) -> DataFrame:
    """For each month, select the candidate trial with the best mean return over prior months.

    ``baseline_return`` is that month's return under the first candidate, which also wins ties.
    """
    training_window = Window.partitionBy("candidate").orderBy(AS_OF)
    training_window = training_window.rowsBetween(Window.unboundedPreceding, -1)
    month_window = Window.partitionBy(AS_OF)
    baseline = F.max(when(col("candidate") == 0, col("test_return")))
    metrics_df = trials_df.withColumns(
        {
            "n_training_months": count("test_return").over(training_window),
            "training_return": round_score(avg("test_return").over(training_window)),
            "baseline_return": baseline.over(month_window),
        }
    ).filter(col("n_training_months") >= min_months)
    row_number = F.row_number().over(
        month_window.orderBy(desc("training_return"), "candidate")
    )
    return (
        metrics_df.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )


def search_weights(
    tables: Mapping[str, DataFrame],
    month_ends: Sequence[datetime.date],
    output: OutputFolder,
    candidates: Sequence[Sequence[float]] | None = None,
    portfolio_size: int = 20,
    min_months: int = 3,
) -> DataFrame:
    """Return the weights selected for each month end, with their training and test returns.

    The last row is the current recommendation; its ``test_return`` is null until the month is over.
    Overwrites ``weight_trials`` with the results for every candidate and month.
    """
    candidates = candidates or default_candidates()
    ranks_df, forward_returns_df = run_concurrently(
        output.spark,
        lambda: materialize(compute_six_factor_ranks(tables, month_ends)),
        lambda: materialize(history.compute_forward_returns(tables[RETURN.table])),
    )
    schema = ", ".join(["candidate int", *(f"{name} double" for name in WEIGHTS)])
    weights_df = create_literal_df(
        output.spark, [(i, *c) for i, c in enumerate(candidates)], schema
    )
    trials_df = run_trials(
        ranks_df, forward_returns_df, candidates, portfolio_size
    ).join(weights_df, "candidate")
    selected_df = walk_forward(
        output.replace_table("weight_trials", trials_df), min_months
    )
    metric_cols = (
        "n_training_months",
        "training_return",
        "n_priced",
        "test_return",
        "baseline_return",
    )
    return selected_df.select(AS_OF, *WEIGHTS, *metric_cols)
