"""The ranking job: score each factor, rank the scores and combine the ranks."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from marketmill.functions.moments import NullPolicy
from marketmill.functions.numbers import euclidean_norm, round_score, squared_norm
from marketmill.operators.joins import salted_join
from marketmill.operators.ordering import highest_first, order_rows
from marketmill.plans import factors
from marketmill.plans.factors import (
    CASH_FLOW,
    EARNINGS,
    NET_MARGIN,
    RETURN,
    REVENUE,
    TICKER,
    VALUATION,
    VALUATION_RANK,
    GrowthFactor,
)
from marketmill.runtime import run_concurrently, materialize, side_jobs
from marketmill.sources.catalog import conform_to_schema, read_tables
from marketmill.sources.output import OutputFolder


@dataclass(frozen=True)
class RankingSpec:
    """Which factors a ranking uses and how it combines them.

    ``required`` factors rank only the tickers whose scores are positive in all of them. Each
    ``further`` factor ranks every ticker it has a score for. If ``valuation_date`` is set, that
    day's price-to-earnings (P/E) ratios are ranked too. Prices on or before ``start_date`` are
    ignored.
    """

    required: tuple[GrowthFactor, ...]
    further: tuple[GrowthFactor, ...] = ()
    valuation_date: datetime.date | None = None
    start_date: datetime.date | None = None
    norm: Callable[..., Column] = squared_norm

    @property
    def growth_factors(self) -> tuple[GrowthFactor, ...]:
        """All factors except valuation."""
        return self.required + self.further

    @property
    def inputs(self) -> dict[str, GrowthFactor]:
        """Mapping from input table name to the factor that declares its schema."""
        valuation_inputs = (RETURN, EARNINGS) if self.valuation_date else ()
        return {
            factor.table: factor for factor in (*self.growth_factors, *valuation_inputs)
        }

    def read_inputs(self, spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
        """Read the required columns of each input table from ``data_dir``."""
        schemas = {name: factor.schema for name, factor in self.inputs.items()}
        return read_tables(spark, data_dir, self.inputs, schemas)

    def rows_in_range(self, df: DataFrame, factor: GrowthFactor) -> DataFrame:
        """Filter prices by start date before computing growth, so the first row has no return."""
        if self.start_date and not factor.is_fiscal:
            return df.filter(col(factor.time) > self.start_date)
        return df


def two_factor_spec(start_date: datetime.date) -> RankingSpec:
    """Build a Euclidean-norm spec for returns after ``start_date`` and revenue growth."""
    returns = replace(RETURN, nulls=NullPolicy.SKIP, kept_columns=("close",))
    revenue = replace(REVENUE, nulls=NullPolicy.SKIP)
    return RankingSpec((returns, revenue), start_date=start_date, norm=euclidean_norm)


def main_spec(
    valuation_date: datetime.date | None,
    net_margin: bool = False,
    earnings_growth: bool = False,
) -> RankingSpec:
    """Build the spec for returns, revenue, cash flow and valuation, plus two optional factors."""
    optional = {NET_MARGIN: net_margin, EARNINGS: earnings_growth}
    additional = (
        CASH_FLOW,
        *(factor for factor, enabled in optional.items() if enabled),
    )
    return RankingSpec((RETURN, REVENUE), additional, valuation_date)


class RankingJob:
    """Rank tickers according to ``spec``, using the input ``tables`` keyed by name.

    If ``output`` is set, each stage overwrites its table there: ``<factor>_growth``,
    ``<factor>_scores``, ``positive_scores``, ``valuation``, ``<factor>_ranks`` and ``ranking``. No
    stage reads a previous run's output, so reruns are idempotent. Without ``output``, only
    per-ticker results are materialized, in scratch space.

    ``stored_valuation`` supplies precomputed P/E ratios and overrides the valuation date. With
    ``numbered_returns``, the stored returns include each quote's global row number (``idx``) and
    are clustered by date and ticker, which requires a second shuffle of the prices.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        spec: RankingSpec,
        output: OutputFolder | None = None,
        stored_valuation: DataFrame | None = None,
        numbered_returns: bool = False,
    ):
        if stored_valuation is not None:
            spec = replace(spec, valuation_date=None)
            schema = f"{TICKER} string, {VALUATION} double"
            stored_valuation = conform_to_schema(
                stored_valuation, schema, "stored valuation"
            )
        self.spec = spec
        self.inputs = {
            name: factors.validate_factor_input(tables[name], f)
            for name, f in spec.inputs.items()
        }
        self._spark = next(iter(self.inputs.values())).sparkSession
        self._output = output
        self._stored_valuation = stored_valuation
        self._numbered_returns = numbered_returns

    @property
    def rank_columns(self) -> dict[str, str]:
        """Mapping from factor name to its rank column in the result."""
        columns = {
            factor.name: factor.rank_column for factor in self.spec.growth_factors
        }
        has_valuation = self.spec.valuation_date or self._stored_valuation is not None
        return columns | {VALUATION: VALUATION_RANK} if has_valuation else columns

    def run(self, lagged_prices_df: DataFrame | None = None) -> DataFrame:
        """Run all stages and return the tickers ranked in every factor, with their ``norm_rank``.

        Lower is better. Ranks are not renumbered after tickers are dropped, and a ticker with
        multiple P/E ratios has one row per ratio.

        To avoid sorting the price history again, pass already stored, date-filtered prices with
        their lagged values as ``lagged_prices_df``; see
        :func:`~marketmill.plans.factors.with_previous_value`.
        """
        with side_jobs(self._spark) as submit:
            ranks_df = self._rank(self._scores(submit, lagged_prices_df))
            submit(self._store_rank_tables, ranks_df)
            return self._combine(ranks_df)

    def score(self) -> dict[str, DataFrame]:
        """Run only the scoring stage and return the scores or P/E ratios by factor name."""
        with side_jobs(self._spark) as submit:
            return self._scores(submit)

    def rank(self) -> DataFrame:
        """Score and rank each factor. Return all ranks: ``factor``, ``idx``, ticker, ``score``."""
        ranks_df = self._rank(self.score())
        self._store_rank_tables(ranks_df)
        return ranks_df

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        return self._output.replace_table(name, df) if self._output else materialize(df)

    def _scores(
        self, submit: Callable, lagged_df: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        """Score all factors. ``submit`` runs writes that no later stage reads in the background."""
        stages = {
            f.name: partial(self._score, f, submit, lagged_df)
            for f in self.spec.growth_factors
        }
        if VALUATION in self.rank_columns:
            stages[VALUATION] = self._value
        return dict(zip(stages, run_concurrently(self._spark, *stages.values())))

    def _score(
        self, factor: GrowthFactor, submit: Callable, lagged_df: DataFrame | None
    ) -> DataFrame:
        name = f"{factor.name}_growth"
        is_numbered = self._numbered_returns and not factor.is_fiscal
        if lagged_df is None or factor.is_fiscal:
            series_df = self.spec.rows_in_range(self.inputs[factor.table], factor)
            growth_df = factors.compute_series_growth(series_df, factor, is_numbered)
        else:
            growth_df = factors.compute_growth_from_lagged(lagged_df, factor)
        if self._output and is_numbered:
            # Compute scores from this copy, which is still clustered by ticker.
            growth_df = materialize(growth_df)
            submit(
                self._output.replace_table,
                name,
                growth_df,
                [factor.time, TICKER, "idx"],
            )
        elif self._output:
            growth_df = self._keep(name, growth_df)
        return self._keep(f"{factor.name}_scores", factors.scores(growth_df, factor))

    def _value(self) -> DataFrame:
        if self._stored_valuation is not None:
            return self._stored_valuation
        prices_df = self.inputs[RETURN.table]
        earnings_df = self.inputs[EARNINGS.table]
        ratios_df = factors.price_to_earnings(
            prices_df, earnings_df, self.spec.valuation_date
        )
        return self._keep("valuation", ratios_df)

    def _rank(self, scores: Mapping[str, DataFrame]) -> DataFrame:
        required = {factor.name: scores[factor.name] for factor in self.spec.required}
        additional = {factor.name: scores[factor.name] for factor in self.spec.further}
        positive_df = self._keep("positive_scores", positive_scores(required))
        return materialize(
            rank_by_factor(
                build_rank_entries(positive_df, additional, scores.get(VALUATION))
            )
        )

    def _store_rank_tables(self, ranks_df: DataFrame) -> None:
        if self._output:
            self._output.replace_tables(
                {
                    f"{name}_ranks": _filter_factor_ranks(ranks_df, name)
                    for name in self.rank_columns
                }
            )

    def _combine(self, ranks_df: DataFrame) -> DataFrame:
        columns = {
            factor.name: factor.rank_column for factor in self.spec.growth_factors
        }
        df = pivot_best_ranks(ranks_df, columns).dropna()
        if VALUATION in self.rank_columns:
            pe_ranks_df = _filter_factor_ranks(ranks_df, VALUATION).select(
                TICKER, col("idx").alias(VALUATION_RANK)
            )
            df = salted_join(pe_ranks_df, df, TICKER)
        rank_cols = [col(column) for column in self.rank_columns.values()]
        df = df.select(
            TICKER, *rank_cols, self.spec.norm(*rank_cols).alias("norm_rank")
        )
        if self._output:
            return self._output.replace_table(
                "ranking", df, cluster_by=["norm_rank", TICKER]
            )
        return df


def _filter_factor_ranks(ranks_df: DataFrame, factor: str) -> DataFrame:
    return ranks_df.filter(col("factor") == factor).drop("factor")


def positive_scores(
    scores: Mapping[str, DataFrame], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the tickers whose rounded scores are all positive, with one column per factor."""
    join_keys = [*group_cols, TICKER]
    positive_dfs = (
        df.select(*join_keys, round_score("score").alias(name)).filter(col(name) > 0)
        for name, df in scores.items()
    )
    return reduce(lambda left, right: left.join(right, join_keys), positive_dfs)


def build_rank_entries(
    positive_df: DataFrame,
    additional_scores: Mapping[str, DataFrame],
    valuation_df: DataFrame | None,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Union all scores to be ranked in long format: ticker, ``factor`` and ``score``."""
    keys = [*group_cols, TICKER]
    dfs = [positive_df.unpivot(keys, None, "factor", "score")]
    dfs += [
        df.select(*keys, lit(name), round_score("score"))
        for name, df in additional_scores.items()
    ]
    if valuation_df is not None:
        dfs.append(valuation_df.select(*keys, lit(VALUATION), VALUATION))
    return reduce(DataFrame.union, dfs)


def rank_by_factor(scores_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based rank ``idx`` per factor: best first, nulls last, ties broken by ticker."""
    sort_key = when(col("factor") == VALUATION, -col("score")).otherwise(col("score"))
    ordered = order_rows(
        scores_df.withColumn("merit", sort_key),
        [*highest_first("merit"), TICKER],
        [*group_cols, "factor"],
    )
    return (
        ordered.with_position("idx")
        .rows()
        .select(*group_cols, "factor", "idx", TICKER, "score")
    )


def pivot_best_ranks(
    ranks_df: DataFrame, columns: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Pivot to one row per ticker with its best rank per factor, using the given column names."""
    best_ranks = (
        F.min(when(col("factor") == factor, col("idx"))).alias(column)
        for factor, column in columns.items()
    )
    return (
        ranks_df.filter(col("factor").isin(*columns))
        .groupBy(*group_cols, TICKER)
        .agg(*best_ranks)
    )


def select_best_row_per_ticker(ranking_df: DataFrame) -> DataFrame:
    """Return each ticker's best row. Its rows differ only in valuation rank and ``norm_rank``."""
    return ranking_df.groupBy(TICKER).agg(
        *(F.min(c).alias(c) for c in ranking_df.columns[1:])
    )
