"""Ranking factors: transform raw time series into one score per ticker.

All growth factors share one computation with different settings: sort each ticker's series, compute
growth relative to the previous row, and divide the mean growth by its standard deviation.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnotnull, isnull, lag, row_number, when

from marketmill.functions.moments import NullPolicy, sharpe, summarize
from marketmill.functions.numbers import finite, relative_change
from marketmill.operators.hot_keys import find_hot_keys
from marketmill.operators.joins import salted_join
from marketmill.operators.ordering import lowest_first, order_rows
from marketmill.runtime import materialize
from marketmill.sources.catalog import conform_to_schema, rename_columns_by_position

TICKER = "ticker_symbol"
TRAILING_PERIOD = "TTM"
YEAR_END = r"\A[0-9]{4}-[0-9]{2}\z"
PRICE_SCHEMA = "eod_date date, ticker_symbol string, close double, adj_close double"


@dataclass(frozen=True)
class GrowthFactor:
    """Configuration for scoring a time series. The defaults suit an annual fiscal metric.

    ``kept_columns`` lists additional input columns to pass through to the growth rows. Set
    ``has_repeats`` to False if the input is unique by ticker and time: each series is then bounded
    by the number of calendar periods and does not need to be split across partitions.
    """

    name: str
    table: str
    value: str
    rank_column: str
    time: str = "period"
    needs_positive_base: bool = True
    scores_trailing_period: bool = False
    min_rows: int = 2
    nulls: NullPolicy = NullPolicy.SKIP
    kept_columns: tuple[str, ...] = ()
    has_repeats: bool = True

    @property
    def is_fiscal(self) -> bool:
        """Whether the series is indexed by fiscal period rather than trading day."""
        return self.time == "period"

    @property
    def schema(self) -> str:
        """The required input schema, as a DDL string."""
        fiscal_schema = f"{TICKER} string, period string, {self.value} double"
        return fiscal_schema if self.is_fiscal else PRICE_SCHEMA


RETURN = GrowthFactor(
    "return",
    "eod_prices",
    "adj_close",
    "sharpe_ratio_rank",
    time="eod_date",
    needs_positive_base=False,
    min_rows=1,
    nulls=NullPolicy.ZERO,
)
REVENUE = GrowthFactor(
    "revenue",
    "fiscal_revenue",
    "revenue",
    "sharpe_revg_rank",
    scores_trailing_period=True,
    min_rows=1,
    nulls=NullPolicy.SCALE,
)
CASH_FLOW = GrowthFactor(
    "free_cash_flow", "fiscal_fcf", "free_cash_flow", "sharpe_fcfg_rank"
)
NET_MARGIN = GrowthFactor(
    "net_margin", "fiscal_net_margin", "net_margin", "sharpe_nmg_rank"
)
EARNINGS = GrowthFactor("diluted_eps", "fiscal_eps", "diluted_eps", "sharpe_depsg_rank")
FISCAL_FACTORS = (REVENUE, CASH_FLOW, NET_MARGIN, EARNINGS)

VALUATION = "price_to_deps"
VALUATION_RANK = "price_to_deps_rank"


def validate_factor_input(df: DataFrame, factor: GrowthFactor) -> DataFrame:
    """Validate a factor's input against its schema and return the declared columns.

    A three-column fiscal table with different names is mapped by position to ticker, period, value.
    """
    renamed_df = (
        rename_columns_by_position(df, factor.schema) if factor.is_fiscal else df
    )
    return conform_to_schema(renamed_df, factor.schema, factor.table)


def clean_factor_rows(df: DataFrame, factor: GrowthFactor) -> DataFrame:
    """Drop rows with a null ticker or time, and replace non-finite doubles with null."""
    finite_columns = {
        name: finite(col(name)) for name, dtype in df.dtypes if dtype == "double"
    }
    return df.filter(isnotnull(TICKER) & isnotnull(factor.time)).withColumns(
        finite_columns
    )


def with_previous_value(
    df: DataFrame,
    factor: GrowthFactor,
    numbered: bool = False,
    task_column: str | None = None,
) -> DataFrame:
    """Add ``base``, the lagged value per ticker, and ``is_first``, flagging its first row.

    The lag ignores gaps in time and includes duplicates: rows with the same time are ordered by
    value. ``numbered`` adds ``idx``, a global row number. For ``task_column``, see
    :meth:`~marketmill.operators.ordering.OrderedRows.rows`.
    """
    clean_df = clean_factor_rows(df, factor)
    tiebreakers = [
        c for c in clean_df.columns if c not in (TICKER, factor.time, factor.value)
    ]
    sort_keys = [factor.time, *lowest_first(factor.value), *tiebreakers]
    if not (factor.has_repeats or numbered or task_column):
        return _lag_short_series(clean_df, factor)
    if (
        numbered
        and not task_column
        and not (factor.has_repeats and find_hot_keys(clean_df, [TICKER]))
    ):
        return _number_short_series(clean_df, sort_keys, factor.value)
    if numbered:
        ordered_rows = order_rows(clean_df, [TICKER, *sort_keys]).with_position("idx")
    else:
        ordered_rows = order_rows(clean_df, sort_keys, within=[TICKER])
    lagged_df = ordered_rows.with_previous("previous", TICKER, factor.value).rows(
        task_column
    )
    is_same_ticker = col(f"previous.{TICKER}").eqNullSafe(col(TICKER))
    base = when(is_same_ticker, col(f"previous.{factor.value}"))
    return lagged_df.withColumns({"is_first": ~is_same_ticker, "base": base}).drop(
        "previous"
    )


def _lag_short_series(df: DataFrame, factor: GrowthFactor) -> DataFrame:
    """Lag over a per-ticker window. Input already partitioned and sorted needs no shuffle or sort."""
    window = Window.partitionBy(TICKER).orderBy(factor.time)
    is_first = isnull(lag(factor.time).over(window))
    return df.withColumns(
        {"is_first": is_first, "base": lag(factor.value).over(window)}
    )


def _number_short_series(
    df: DataFrame, sort_keys: list[Column | str], value_column: str
) -> DataFrame:
    """Add lagged values and global row numbers, using a cumulative offset per ticker.

    No series needs splitting, so the slice lookup runs once per ticker rather than once per row.
    """
    counts_df = materialize(df.groupBy(TICKER).count())
    cumulative_df = (
        order_rows(counts_df, [TICKER]).with_running_sum("end", col("count")).rows()
    )
    offsets_df = materialize(
        cumulative_df.select(TICKER, (col("end") - col("count")).alias("_n_before"))
    )
    window = Window.partitionBy(TICKER).orderBy(*sort_keys)
    window_columns = {
        "_row_no": row_number().over(window),
        "base": lag(value_column).over(window),
    }
    lagged_df = df.withColumns(window_columns).join(offsets_df, TICKER)
    row_no = col("_row_no")
    idx = col("_n_before") + row_no
    return lagged_df.select(
        *df.columns, idx.alias("idx"), (row_no == 1).alias("is_first"), "base"
    )


def growth(df: DataFrame, factor: GrowthFactor, numbered: bool = False) -> DataFrame:
    """Add ``growth`` relative to the ticker's previous row, and drop each ticker's first row.

    The lag is computed before rows with a non-positive base are filtered out, so 100, -5, 50 yields
    a single growth value of -1.05.
    """
    return compute_growth_from_lagged(with_previous_value(df, factor, numbered), factor)


def compute_growth_from_lagged(lagged_df: DataFrame, factor: GrowthFactor) -> DataFrame:
    """Compute :func:`growth` from the output of :func:`with_previous_value`."""
    is_eligible = col("base") > 0 if factor.needs_positive_base else ~col("is_first")
    growth_rate = relative_change(col(factor.value), col("base"))
    return (
        lagged_df.filter(is_eligible)
        .withColumn("growth", growth_rate)
        .drop("is_first", "base")
    )


def compute_series_growth(
    df: DataFrame, factor: GrowthFactor, numbered: bool = False
) -> DataFrame:
    """Validate the input, select its series and pass-through columns, and compute :func:`growth`."""
    columns = (TICKER, factor.time, factor.value, *factor.kept_columns)
    return growth(validate_factor_input(df, factor).select(*columns), factor, numbered)


def summarize_ticker_growth(growth_df: DataFrame, factor: GrowthFactor) -> DataFrame:
    """Aggregate growth statistics for each ticker with at least ``factor.min_rows`` rows."""
    if factor.is_fiscal and not factor.scores_trailing_period:
        growth_df = growth_df.filter(col("period") != TRAILING_PERIOD)
    stats_df = growth_df.groupBy(TICKER).agg(*summarize("growth"))
    return stats_df.filter(col("n_rows") >= factor.min_rows)


def scores(growth_df: DataFrame, factor: GrowthFactor) -> DataFrame:
    """Return ``n_rows``, ``avg_growth`` and ``score`` for each ticker."""
    return summarize_ticker_growth(growth_df, factor).select(
        TICKER,
        "n_rows",
        col("mean").alias("avg_growth"),
        sharpe(factor.nulls).alias("score"),
    )


def return_scores(prices_df: DataFrame) -> DataFrame:
    """Compute each ticker's mean return and Sharpe ratios with nulls zero-filled and skipped."""
    returns_df = growth(prices_df.select(TICKER, RETURN.time, RETURN.value), RETURN)
    return summarize_ticker_growth(returns_df, RETURN).select(
        TICKER,
        "n_rows",
        col("n_values").alias("n_returns"),
        col("mean").alias("avg_return"),
        sharpe(NullPolicy.ZERO).alias("sharpe_ratio"),
        sharpe(NullPolicy.SKIP).alias("sharpe_skip_nulls"),
    )


def trailing_earnings(earnings_df: DataFrame) -> DataFrame:
    """Return the finite trailing-twelve-month (TTM) earnings per share, including duplicates."""
    ttm_df = clean_factor_rows(earnings_df, EARNINGS).filter(
        col("period") == TRAILING_PERIOD
    )
    return ttm_df.filter(isnotnull("diluted_eps")).select(TICKER, "diluted_eps")


def price_to_earnings(
    prices_df: DataFrame, earnings_df: DataFrame, price_date: datetime.date
) -> DataFrame:
    """Divide the close on exactly ``price_date`` by positive TTM EPS, for each joined row pair."""
    close_df = clean_factor_rows(
        prices_df.filter(col("eod_date") == price_date), RETURN
    ).select(TICKER, "close")
    positive_eps_df = trailing_earnings(earnings_df).filter(col("diluted_eps") > 0)
    pe_ratio = col("close") / col("diluted_eps")
    return salted_join(close_df, positive_eps_df, TICKER).select(
        TICKER, pe_ratio.alias(VALUATION)
    )
