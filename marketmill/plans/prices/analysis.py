"""Price history analysis: rolling windows, resampling, historical valuation and data quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    replace,
    sort_array,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from marketmill.functions.moments import MIN_STDDEV, sharpe, summarize
from marketmill.functions.numbers import relative_change, round_score
from marketmill.operators.clipping import clip_outliers
from marketmill.operators.joins import salted_join
from marketmill.operators.latest import get_latest_by_series
from marketmill.operators.trailing import aggregate_trailing_days
from marketmill.plans import factors
from marketmill.plans.factors import (
    EARNINGS,
    RETURN,
    TICKER,
    YEAR_END,
    clean_factor_rows,
)
from marketmill.plans.prices import quotes
from marketmill.plans.prices.quotes import QUOTE_KEY, by_day, month_start
from marketmill.runtime import materialize
from marketmill.sources.merged import month_partition
from marketmill.sources.output import OutputFolder
from marketmill.sources.series import SeriesTable

MIN_SPIKE_RATIO = 3.0


def get_returns_table(output: OutputFolder) -> SeriesTable:
    """Return the ``returns`` table, which supports reads by ticker and by date."""
    schema = f"idx bigint, eod_date date, {TICKER} string, adj_close double, day_change double"
    return SeriesTable(output, "returns", schema, TICKER, "eod_date")


def numbered_prices(output: OutputFolder) -> DataFrame:
    """Read the quotes written by :func:`write_daily_returns`, including ``is_first`` and ``base``."""
    return output.read_table("numbered_prices")


def write_daily_returns(prices: DataFrame, output: OutputFolder) -> DataFrame:
    """Number all quotes by ticker and date, and compute each one's return from the previous quote.

    Overwrites ``numbered_prices`` and the ``returns`` table (see :func:`get_returns_table`).
    """
    series = factors.validate_factor_input(prices, RETURN).drop("close")
    with_previous = factors.with_previous_value(series, RETURN, numbered=True)
    columns = ["idx", "eod_date", TICKER, "adj_close"]
    numbered = output.replace_table(
        "numbered_prices", with_previous.select(*columns, "is_first", "base")
    )
    change = relative_change(col("adj_close"), col("base")).alias("day_change")
    returns = numbered.filter(~col("is_first")).select(*columns, change)
    return get_returns_table(output).replace(returns)


def compute_rolling_scores(
    prices: DataFrame, window_days: int = 90, min_returns: int = 20
) -> DataFrame:
    """Compute mean return and Sharpe ratio over the trailing ``window_days`` per ticker and date.

    Returns are pre-aggregated by day, so the window slides over days rather than individual quotes.
    """
    series = prices.select(*QUOTE_KEY, "adj_close")
    with_previous = factors.with_previous_value(series, RETURN, task_column="task")
    change = relative_change(col("adj_close"), col("base"))
    daily_stats = with_previous.groupBy(*QUOTE_KEY, "task").agg(*summarize(change))
    has_min_returns = col("n_values") >= min_returns
    return aggregate_trailing_days(daily_stats, *QUOTE_KEY, window_days).select(
        *QUOTE_KEY,
        col("n_values").alias("n_returns"),
        when(has_min_returns, col("mean")).alias("avg_return"),
        when(has_min_returns, sharpe()).alias("sharpe_ratio"),
    )


def compute_monthly_returns(prices: DataFrame) -> DataFrame:
    """Return month-end prices with the change from the ticker's previous month that has a price."""
    previous_close = lag("adj_close").over(
        Window.partitionBy(TICKER).orderBy("month_start")
    )
    change = relative_change(col("adj_close"), previous_close)
    return quotes.get_month_end_prices(prices).withColumn("month_change", change)


def compute_valuation_history(prices: DataFrame, earnings: DataFrame) -> DataFrame:
    """Compute each quote's P/E ratio using the last fiscal year that ended before its month.

    This is an as-of join: a fiscal year applies until the next one ends, so a quote matches at most one.
    """
    valid_earnings = (
        clean_factor_rows(earnings, EARNINGS)
        .dropna()
        .filter(col("period").rlike(YEAR_END))
    )
    end_month = replace("period", lit("-")).cast("int")
    next_end_month = lead(end_month).over(Window.partitionBy(TICKER).orderBy("period"))
    fiscal_years = (
        valid_earnings.groupBy(TICKER, "period")
        .agg(F.max("diluted_eps").alias("diluted_eps"))
        .withColumns({"ended": end_month, "next_ended": next_end_month})
    )

    closes = clean_factor_rows(prices.select(*QUOTE_KEY, "close"), RETURN)
    closes = closes.withColumn("month", month_partition("eod_date"))
    as_of_condition = expr(
        "ended < month AND (next_ended IS NULL OR month <= next_ended)"
    )
    with_earnings = salted_join(closes, fiscal_years, TICKER, "left", as_of_condition)
    positive_eps = when(col("diluted_eps") > 0, col("diluted_eps"))
    pe_ratio = (col("close") / positive_eps).alias(factors.VALUATION)
    return with_earnings.select(*QUOTE_KEY, "close", "period", "diluted_eps", pe_ratio)


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps of one or more trading days between each ticker's consecutive valid prices."""
    clean_prices = clean_factor_rows(prices, RETURN)
    day_no = quotes.calendar_index(quotes.collect_trading_calendar(clean_prices))
    priced_days = get_latest_by_series(
        clean_prices.filter(isnotnull("adj_close")).select(*QUOTE_KEY), *QUOTE_KEY
    )
    intervals = priced_days.withColumn("day_no", day_no).select(
        TICKER,
        lag("eod_date").over(by_day()).alias("before_date"),
        col("eod_date").alias("after_date"),
        (col("day_no") - lag("day_no").over(by_day()) - 1).alias("n_missing_days"),
    )
    return intervals.filter(col("n_missing_days") > 0)


def find_adjustment_events(prices: DataFrame, min_ratio: float = 1.25) -> DataFrame:
    """Find days when the adjustment factor (adjusted close / close) jumps, as in a stock split."""
    latest_quotes = quotes.get_latest_quotes(prices).filter(
        (col("close") > 0) & (col("adj_close") > 0)
    )
    adj_factor = col("adj_close") / col("close")
    factor_changes = latest_quotes.select(
        *QUOTE_KEY,
        lag("eod_date").over(by_day()).alias("previous_date"),
        try_divide(adj_factor, lag(adj_factor).over(by_day())).alias("factor_ratio"),
    ).withColumn("factor_ratio", round_score("factor_ratio"))
    ratio = col("factor_ratio")
    return factor_changes.filter((ratio >= min_ratio) | (ratio <= 1 / min_ratio))


def flag_spikes(
    daily_prices: DataFrame, min_ratio: float = MIN_SPIKE_RATIO
) -> DataFrame:
    """Add ``price_before``, ``price_after`` and spike ``direction``, given one quote per ticker and day.

    A spike is above or below both adjacent prices by a factor of at least ``min_ratio``. A move that
    reverts the next day is almost always a bad tick, and one can dominate a ticker's return score.
    """
    price = col("adj_close")
    adjacent_columns = ["price_before", "price_after"]
    adjacent_prices = (lag(price).over(by_day()), lead(price).over(by_day()))
    direction = (
        when(isnull("price_before") | isnull("price_after"), None)
        .when(price >= min_ratio * greatest(*adjacent_columns), "up")
        .when(price * min_ratio <= least(*adjacent_columns), "down")
    )
    return daily_prices.withColumns(
        dict(zip(adjacent_columns, adjacent_prices))
    ).withColumn("direction", direction)


def find_price_spikes(
    prices: DataFrame, min_ratio: float = MIN_SPIKE_RATIO
) -> DataFrame:
    """Return the spikes that :func:`flag_spikes` detects in the current adjusted closes."""
    spikes = flag_spikes(quotes.get_adjusted_closes(prices), min_ratio).filter(
        isnotnull("direction")
    )
    return spikes.select(
        *QUOTE_KEY, "direction", "adj_close", "price_before", "price_after"
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date, if any.

    The return score treats upside and downside volatility alike and ignores the order of returns;
    drawdown shows the loss a holder would have experienced. Ties resolve to the earliest drawdown.
    """
    price, day = col("adj_close"), col("eod_date")
    running_peak = F.max(struct(price, day)).over(by_day())
    daily_prices = quotes.get_adjusted_closes(prices).withColumn("peak", running_peak)
    drawdown = struct((price / col("peak.adj_close") - 1).alias("depth"), day, "peak")
    daily_prices = daily_prices.withColumn(
        "worst", F.min(drawdown).over(Window.partitionBy(TICKER))
    )
    is_recovered = (day > col("worst.eod_date")) & (
        price >= col("worst.peak.adj_close")
    )
    drawdown_groups = daily_prices.filter(col("worst.depth") < 0).groupBy(
        TICKER,
        col("worst.depth").alias("drawdown"),
        col("worst.peak.eod_date").alias("peak_date"),
        col("worst.eod_date").alias("trough_date"),
    )
    return drawdown_groups.agg(F.min(when(is_recovered, day)).alias("recovery_date"))


def compute_market_beta(prices: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute alpha and beta by regressing each ticker's returns on the mean return of all tickers."""
    returns = materialize(quotes.compute_daily_returns(prices))
    # Safe to broadcast: one row per date, regardless of the number of tickers.
    market_returns = broadcast(
        returns.groupBy("eod_date").agg(avg("day_change").alias("market"))
    )
    variance = var_pop("market")
    beta = when(variance >= MIN_STDDEV**2, covar_pop("day_change", "market") / variance)
    coefficients = (
        returns.join(market_returns, "eod_date")
        .groupBy(TICKER)
        .agg(
            count("*").alias("n_returns"),
            beta.alias("beta"),
            (avg("day_change") - beta * avg("market")).alias("alpha"),
        )
    )
    return coefficients.filter(col("n_returns") >= min_returns)


def compute_sigma_clipped_scores(prices: DataFrame, n_sigma: float = 4.0) -> DataFrame:
    """Compute Sharpe ratios after iteratively sigma-clipping returns until no outliers remain."""
    clipped = clip_outliers(
        quotes.compute_quote_returns(prices), TICKER, "growth", n_sigma
    )
    return clipped.select(
        TICKER,
        col("n_rows").alias("n_returns"),
        col("n_values").alias("n_kept"),
        col("n_passes").alias("n_rounds"),
        col("mean").alias("avg_return"),
        sharpe().alias("sharpe_ratio"),
    )


def estimate_return_quantiles(
    prices: DataFrame,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate return quantiles per month, with a relative rank error of at most ``1 / accuracy``."""
    returns = quotes.compute_quote_returns(prices).filter(isnotnull("growth"))
    quantiles = percentile_approx(
        "growth", [percent / 100 for percent in percents], accuracy
    )
    monthly_quantiles = returns.groupBy(month_start()).agg(
        count("*").alias("n_returns"),
        map_from_arrays(lit(list(percents)), quantiles).alias("quantiles"),
    )
    exploded = monthly_quantiles.select(
        "*", explode("quantiles").alias("pct", "day_change")
    )
    return exploded.select("month_start", "pct", "n_returns", "day_change")


def estimate_ticker_coverage(prices: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the monthly and cumulative distinct counts of tickers with a price.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes, so duplicates and row order do not
    affect it. The default is exact up to 16,384 tickers and has a standard error of 0.8% above that.
    """
    valid_prices = clean_factor_rows(prices, RETURN).filter(isnotnull("adj_close"))
    monthly_sketches = valid_prices.groupBy(month_start()).agg(
        count("*").alias("n_rows"),
        theta_sketch_agg(xxhash64(TICKER), sketch_bits).alias("sketch"),
    )
    # Safe to collect into a single row: one fixed-size entry per calendar month.
    timeline = monthly_sketches.agg(
        sort_array(collect_list(struct(*monthly_sketches.columns))).alias("months")
    )

    def estimate_distinct(sketches):
        union = aggregate(
            sketches, sketches[0], lambda a, b: theta_union(a, b, sketch_bits)
        )
        return theta_sketch_estimate(union)

    def summarize_month(month, index):
        return struct(
            month["month_start"].alias("month_start"),
            month["n_rows"].alias("n_rows"),
            estimate_distinct(array(month["sketch"])).alias("tickers_in_month"),
            estimate_distinct(F.slice("months.sketch", 1, index + 1)).alias(
                "tickers_to_date"
            ),
        )

    return timeline.select(inline(transform("months", summarize_month)))
