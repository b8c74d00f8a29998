"""Price history transformations shared by the analyses.

Raw quotes can have any number of duplicates, but :func:`get_latest_quotes` leaves at most one row
per ticker and calendar day. Downstream window partitions by ticker are therefore small regardless
of input skew, and need no additional shuffle.
"""

from __future__ import annotations

import datetime
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    get,
    isnotnull,
    lag,
    lit,
    max_by,
    trunc,
)

from marketmill.functions.arrays import constant_array
from marketmill.functions.numbers import relative_change
from marketmill.operators.latest import get_latest_by_series
from marketmill.plans.factors import (
    RETURN,
    TICKER,
    compute_series_growth,
    clean_factor_rows,
)

QUOTE_KEY = (TICKER, "eod_date")
QUOTE_PRECEDENCE = ("loaded_at", "adj_close", "close")

_PAGE_DAYS = 512


def month_start(date_col: Column | str = "eod_date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month").alias("month_start")


def by_day() -> WindowSpec:
    """Return a per-ticker window ordered by date, for tables with one row per ticker and day."""
    return Window.partitionBy(TICKER).orderBy("eod_date")


def compute_quote_returns(prices: DataFrame) -> DataFrame:
    """Compute each quote's ``growth`` over the ticker's previous quote, including duplicates."""
    return compute_series_growth(prices, RETURN).select(TICKER, "eod_date", "growth")


def get_latest_quotes(prices: DataFrame) -> DataFrame:
    """Deduplicate quotes by ticker and date, keeping the most recently loaded one."""
    return get_latest_by_series(
        clean_factor_rows(prices, RETURN), *QUOTE_KEY, QUOTE_PRECEDENCE
    )


def get_adjusted_closes(prices: DataFrame) -> DataFrame:
    """Return the latest adjusted close for each ticker and date, if it is positive."""
    quotes = clean_factor_rows(
        prices.select(*QUOTE_KEY, "loaded_at", "adj_close"), RETURN
    )
    latest = get_latest_by_series(quotes, *QUOTE_KEY, ["loaded_at", "adj_close"])
    return latest.filter(col("adj_close") > 0).drop("loaded_at")


def compute_daily_returns(prices: DataFrame) -> DataFrame:
    """Compute ``day_change`` from the previous available price, dropping a ticker's first day."""
    daily_return = relative_change(col("adj_close"), lag("adj_close").over(by_day()))
    returns = get_adjusted_closes(prices).select(
        *QUOTE_KEY, daily_return.alias("day_change")
    )
    return returns.filter(isnotnull("day_change"))


def get_month_end_prices(prices: DataFrame) -> DataFrame:
    """Return the last positive adjusted close per ticker and month, its date and the day count."""
    return (
        get_adjusted_closes(prices)
        .groupBy(TICKER, month_start())
        .agg(
            count("*").cast("int").alias("n_days"),
            F.max("eod_date").alias("last_date"),
            max_by("adj_close", "eod_date").alias("adj_close"),
        )
    )


def collect_trading_calendar(df: DataFrame) -> list[datetime.date]:
    """Collect sorted distinct dates. The result size depends on the time span, not row count."""
    dates = df.filter(isnotnull("eod_date")).select("eod_date").distinct()
    return sorted(date for (date,) in dates.collect())


def calendar_index(
    calendar: Sequence[datetime.date], date_col: Column | str = "eod_date"
) -> Column:
    """Return the zero-based index of a date in a trading calendar.

    The lookup table is paged by date range, so an outlier date in the year 9999 adds only one page.
    """
    if not calendar:
        return lit(None).cast("int")
    pages = defaultdict(lambda: [None] * _PAGE_DAYS)
    for index, date in enumerate(calendar):
        page, slot = divmod((date - calendar[0]).days, _PAGE_DAYS)
        pages[page][slot] = index
    lookup = constant_array(map(pages.get, range(max(pages) + 1)), "array<int>")
    offset = datediff(date_col, lit(calendar[0]))
    return get(get(lookup, (offset / _PAGE_DAYS).cast("int")), offset % _PAGE_DAYS)
