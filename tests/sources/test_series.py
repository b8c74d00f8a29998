import datetime

import pytest

from marketmill.plans import factors
from marketmill.plans.prices.analysis import (
    numbered_prices,
    get_returns_table,
    write_daily_returns,
)
from marketmill.plans.prices.worst_days import worst_days
from marketmill.sources.catalog import read_table
from tests.support.frames import assert_same_rows, create_df, sum_scan_metric

DAY, NEXT_DAY, LONELY_DAY = (datetime.date(2011, month, 3) for month in (5, 6, 8))
# Synthetic quotes covering duplicates, invalid prices and null keys.
EDGE_CASE_QUOTES = [
    *(
        (DAY, "A", 1.0, price, None)
        for price in (2.0, 2.0, None, 0.0, float("nan"), -1.0)
    ),
    *[(NEXT_DAY, "A", 1.0, 3.0, None)] * 20,
    (DAY, "a", None, None, None),
    (NEXT_DAY, "a", 1.0, 1.0, None),
    (DAY, "", 1.0, 1.0, None),
    (DAY, None, 1.0, 1.0, None),
    (None, "A", 1.0, 1.0, None),
]


def test_single_table_prunes_files_by_ticker_and_by_date(spark, data_dir, output):
    returns_df = write_daily_returns(read_table(spark, data_dir, "eod_prices"), output)
    table = get_returns_table(output)
    rows = returns_df.collect()
    n_files = sum_scan_metric(returns_df, "numFiles")
    ticker = next(row.ticker_symbol for row in rows if row.eod_date == DAY)

    ticker_df = table.read(series=[ticker])
    day_df = table.read(days=[DAY])
    assert_same_rows(ticker_df, [row for row in rows if row.ticker_symbol == ticker])
    assert_same_rows(day_df, [row for row in rows if row.eod_date == DAY])
    assert sum_scan_metric(ticker_df, "numFiles") < n_files / 6
    assert sum_scan_metric(day_df, "numFiles") < n_files / 15
    assert sum_scan_metric(table.read([ticker], [DAY]), "numFiles") <= 2
    assert output.read_table("returns").columns == returns_df.columns


def test_worst_days_match_hand_calculated_results(spark, output):
    returns = [
        ("A", DAY, 0.5),
        ("A", DAY, -0.25),
        ("A", NEXT_DAY, -0.25),
        ("A", NEXT_DAY, None),
    ]
    returns += [("B", DAY, None), ("B", DAY, -0.5), ("B", DAY, 9.0), ("C", DAY, -0.25)]
    returns += [("a", DAY, 1.0), ("D", DAY, 2.0), ("D", LONELY_DAY, -1.0)]
    table = get_returns_table(output)
    rows = [
        (idx, day, ticker, 1.0, daily_return)
        for idx, (ticker, day, daily_return) in enumerate(returns)
    ]
    table.replace(create_df(spark, table.schema, rows))
    top_ranked_df = create_df(
        spark, "place int, ticker_symbol string", enumerate("ABDE", 1)
    )
    expected = [
        (1, "A", 3, DAY, -0.25, 4, 1, (-0.25 + 1) / 2),
        (2, "B", 2, DAY, -0.5, 4, 0, (0.5 + 1) / 2),
        (3, "D", 2, LONELY_DAY, -1.0, 0, 0, None),
        (4, "E", 0, None, None, 0, 0, None),
    ]
    assert_same_rows(worst_days(top_ranked_df, table), expected)


@pytest.mark.parametrize("quotes", [EDGE_CASE_QUOTES, []], ids=["odd", "empty"])
def test_growth_from_numbered_prices_matches_growth_from_raw_quotes(
    spark, output, tiny_groups, quotes
):
    prices_df = create_df(spark, "eod_prices", quotes)
    write_daily_returns(prices_df, output)
    growth_df = factors.compute_growth_from_lagged(
        numbered_prices(output), factors.RETURN
    )
    expected_df = factors.compute_series_growth(prices_df, factors.RETURN)
    assert_same_rows(growth_df.select(*expected_df.columns), expected_df.collect())
