"""Test reports against hand-calculated results for a few synthetic tickers."""

import datetime

import pytest

from marketmill.operators.records import decode_files
from marketmill.plans.prices import analysis
from marketmill.plans.ranking import deliveries, history, models
from marketmill.plans.ranking import queries as ranking
from marketmill.sources.catalog import read_table
from tests.support.frames import assert_same_rows, create_df, to_tuples, write_table

LOADED_AT = datetime.datetime(2012, 4, 1)
LATER_LOADED_AT = datetime.datetime(2012, 4, 2)
YEARS = ["2008-12", "2009-12", "2010-12"]
JANUARY = datetime.date(2012, 1, 31)
FEBRUARY = datetime.date(2012, 2, 29)
# Growth rates of (0.5, 0.25), (1, 0) and (1, -0.5) score 3, 1 and 1/3 respectively.
STEADY = [100, 150, 187.5]
UNEVEN = [100, 200, 200]
ERRATIC = [100, 200, 100]


def march_date(day):
    return datetime.date(2012, 3, day)


def make_daily_quotes(ticker, closes, first=1):
    """Build quotes for consecutive days in March, skipping days whose close is None."""
    daily_closes = enumerate(closes, first)
    return [
        (march_date(day), ticker, x, x, LOADED_AT)
        for day, x in daily_closes
        if x is not None
    ]


def make_yearly_rows(**series):
    return [
        (ticker, *row)
        for ticker, values in series.items()
        for row in zip(YEARS, values)
    ]


def prices(spark, *series):
    return create_df(spark, "eod_prices", [row for rows in series for row in rows])


def test_price_gaps_count_only_trading_days(spark):
    # No ticker trades on the 3rd, and B's price on the 5th is NaN.
    a_quotes = make_daily_quotes("A", [1, 1, None, 1, 1, 1])
    b_quotes = make_daily_quotes("B", [1, None, None, 1, float("nan"), 1])
    expected = [
        ("B", march_date(1), march_date(4), 1),
        ("B", march_date(4), march_date(6), 1),
    ]
    assert_same_rows(
        analysis.find_price_gaps(prices(spark, a_quotes, b_quotes)), expected
    )


def test_adjustment_events_include_splits_but_not_small_dividends(spark):
    closes = {1: (100.0, 49.0), 2: (100.0, 50.0), 3: (50.0, 50.0), 4: (60.0, 60.0)}
    rows = [(march_date(day), "A", *pair, LOADED_AT) for day, pair in closes.items()]
    events_df = analysis.find_adjustment_events(prices(spark, rows))
    assert_same_rows(events_df, [("A", march_date(3), march_date(2), 2.0)])


def test_price_spikes_require_reversal(spark):
    spikes_df = analysis.find_price_spikes(
        prices(spark, make_daily_quotes("A", [10, 36, 12, 12, 3, 9, 90, 90]))
    )
    expected = [
        ("A", march_date(2), "up", 36.0, 10.0, 12.0),
        ("A", march_date(5), "down", 3.0, 12.0, 9.0),
    ]
    assert_same_rows(spikes_df, expected)


def test_computes_max_drawdown_and_recovery_date(spark):
    series = (
        make_daily_quotes("A", [10, 8, 20, 10, 15, 20]),
        make_daily_quotes("B", [4, 3]),
        make_daily_quotes("C", [1, 2]),
    )
    assert_same_rows(
        analysis.compute_max_drawdowns(prices(spark, *series)),
        [
            ("A", -0.5, march_date(3), march_date(4), march_date(6)),
            ("B", -0.25, march_date(1), march_date(2), None),
        ],
    )


def test_beta_is_regression_slope_on_mean_market_return(spark):
    # A returns 0.5 and -0.5 and B returns 0.1 twice, so the market returns are 0.3 and -0.2.
    prices_df = prices(
        spark,
        make_daily_quotes("A", [100, 150, 75]),
        make_daily_quotes("B", [100, 110, 121]),
    )
    assert_same_rows(
        analysis.compute_market_beta(prices_df, 2),
        [("A", 2, 2.0, -0.1), ("B", 2, 0.0, 0.1)],
    )


def test_revenue_forecast_extrapolates_exponential_growth(spark):
    rows = [*make_yearly_rows(A=[1, 2, 4], B=[5, -1, 5]), ("A", "TTM", 99)]
    trends_df = models.fit_revenue_trends(create_df(spark, "fiscal_revenue", rows))
    assert_same_rows(trends_df, [("A", 3, 2.0, 2011, 8.0)])


def test_computes_monthly_quintile_returns_and_transitions(spark):
    # January ranks A, B, C. In February B crashes and drops out, moving C from quintile 4 to 3.
    series = {"A": [*STEADY, 375], "B": [*UNEVEN, 20, 2], "C": [*ERRATIC, 150]}
    days = [
        datetime.date(2012, *day)
        for day in ((1, 10), (1, 20), (1, 30), (2, 10), (2, 20))
    ]
    quotes = [
        (day, t, x, x, LOADED_AT)
        for t, xs in series.items()
        for day, x in zip(days, xs)
    ]
    revenue_df = create_df(
        spark, "fiscal_revenue", make_yearly_rows(A=STEADY, B=UNEVEN, C=ERRATIC)
    )
    tables = {"eod_prices": prices(spark, quotes), "fiscal_revenue": revenue_df}
    start = datetime.date(2011, 1, 1)

    returns = [
        (JANUARY, 1, 1, 1, 1.0),
        (JANUARY, 2, 1, 1, -0.99),
        (JANUARY, 4, 1, 1, 0.5),
    ]
    assert_same_rows(history.backtest(tables, start, [JANUARY]), returns)
    transitions = [(1, 1, 1, 1.0), (2, None, 1, 1.0), (4, 3, 1, 1.0)]
    assert_same_rows(
        history.compute_quintile_transitions(tables, start, [JANUARY, FEBRUARY]),
        transitions,
    )


@pytest.fixture
def close_race():
    """A leads on returns and revenue, B on cash flow and valuation; A wins the tie-break."""
    return {
        "eod_prices": [
            *make_daily_quotes("A", STEADY, first=6),
            *make_daily_quotes("B", UNEVEN, first=6),
        ],
        "fiscal_revenue": make_yearly_rows(A=STEADY, B=UNEVEN),
        "fiscal_fcf": make_yearly_rows(A=UNEVEN, B=STEADY),
        "fiscal_eps": [("A", "TTM", 1.0), ("B", "TTM", 10.0)],
        "fiscal_net_margin": [],
    }


def test_deliveries_update_inputs_and_ranks_idempotently(spark, close_race, output):
    header = "Symbol,Date,Close,Adj Close\n"
    bodies = [
        header + "A,2012-03-08,120,120\nB,2012-03-08,200,200\n",
        header + "A,soon,1,1\n",
    ]
    price_files = [
        (n, "prices", ",", '"', None, 0, body, LATER_LOADED_AT)
        for n, body in enumerate(bodies)
    ]
    statement = (
        "t,i,2010-12,2011-12\nB,Revenue,200,\nB,Free cash flow,190,240\nB,Staff,7,x\n"
    )
    statement_files = [
        (
            0,
            "UTF-16LE",
            ",",
            '"',
            None,
            0,
            statement.encode("utf-16-le"),
            LATER_LOADED_AT,
        ),
        (1, "UTF-8", ",", '"', None, 0, b"\xff", LATER_LOADED_AT),
    ]
    inputs = (
        {name: create_df(spark, name, rows) for name, rows in close_race.items()},
        create_df(spark, "csv_files", price_files),
        decode_files(create_df(spark, "statement_files", statement_files)),
    )
    for _ in range(2):
        report_df = deliveries.rank_with_deliveries(*inputs, march_date(8), output)
        assert_same_rows(
            report_df, [("A", 1, 10.0, 2, 13.0, 1, 0), ("B", 2, 10.0, 1, 7.0, 0, 2)]
        )

    returns_df = output.read_table("return_growth").selectExpr(
        "day(eod_date)", "ticker_symbol", "idx"
    )
    assert to_tuples(returns_df) == [(7, "A", 2), (7, "B", 5), (8, "A", 3), (8, "B", 6)]
    assert read_table(spark, output.path, "eod_prices").count() == 6
    assert_same_rows(output.read_table("imported_prices_refused"), [(1, 2, "eod_date")])
    assert output.read_table("statements_faults").first().status == "undecodable"
    quarantined_df = output.read_table("figures_set_aside").select("reason")
    assert_same_rows(quarantined_df, [("unknown_item",)] * 2)
