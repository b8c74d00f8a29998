import datetime

from marketmill.plans.prices import analysis, quotes
from marketmill.sources.catalog import read_table
from tests.support.frames import (
    assert_column_results,
    assert_same_rows,
    get_executed_plan,
    create_df,
)


def test_calendar_index_handles_outlier_dates(spark):
    days = [datetime.date(2011, 1, 1) + datetime.timedelta(3 * n) for n in range(400)]
    calendar = [datetime.date(1900, 1, 1), *days, datetime.date(9999, 12, 31)]
    cases = {day: position for position, day in enumerate(calendar)}
    cases |= {datetime.date(2011, 1, 2): None, datetime.date(5000, 1, 1): None}
    assert_column_results(
        spark, lambda day: quotes.calendar_index(calendar, day), cases, "date"
    )


def test_valuation_uses_latest_fiscal_year_ended_before_quote_month(spark):
    days = [
        datetime.date(*day)
        for day in ((2010, 12, 31), (2011, 1, 1), (2011, 12, 31), (2030, 1, 1))
    ]
    prices = create_df(
        spark, "eod_prices", [(day, "A", 8.0, 1.0, None) for day in days]
    )
    eps_rows = zip(
        "AAAA", ["2010-12", "2010-12", "2011-12", "TTM"], [1.0, 2.0, -1.0, 4.0]
    )
    valuations = analysis.compute_valuation_history(
        prices, create_df(spark, "fiscal_eps", eps_rows)
    )
    expected = zip(
        days, [None, "2010-12", "2010-12", "2011-12"], [None, 4.0, 4.0, None]
    )
    assert_same_rows(valuations.select("eod_date", "period", "price_to_deps"), expected)


def test_monthly_returns_shuffle_once_and_prune_close_column(spark, data_dir):
    plan = get_executed_plan(
        analysis.compute_monthly_returns(read_table(spark, data_dir, "eod_prices"))
    )
    assert plan.count("Exchange") == 1
    assert ",close#" not in plan
