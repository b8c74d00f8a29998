"""Test the ranking job on five tickers whose scores can be computed by hand."""

import csv
import datetime
import io
import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from marketmill.plans import factors
from marketmill.plans.ranking.job import RankingJob, main_spec, two_factor_spec
from marketmill.sources.catalog import SchemaError
from tests.support.frames import assert_same_rows, create_df

DAYS = [datetime.date(2012, 3, day) for day in (6, 7, 8)]
PERIODS = ["2009-12", "2010-12", "2011-12", "TTM"]
# Each series ends on the last day or period. Growth of 0.5 and 0.25 scores 3; 1 and 0 scores 1.
SERIES = {
    "eod_prices": [
        [100, 150, 187.5],
        [100, 200, 200],
        [100, 50, 50],
        [100, 200, 400],
        [10],
    ],
    "fiscal_revenue": [
        [100, 200, 200],
        [100, 150, 187.5],
        [100, 150, 187.5],
        [0, 100, 150],
    ],
    "fiscal_fcf": [
        [100, 200, 200, 900],
        [100, 50, 50, 10],
        [100, 150, 187.5, 1],
        [-10, 1, 2, 4],
    ],
    "fiscal_eps": [[7.5], [10], [5], [-1], [1]],
    "fiscal_net_margin": [[4, 2, 2, 9], [4, 8, 8, 1]],
}
EXPECTED_MAIN_RANKING = [("A", 1, 2, 2, 4, 25.0), ("B", 2, 1, 3, 3, 23.0)]
MAIN_SPEC = main_spec(DAYS[-1])


@pytest.fixture(scope="module")
def inputs(spark):
    def generate_rows(table_name):
        for ticker, values in zip("ABCDE", SERIES[table_name]):
            if table_name == "eod_prices":
                yield from (
                    (day, ticker, x, x, None)
                    for day, x in zip(DAYS[::-1], values[::-1])
                )
            else:
                yield from (
                    (ticker, period, x)
                    for period, x in zip(PERIODS[::-1], values[::-1])
                )

    return {name: create_df(spark, name, list(generate_rows(name))) for name in SERIES}


def stored(output):
    table_names = (table_dir.name for table_dir in Path(output.path).iterdir())
    return {
        name: sorted(output.read_table(name).collect(), key=repr)
        for name in table_names
    }


def test_writes_every_stage_and_recovers_from_interrupted_run(spark, inputs, output):
    assert_same_rows(RankingJob(inputs, MAIN_SPEC, output).run(), EXPECTED_MAIN_RANKING)
    tables = stored(output)
    stages = ("growth", "scores", "ranks")
    factor_tables = {
        f"{factor.name}_{stage}"
        for factor in MAIN_SPEC.growth_factors
        for stage in stages
    }
    other_tables = {"positive_scores", "valuation", "price_to_deps_ranks", "ranking"}
    assert tables.keys() == factor_tables | other_tables
    assert [row.ticker_symbol for row in tables["price_to_deps_ranks"]] == list("CEBA")

    # Simulate an interrupted run: a table with the wrong rows and a truncated Parquet file.
    output.replace_table("return_scores", spark.range(3))
    Path(output.path_of("ranking/part-9.parquet")).write_bytes(b"PAR1")
    RankingJob(inputs, MAIN_SPEC, output).run()
    assert stored(output) == tables


def test_optional_factor_can_be_enabled_independently(inputs):
    ranking = RankingJob(inputs, main_spec(DAYS[-1], net_margin=True)).run()
    assert ranking.columns[4] == "sharpe_nmg_rank"
    assert_same_rows(ranking, [("A", 1, 2, 2, 2, 4, 29.0), ("B", 2, 1, 3, 1, 3, 24.0)])


def test_start_date_filter_is_applied_before_computing_returns(inputs):
    day_before_spec, first_day_spec = (
        two_factor_spec(DAYS[0] - datetime.timedelta(days)) for days in (1, 0)
    )
    distance = math.sqrt(5)
    assert_same_rows(
        RankingJob(inputs, day_before_spec).run(),
        [("A", 1, 2, distance), ("B", 2, 1, distance)],
    )
    assert RankingJob(inputs, first_day_spec).run().isEmpty()


def test_stored_valuation_is_used_without_recomputing_or_overwriting(
    spark, inputs, output
):
    ratios = [("A", 3.0), ("A", None), ("X", 1.0)]
    output.replace_table(
        "valuation",
        create_df(spark, "ticker_symbol string, price_to_deps double", ratios),
    )
    ranking = RankingJob(
        inputs, MAIN_SPEC, output, output.read_table("valuation")
    ).run()
    assert_same_rows(ranking, [("A", 1, 2, 2, 2, 13.0), ("A", 1, 2, 2, 3, 18.0)])
    assert_same_rows(output.read_table("valuation"), ratios)
    with pytest.raises(AnalysisException):
        output.read_table("no_such_valuation")


def test_invalid_input_schema_fails_before_any_write(inputs, output):
    with pytest.raises(SchemaError, match="close is missing"):
        RankingJob(
            inputs | {"eod_prices": inputs["eod_prices"].drop("close")},
            MAIN_SPEC,
            output,
        )
    assert not Path(output.path).exists()


def test_growth_applies_lag_before_base_filter_with_any_column_names(spark):
    df = create_df(
        spark, "a string, b string, c int", zip("AAA", PERIODS, [100, -5, 50])
    )
    growth = factors.compute_series_growth(df, factors.REVENUE)
    assert_same_rows(growth, [("A", "2010-12", -5.0, -1.05)])


def test_read_inputs_allows_missing_unused_columns_and_any_fiscal_column_names(
    spark, inputs, tmp_path
):
    for name, df in inputs.items():
        minimal_df = (
            df.drop("loaded_at") if name == "eod_prices" else df.toDF("a", "b", "c")
        )
        minimal_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(
        RankingJob(MAIN_SPEC.read_inputs(spark, str(tmp_path)), MAIN_SPEC).run(),
        EXPECTED_MAIN_RANKING,
    )


def test_two_factor_returns_keep_close_column(inputs, output):
    RankingJob(inputs, two_factor_spec(DAYS[0]), output).score()
    returns = output.read_table("return_growth").filter("ticker_symbol = 'A'")
    assert_same_rows(returns.select("close", "growth"), [(187.5, 0.25)])
