import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from marketmill.plans import factors
from marketmill.plans.files.imports import import_prices
from marketmill.plans.prices import duckdb_sql, upkeep
from marketmill.plans.ranking.duckdb_sql import RETURN_SCORES
from marketmill.sources.catalog import read_feed, read_table
from tests.support.frames import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    to_tuples,
)


def test_price_upsert_is_independent_of_batching(spark, odd_dir, output):
    prices = read_table(spark, odd_dir, "eod_prices")
    for batch_id in (1, 0, 1):
        table = upkeep.upsert_prices(
            prices.filter(f"pmod(hash(close), 2) = {batch_id}"), str(batch_id), output
        )
    assert_matches_sql(table, odd_dir, duckdb_sql.PRICE_UPSERT)
    null_key_df = prices.filter("ticker_symbol IS NULL OR eod_date IS NULL")
    assert output.read_table("unkeyed_prices").count() == null_key_df.count() > 0


def test_upsert_changes_only_imported_keys_and_is_idempotent(spark, odd_dir, output):
    before = to_tuples(
        upkeep.upsert_prices(read_table(spark, odd_dir, "eod_prices"), "first", output)
    )
    imported_df = import_prices(read_feed(spark, odd_dir, "prices"), output)
    changes = upkeep.upsert_imported_quotes(imported_df, output).collect()
    after = to_tuples(upkeep.get_price_table(output).read())

    expected = {row[:2]: row[2:4] for row in before}
    expected |= {
        (row.eod_date, row.ticker_symbol): (row.close, row.adj_close) for row in changes
    }
    assert {row[:2]: row[2:4] for row in after} == expected
    assert {
        row.outcome
        for row in upkeep.upsert_imported_quotes(imported_df, output).collect()
    } == {"unchanged"}
    assert_same_rows(upkeep.get_price_table(output).read(), after)


def test_incremental_score_refresh_matches_full_recompute(spark, odd_dir, output):
    prices = read_table(spark, odd_dir, "eod_prices")
    is_late = "coalesce(ticker_symbol < 'T03' AND day(loaded_at) < 9, false)"
    upkeep.get_score_table(output).replace(
        factors.return_scores(prices.filter(f"NOT {is_late}"))
    )
    for _ in range(2):
        upkeep.refresh_scores(prices, prices.filter(is_late), output)
        assert_matches_sql(
            upkeep.get_score_table(output).read(), odd_dir, RETURN_SCORES
        )


def test_layouts_allow_file_skipping_on_clustering_column(
    spark, odd_dir, output, as_on_a_cluster
):
    layouts = upkeep.write_layouts(read_table(spark, odd_dir, "eod_prices"), output)
    filtered_df = layouts["by_ticker"].filter("ticker_symbol = 'T07'")
    assert "EqualTo(ticker_symbol,T07)" in get_executed_plan(filtered_df)

    def count_files_to_scan(layout, column, value):
        file_ranges = (
            layouts[layout].groupBy(input_file_name()).agg(F.min(column), F.max(column))
        )
        return sum(low <= value <= high for _, low, high in file_ranges.collect())

    ticker_filter = ("ticker_symbol", "T07")
    date_filter = ("eod_date", datetime.date(2011, 6, 1))
    assert (
        count_files_to_scan("by_ticker", *ticker_filter)
        <= 2
        < 6
        <= count_files_to_scan("by_date", *ticker_filter)
    )
    assert (
        count_files_to_scan("by_date", *date_filter)
        <= 2
        < 5
        <= count_files_to_scan("by_ticker", *date_filter)
    )
