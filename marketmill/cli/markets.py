"""Commands for rankings and price tables."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from marketmill.cli.files import SOURCE_FORMAT_OPTIONS, read_source_files
from marketmill.cli.options import (
    DATABASE_OPTIONS,
    OUTPUT_OPTION,
    TABLES_OPTION,
    command,
    database_from_options,
    date,
    input_path_option,
    option,
    flag_option,
)
from marketmill.plans.factors import EARNINGS, RETURN, TICKER, price_to_earnings
from marketmill.plans.keys import loading
from marketmill.plans.prices import analysis, upkeep
from marketmill.plans.prices.database import IMPORTABLE_TABLES, import_from_database
from marketmill.plans.prices.worst_days import worst_days
from marketmill.plans.ranking import cleaning, deliveries, release, reports
from marketmill.plans.ranking.job import RankingJob, main_spec, two_factor_spec
from marketmill.sources.catalog import read_validated_parquet, read_table, read_tables
from marketmill.sources.output import OutputFolder
from marketmill.sources.releases import ReleaseStore

LOAD_OPTION = input_path_option("--load", "newly arrived quotes, as Parquet")
PUBLISH_OPTION = option(
    "--publish-to", "a database table to replace with the ranking", metavar="TABLE"
)
LEADERBOARD_OPTION = option(
    "--leaderboard", "write the best N tickers to a file", type=int, metavar="N"
)
EXTRA_FACTOR_OPTIONS = (
    flag_option("--net-margin", "also rank on growth of the net margin"),
    flag_option("--earnings-growth", "also rank on growth of earnings per share"),
)


@command(
    TABLES_OPTION,
    OUTPUT_OPTION,
    date("--valuation-date", "the day whose closing prices are set against earnings"),
    option("--stored-valuation", "a table of ratios to rank instead", metavar="PATH"),
    *EXTRA_FACTOR_OPTIONS,
    flag_option(
        "--clean-inputs", "first remove repeats, superseded quotes and bad ticks"
    ),
    flag_option(
        "--number-returns",
        "store the returns with their idx, laid out by date and ticker",
    ),
    LEADERBOARD_OPTION,
    PUBLISH_OPTION,
    *DATABASE_OPTIONS,
)
def rank(spark: SparkSession, options: Namespace) -> None:
    """Rank tickers by returns, revenue growth, cash-flow growth and price-to-earnings ratio."""
    if bool(options.valuation_date) == bool(options.stored_valuation):
        raise ValueError("give either --valuation-date or --stored-valuation")
    database = database_from_options(options) if options.publish_to else None
    spec = main_spec(
        options.valuation_date, options.net_margin, options.earnings_growth
    )
    ratios_df = (
        spark.read.parquet(options.stored_valuation)
        if options.stored_valuation
        else None
    )
    output = OutputFolder(spark, options.output)
    if options.clean_inputs:
        inputs = cleaning.clean_inputs(
            read_tables(spark, options.tables, spec.inputs), spec
        )
    else:
        inputs = spec.read_inputs(spark, options.tables)
    ranking_df = RankingJob(
        inputs, spec, output, ratios_df, options.number_returns
    ).run()
    if options.leaderboard:
        reports.publish_leaderboard(ranking_df, output, options.leaderboard)
    if database:
        reports.publish_to_database(ranking_df, database, options.publish_to)


@command(
    TABLES_OPTION,
    OUTPUT_OPTION,
    date(
        "--valuation-date",
        "the day whose prices are set against earnings",
        required=True,
    ),
    *EXTRA_FACTOR_OPTIONS,
    LEADERBOARD_OPTION,
)
def release_ranking(spark: SparkSession, options: Namespace) -> None:
    """Rank tickers and publish all tables atomically so readers never see partial results."""
    spec = main_spec(
        options.valuation_date, options.net_margin, options.earnings_growth
    )
    inputs = spec.read_inputs(spark, options.tables)
    output = OutputFolder(spark, options.output)
    release.publish_ranking(
        inputs, spec, ReleaseStore(output), options.leaderboard or 0
    )


@command(
    OUTPUT_OPTION,
    option("--keep", "the number of releases still in use", type=int, default=2),
)
def show_release(spark: SparkSession, options: Namespace) -> None:
    """Print the paths of the current release's tables and of any obsolete runs."""
    release_store = ReleaseStore(OutputFolder(spark, options.output))
    current_release = release_store.current()
    for name in current_release.results:
        print(name, current_release.folder.path_of(name), sep="\t")
    for path in release_store.obsolete_runs(options.keep):
        print("obsolete", path, sep="\t")


@command(
    TABLES_OPTION,
    OUTPUT_OPTION,
    date("--start-date", "prices up to this day are ignored", required=True),
    PUBLISH_OPTION,
    *DATABASE_OPTIONS,
)
def rank_two_factors(spark: SparkSession, options: Namespace) -> None:
    """Rank tickers by returns since a start date and by revenue growth."""
    database = database_from_options(options) if options.publish_to else None
    spec = two_factor_spec(options.start_date)
    output = OutputFolder(spark, options.output)
    ranking_df = RankingJob(spec.read_inputs(spark, options.tables), spec, output).run()
    if database:
        norm_ranks_df = ranking_df.select(TICKER, "norm_rank")
        reports.publish_to_database(norm_ranks_df, database, options.publish_to)


@command(
    TABLES_OPTION,
    input_path_option("--price-files", "a folder of delivered price files"),
    input_path_option("--statement-files", "a folder of delivered statement files"),
    *SOURCE_FORMAT_OPTIONS,
    OUTPUT_OPTION,
    date(
        "--valuation-date",
        "the day whose prices are set against earnings",
        required=True,
    ),
)
def rank_deliveries(spark: SparkSession, options: Namespace) -> None:
    """Merge delivered files into copies of the inputs, rerank and report rank changes.

    The output folder contains the updated inputs, so it can be used as --tables for the next run.
    """
    deliveries.rank_with_deliveries(
        read_tables(
            spark, options.tables, [factor.table for factor in loading.SERIES_FACTORS]
        ),
        read_source_files(spark, options, options.price_files),
        read_source_files(spark, options, options.statement_files),
        options.valuation_date,
        OutputFolder(spark, options.output),
    )


@command(
    TABLES_OPTION,
    OUTPUT_OPTION,
    date("--valuation-date", "the day of the closing prices", required=True),
)
def store_valuation(spark: SparkSession, options: Namespace) -> None:
    """Write price-to-earnings ratios for a given date, for use with rank --stored-valuation."""
    prices_df = read_table(spark, options.tables, RETURN.table, RETURN.schema)
    earnings_df = read_table(spark, options.tables, EARNINGS.table)
    ratios_df = price_to_earnings(prices_df, earnings_df, options.valuation_date)
    OutputFolder(spark, options.output).replace_table("valuation", ratios_df)


@command(
    input_path_option("--old", "a stored ranking"),
    input_path_option("--new", "another one"),
    OUTPUT_OPTION,
)
def compare_rankings(spark: SparkSession, options: Namespace) -> None:
    """Report tickers that were added, removed or moved up or down between two rankings."""
    changes_df = reports.place_changes(
        *map(spark.read.parquet, (options.old, options.new))
    )
    OutputFolder(spark, options.output).replace_table("place_changes", changes_df)


@command(
    TABLES_OPTION,
    OUTPUT_OPTION,
    flag_option("--strict", "fail if any key breaks a rule"),
)
def check_inputs(spark: SparkSession, options: Namespace) -> None:
    """Check the price and fiscal tables for null, duplicate and oversized keys."""
    output = OutputFolder(spark, options.output)
    tables = read_tables(
        spark, options.tables, [factor.table for factor in loading.SERIES_FACTORS]
    )
    violations_df = output.replace_table(
        "violations", loading.validate_series_keys(tables, output)
    )
    if options.strict and (count := violations_df.count()):
        raise ValueError(
            f"{count} violations, listed in {output.path_of('violations')}"
        )


@command(TABLES_OPTION, OUTPUT_OPTION)
def store_returns(spark: SparkSession, options: Namespace) -> None:
    """Assign row numbers to the full price history and write each quote's daily return."""
    prices_df = read_table(spark, options.tables, "eod_prices")
    analysis.write_daily_returns(prices_df, OutputFolder(spark, options.output))


@command(input_path_option("--ranking", "a stored ranking"), OUTPUT_OPTION)
def compare_worst_days(spark: SparkSession, options: Namespace) -> None:
    """Compare each top ticker's worst day with the market, using store-returns data in --output."""
    output = OutputFolder(spark, options.output)
    leaderboard_df = reports.leaderboard(spark.read.parquet(options.ranking))
    output.replace_table(
        "worst_days", worst_days(leaderboard_df, analysis.get_returns_table(output))
    )


@command(TABLES_OPTION, OUTPUT_OPTION)
def lay_out_prices(spark: SparkSession, options: Namespace) -> None:
    """Write two copies of the price history, one sorted by ticker and one by date."""
    prices_df = read_table(spark, options.tables, "eod_prices")
    upkeep.write_layouts(prices_df, OutputFolder(spark, options.output))


@command(
    LOAD_OPTION,
    option("--load-name", "names the load in the quarantine", required=True),
    OUTPUT_OPTION,
)
def merge_prices(spark: SparkSession, options: Namespace) -> None:
    """Upsert new, late-arriving and corrected quotes into the price table."""
    incremental_df = read_validated_parquet(spark, options.load, "eod_prices")
    upkeep.upsert_prices(
        incremental_df, options.load_name, OutputFolder(spark, options.output)
    )


@command(TABLES_OPTION, LOAD_OPTION, OUTPUT_OPTION)
def refresh_scores(spark: SparkSession, options: Namespace) -> None:
    """Refresh the stored return scores for the tickers in an incremental load.

    The input price table must already include the load.
    """
    history_df = read_table(spark, options.tables, "eod_prices")
    incremental_df = read_validated_parquet(spark, options.load, "eod_prices")
    output = OutputFolder(spark, options.output)
    output.replace_table(
        "score_changes", upkeep.refresh_scores(history_df, incremental_df, output)
    )


@command(
    option("--table", "the database table to copy", required=True),
    option(
        "--holds",
        "the input that it holds",
        choices=IMPORTABLE_TABLES,
        default=RETURN.table,
    ),
    *DATABASE_OPTIONS,
    OUTPUT_OPTION,
)
def import_database(spark: SparkSession, options: Namespace) -> None:
    """Copy a price or fiscal table from a database to Parquet using parallel JDBC reads."""
    output = OutputFolder(spark, options.output)
    import_from_database(
        database_from_options(options), options.table, output, options.holds
    )


COMMANDS = (
    rank,
    release_ranking,
    show_release,
    rank_two_factors,
    rank_deliveries,
    store_valuation,
    compare_rankings,
    check_inputs,
    store_returns,
    compare_worst_days,
    lay_out_prices,
    merge_prices,
    refresh_scores,
    import_database,
)
