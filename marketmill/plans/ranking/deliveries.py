"""Recurring job that merges incoming files into the ranking inputs and reports rank changes."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from marketmill.operators.bloom import bloom_filter_rows, bloom_anti_join
from marketmill.plans.factors import RETURN, TICKER, with_previous_value
from marketmill.plans.files.imports import import_prices
from marketmill.plans.files.statements import merge_statement_files
from marketmill.plans.prices.quotes import QUOTE_KEY, get_latest_quotes
from marketmill.plans.prices.upkeep import get_latest_imported_quotes, price_changes
from marketmill.plans.ranking.job import RankingJob, main_spec
from marketmill.plans.ranking.reports import compared_places
from marketmill.runtime import materialize, side_jobs
from marketmill.sources.output import OutputFolder

# Quotes are unique by ticker and date both before and after the merge.
_DAILY_RETURN = replace(RETURN, has_repeats=False)


def rank_with_deliveries(
    tables: Mapping[str, DataFrame],
    price_files: DataFrame,
    statement_files: DataFrame,
    valuation_date: datetime.date,
    output: OutputFolder,
) -> DataFrame:
    """Merge incoming files and return each ticker's old rank, new rank and changed row counts.

    ``tables`` holds the prices and the four fiscal tables. Prices are deduplicated by ticker and
    date, and the input tables are not modified. Updated copies are written to ``output`` as
    ``<table>.parquet`` so the next run can use them as input. The job also writes
    ``price_changes``, ``statement_changes``, reports of rejected files and values, every stage of
    the new ranking, and the result as ``place_changes``. It never reads data left in ``output`` by
    a previous run.
    """
    spark, spec = output.spark, main_spec(valuation_date)
    spec = replace(
        spec, required=tuple(_DAILY_RETURN if f == RETURN else f for f in spec.required)
    )

    def merge_statements() -> DataFrame:
        merge_report = merge_statement_files(statement_files, tables, output)
        return output.replace_table("statement_changes", merge_report)

    with side_jobs(spark) as submit:
        merge_future = submit(merge_statements)
        import_future = submit(
            lambda: materialize(
                get_latest_imported_quotes(import_prices(price_files, output))
            )
        )
        # Deduplication sorts each ticker by date, so add the lagged value here to reuse that sort.
        latest = get_latest_quotes(tables[RETURN.table])
        lagged = materialize(with_previous_value(latest, _DAILY_RETURN))
        quotes = lagged.select(*latest.columns)
        baseline_future = submit(
            RankingJob({**tables, RETURN.table: quotes}, spec).run, lagged
        )
        changed_prices = _apply_price_updates(import_future.result(), quotes, output)
        statement_changes = merge_future.result()
        inputs = spec.read_inputs(spark, output.path)
        new_ranking = RankingJob(inputs, spec, output, numbered_returns=True).run()

    changes = {
        "n_price_changes": changed_prices,
        "n_figure_changes": statement_changes.filter(col("outcome") != "confirmed"),
    }
    report = compared_places(baseline_future.result(), new_ranking)
    for name, df in changes.items():
        report = report.join(
            df.groupBy(TICKER).agg(count("*").alias(name)), TICKER, "left"
        )
    return output.replace_table("place_changes", report.fillna(0, list(changes)))


def _apply_price_updates(
    incoming: DataFrame, quotes: DataFrame, output: OutputFolder
) -> DataFrame:
    """Overwrite ``price_changes`` and the merged prices, and return inserted or updated quotes.

    A batch affects little of the history, so Bloom filters keep the rest out of both joins.
    """
    candidates = bloom_filter_rows(quotes, incoming.select(*QUOTE_KEY))
    diff = output.replace_table("price_changes", price_changes(incoming, candidates))
    changed = diff.filter(col("outcome") != "unchanged")
    unchanged = bloom_anti_join(quotes, changed.select(*QUOTE_KEY))
    merged = changed.select(*quotes.columns).unionByName(unchanged)
    output.replace_table(f"{RETURN.table}.parquet", merged)
    return changed
