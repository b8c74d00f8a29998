"""Merge imported statements into the fiscal tables used by the ranking."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from marketmill.operators.joins import salted_join
from marketmill.operators.latest import get_latest_records
from marketmill.operators.records import split_rows_and_faults
from marketmill.plans import factors
from marketmill.plans.factors import CASH_FLOW, EARNINGS, NET_MARGIN, REVENUE, TICKER
from marketmill.plans.files.imports import statement_figures
from marketmill.runtime import materialize, side_jobs
from marketmill.sources.output import OutputFolder

# Maps each statement line item to its fiscal measure.
FACTORS_BY_ITEM = {
    "Revenue": REVENUE,
    "Free cash flow": CASH_FLOW,
    "Owners' net margin": NET_MARGIN,
    "Earnings per share, diluted": EARNINGS,
}

_MERGE_KEY = ["measure", TICKER, "period"]
_PRECEDENCE = ["received_at", "file_id", "record_no", "field_no"]


def merge_statement_files(
    files: DataFrame, tables: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Parse ``files`` and run :func:`merge_statements`. Parse errors overwrite ``statements_faults``."""
    figures, faults = split_rows_and_faults(
        statement_figures(files, with_faults=True), files
    )
    with side_jobs(output.spark) as submit:
        submit(output.replace_table, "statements_faults", faults)
        return merge_statements(figures, tables, output)


def merge_statements(
    statements: DataFrame, tables: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Upsert statement figures into copies of the fiscal ``tables`` and return a change report.

    The latest valid figure per measure, ticker and period is used. Its ``outcome`` is ``inserted``
    if the table has no row for that key, ``confirmed`` if all existing rows match it, and
    ``restated`` otherwise. Each ``<table>.parquet`` in ``output`` is overwritten with a copy of the
    table in which the figure replaces all rows for its key.

    Figures with no ticker, an unknown item or an invalid amount overwrite ``figures_set_aside``,
    each with its rejection ``reason``. Empty cells are ignored.
    """
    measure = coalesce(
        *(when(col("item") == item, f.name) for item, f in FACTORS_BY_ITEM.items())
    )
    reason = (
        when(col(TICKER) == "", "no_ticker")
        .when(measure.isNull(), "unknown_item")
        .when(col("is_bad"), "bad_amount")
    )
    non_empty = statements.filter("amount IS NOT NULL OR is_bad").withColumn(
        "reason", reason
    )
    valid = non_empty.filter(isnull("reason")).withColumn("measure", measure)
    figures = valid.select(*_MERGE_KEY, *_PRECEDENCE, "amount")
    updates = materialize(
        get_latest_records(figures, _MERGE_KEY, _PRECEDENCE).select(
            *_MERGE_KEY, "amount"
        )
    )

    labelled_tables = (
        factors.validate_factor_input(tables[factor.table], factor).select(
            lit(factor.name), "*"
        )
        for factor in FACTORS_BY_ITEM.values()
    )
    existing = reduce(DataFrame.union, labelled_tables).toDF(*_MERGE_KEY, "amount")
    merged = salted_join(existing, updates, _MERGE_KEY, "left_anti").unionByName(
        updates
    )
    merged_tables = {
        f"{factor.table}.parquet": merged.filter(col("measure") == factor.name).select(
            TICKER, "period", col("amount").alias(factor.value)
        )
        for factor in FACTORS_BY_ITEM.values()
    }
    output.replace_tables(
        merged_tables | {"figures_set_aside": non_empty.filter(isnotnull("reason"))}
    )

    existing_stats = existing.groupBy(*_MERGE_KEY).agg(
        count("*").alias("n_old_rows"),
        bool_or(isnull("amount")).alias("has_null"),
        F.min("amount").alias("old_lowest"),
        F.max("amount").alias("old_highest"),
    )
    amounts_match = (col("old_lowest") == col("amount")) & (
        col("old_highest") == col("amount")
    )
    outcome = (
        when(isnull("n_old_rows"), "inserted")
        .when(amounts_match & ~col("has_null"), "confirmed")
        .otherwise("restated")
    )
    return updates.join(existing_stats, _MERGE_KEY, "left").select(
        *_MERGE_KEY, outcome.alias("outcome"), "amount", "old_lowest", "old_highest"
    )
