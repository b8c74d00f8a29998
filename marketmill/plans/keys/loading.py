"""Load batches into the keyed table and validate the ranking's inputs before a run."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, isnotnull, lit, zeroifnull

from marketmill.operators.constraints import find_key_violations, find_violating_rows
from marketmill.operators.ordering import order_rows
from marketmill.plans.factors import FISCAL_FACTORS, RETURN, TICKER, GrowthFactor
from marketmill.runtime import run_concurrently, materialize, side_jobs
from marketmill.sources.indexed import IndexedTable
from marketmill.sources.keyed import BATCH_COLUMN, COMMITTED, KeyedTable
from marketmill.sources.output import OutputFolder

# Declared maximum lengths of the key columns.
MAX_NAME_LENGTH = 10
MAX_TICKER_LENGTH = 10
MAX_PERIOD_LENGTH = 16

SERIES_FACTORS = (RETURN, *FISCAL_FACTORS)


def name_table(output: OutputFolder) -> KeyedTable:
    """Return the ``names`` table, which maps each name to its value and source batch."""
    schema = f"name string, i int, {BATCH_COLUMN} int"
    return KeyedTable(output, "names", schema, "name", MAX_NAME_LENGTH, summed=["i"])


def refused_name_table(output: OutputFolder) -> IndexedTable:
    """Return the table of all names that appeared in rejected batches."""
    return IndexedTable(output, "names_of_refused_batches", "name string", "name")


def load_batches(
    inserts: DataFrame,
    output: OutputFolder,
    append: bool = False,
    index_refused: bool = False,
) -> DataFrame:
    """Load the batches and return each batch's status with the table's running totals.

    The table is recreated unless ``append`` is set. The names that caused each batch to be rejected
    are written to ``refused_names``. ``index_refused`` also maintains :func:`refused_name_table`,
    which lets a lookup report why a key was not found.
    """
    table = name_table(output)
    rejected_table = refused_name_table(output)
    batch_aggs = (count("*").alias("n_rows"), zeroifnull(F.sum("i")).alias("total"))
    if not append:
        table.recreate()
        rejected_table.recreate()
    rows_before, sum_before = table.totals()

    validation = table.admit(inserts)

    def write_batches() -> None:
        if index_refused:
            indexed_names = rejected_table.fetch(inserts)
            rejected_table.insert(
                validation.refused_keys().join(indexed_names, "name", "left_anti")
            )
        table.append(inserts, validation)

    with side_jobs(output.spark) as submit:
        submit(write_batches)
        submit(output.replace_table, "refused_names", validation.offenders())
        batch_stats = validation.batches.join(
            inserts.groupBy(BATCH_COLUMN).agg(*batch_aggs), BATCH_COLUMN
        )
        batches = materialize(batch_stats.withColumn("table", lit(table.name)))
        committed_flag = (col("status") == COMMITTED).cast("bigint")
        running_totals = (
            order_rows(batches, [BATCH_COLUMN], within=["table"])
            .with_running_sum("rows_so_far", committed_flag * col("n_rows"))
            .with_running_sum("sum_so_far", committed_flag * col("total"))
        )
    return running_totals.rows().select(
        BATCH_COLUMN,
        "status",
        "n_rows",
        (col("rows_so_far") + rows_before).alias("table_rows"),
        (col("sum_so_far") + sum_before).alias("table_sum"),
    )


def compact_names(source: OutputFolder, target: OutputFolder) -> None:
    """Compact the name and rejected-name tables into empty tables in ``target``, one load each.

    Lookups open one file per load, and the table may have outgrown the first load's bucket count.
    """
    if any(
        get_table(target).totals()[0] for get_table in (name_table, refused_name_table)
    ):
        raise ValueError(f"{target.path} has a keyed table already")
    for get_table in (refused_name_table, name_table):
        get_table(target).insert(get_table(source).read())


def find_frequent_names(
    requests: DataFrame, support: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Return all names with a request share of at least ``support``, and none below ``support - error``.

    Makes one pass with a fixed-size sketch whose count error is at most ``3.5 / sketch_size`` of all
    requests. The sketch is sized for ``error / 2``, with the threshold midway between the two bounds.
    """
    threshold = support - error / 2
    sketch_size = math.ceil(7 / error)
    top_k = math.ceil(1 / (support - error))
    top_names = requests.filter(isnotnull("name")).agg(
        expr(f"approx_top_k(name, {top_k}, {max(sketch_size, top_k)})").alias("top"),
        count("*").alias("total_requests"),
    )
    name_counts = top_names.select(
        inline("top").alias("name", "approx_requests"), "total_requests"
    )
    return name_counts.filter(
        col("approx_requests") >= threshold * col("total_requests")
    )


def validate_series_keys(
    tables: Mapping[str, DataFrame], output: OutputFolder
) -> DataFrame:
    """Return the keys in the price and fiscal tables that are null, duplicated or too long.

    Overwrites ``quarantine/<table>`` with the violating rows, each tagged with the rule it violates.
    """

    def validate_table(factor: GrowthFactor) -> DataFrame:
        df = tables[factor.table]
        key_columns = [TICKER, factor.time]
        length_limits = {"ticker_too_long": (TICKER, MAX_TICKER_LENGTH)}
        if factor.is_fiscal:
            length_limits["period_too_long"] = (factor.time, MAX_PERIOD_LENGTH)
        violations = materialize(find_key_violations(df, key_columns, length_limits))
        output.replace_table(
            f"quarantine/{factor.table}",
            find_violating_rows(df, violations, key_columns),
        )
        return violations.select(
            lit(factor.table).alias("source_table"),
            "violation",
            TICKER,
            col(factor.time).cast("string").alias("time_label"),
            "n_rows",
        )

    checks = (
        partial(validate_table, factor)
        for factor in SERIES_FACTORS
        if factor.table in tables
    )
    return reduce(DataFrame.union, run_concurrently(output.spark, *checks))
