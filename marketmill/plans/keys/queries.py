"""Key and constraint queries that read input tables from a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketmill.plans.keys import loading
from marketmill.sources.catalog import read_table, read_tables
from marketmill.sources.output import OutputFolder


def keyed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load batches into a table with a primary key and return each batch's status."""
    inserts = read_table(spark, data_dir, "key_inserts")
    return loading.load_batches(inserts, OutputFolder.scratch(spark))


def keyed_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed table and look up all requested keys in a single join."""
    tables = read_tables(spark, data_dir, ["key_inserts", "key_lookups"])
    keyed_table = loading.name_table(OutputFolder.scratch(spark))
    keyed_table.append(tables["key_inserts"])
    results = keyed_table.look_up(tables["key_lookups"].select("request_id", "name"))
    return results.select("request_id", "name", "is_found", "i")


def approx_frequent_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return names that account for at least 0.5% of requests, with approximate counts."""
    return loading.find_frequent_names(read_table(spark, data_dir, "key_lookups"))


def series_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are null, duplicated or too long in the ranking's five input tables."""
    tables = read_tables(
        spark, data_dir, [factor.table for factor in loading.SERIES_FACTORS]
    )
    return loading.validate_series_keys(tables, OutputFolder.scratch(spark))
