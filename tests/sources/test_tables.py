"""Test declared schemas, output directories and database tables."""

import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketmill.sources.catalog import SchemaError, conform_to_schema
from tests.support.frames import assert_same_rows, create_df


def test_columns_are_resolved_by_name_and_upcast(spark):
    df = create_df(spark, "extra int, PRICE float, n smallint", [(0, 1.5, 2)])
    conformed_df = conform_to_schema(df, "n bigint, price double", "quotes")
    assert conformed_df.dtypes == [("n", "bigint"), ("price", "double")]
    assert_same_rows(conformed_df, [(2, 1.5)])


def test_timestamp_ltz_is_converted_to_local_timestamp_ntz(spark):
    df = spark.sql("SELECT timestamp_ltz '2012-03-08 18:00:00' AS loaded_at")
    conformed_df = conform_to_schema(df, "loaded_at timestamp_ntz", "quotes")
    assert_same_rows(conformed_df, [(datetime.datetime(2012, 3, 8, 18),)])


def test_all_schema_errors_are_reported_together(spark):
    with pytest.raises(
        SchemaError, match="quotes: n is bigint, not int; day is missing"
    ):
        conform_to_schema(create_df(spark, "n bigint", []), "n int, day date", "quotes")


@pytest.mark.parametrize("name", ["", ".", "..", "a/../..", "/a"])
def test_replace_table_rejects_output_root_and_path_traversal(spark, output, name):
    with pytest.raises(ValueError):
        output.replace_table(name, spark.range(1))


def test_replace_table_preserves_other_tables(spark, output):
    output.replace_tables({"a": spark.range(3), "b": spark.range(2)})
    output.replace_table("a", spark.range(1))
    assert [output.read_table(name).count() for name in "ab"] == [1, 2]


def test_clustering_sorts_rows_and_splits_skewed_key_across_files(
    spark, output, as_on_a_cluster
):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 50, id * 37 % 101) AS k"
    )
    output.replace_table("by_k", df, cluster_by=["k"])
    part_files = sorted(Path(output.path_of("by_k")).glob("part-*"))
    keys_per_file = [pq.read_table(file)["k"].to_pylist() for file in part_files]
    assert sum(keys_per_file, []) == sorted(k for (k,) in df.collect())
    assert max(map(len, keys_per_file)) < 2500
