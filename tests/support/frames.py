"""Helpers for building small test tables and comparing results."""

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketmill.sources.catalog import SCHEMAS


def create_arrow_table(schema, rows):
    """Build an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark, schema, rows):
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return (
        df.select(function(df["value"]).alias("result")).toArrow()["result"].to_pylist()
    )


def assert_column_results(spark, function, cases, data_type="string"):
    """Assert that a column function maps each key of ``cases`` to its expected value."""
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def write_table(folder, name, rows, part="part-0"):
    """Write rows to an input table as a single Parquet part file."""
    table_path = Path(folder) / f"{name}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(name, rows), table_path / f"{part}.parquet")


def read_input_rows(folder, name):
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def read_part_files_text(folder):
    """Concatenate the text of the part files in a folder, preserving line endings."""
    return "".join(
        part.read_bytes().decode() for part in sorted(Path(folder).glob("part-*"))
    )


def to_tuples(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def run_sql(folder, sql):
    """Run a DuckDB query against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def fetch_sql_rows(folder, sql):
    return to_tuples(run_sql(folder, sql))


def _sort_key(row):
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [
        float(f"{value:.7e}") for value in row if isinstance(value, float)
    ]


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            a != a and b != b
        )
    return a == b


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual, expected = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result, folder, sql):
    expected = run_sql(folder, sql)
    assert result.schema.names == expected.schema.names
    assert_same_rows(result, expected)


def get_max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = df.groupBy(spark_partition_id()).count().toArrow()["count"].to_pylist()
    return max(sizes) / sum(sizes)


def get_executed_plan(df):
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def sum_scan_metric(df, metric):
    """Sum a metric, such as numFiles or numOutputRows, across a query's Parquet scans."""
    with setting(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        query = df.select("*")
        query.collect()
    leaves = query._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = (node for node in nodes if "parquet" in node.nodeName())
    return sum(scan.metrics().apply(metric).value() for scan in scans)


@contextmanager
def setting(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
