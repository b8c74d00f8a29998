"""Test queries that can be expressed in SQL against DuckDB reference results."""

import csv
import io
import re

import pytest

from marketmill.plans.files import duckdb_sql as files_sql
from marketmill.plans.files import queries as files
from marketmill.plans.keys import queries as keys
from marketmill.plans.prices import queries as prices
from marketmill.plans.ranking import queries as ranking
from marketmill.streaming import queries as streams
from tests.support.frames import assert_same_rows, run_sql, to_tuples


def test_typed_export_matches_sql_ignoring_double_formatting(spark, tables):
    exported_df = files.typed_table_export(spark, tables)
    idx = exported_df.columns.index("fx_rate")

    def cast_rate_to_float(rows):
        return [
            (*r[:idx], r[idx] and float(r[idx]), *r[idx + 1 :]) for r in to_tuples(rows)
        ]

    expected = run_sql(tables, files_sql.TYPED_TABLE_EXPORT)
    assert_same_rows(
        cast_rate_to_float(exported_df), cast_rate_to_float(expected), tolerance=0
    )


def test_encoded_export_matches_python_csv_writer(spark, tables):
    rendered = to_tuples(
        run_sql(tables, files_sql.TYPED_TABLE_EXPORT).select(
            files.ENCODED_EXPORT_COLUMNS
        )
    )
    records = {"header": files.ENCODED_EXPORT_COLUMNS} | {
        fields[0]: fields for fields in rendered
    }
    expected = []
    for encoding in files.EXPORT_ENCODINGS:
        for key, fields in records.items():
            unencodable = [
                char for char in "".join(fields) if not char.encode(encoding, "ignore")
            ]
            sanitized = [
                f.translate(dict.fromkeys(map(ord, unencodable), "?")) for f in fields
            ]
            csv.writer(buffer := io.StringIO(), "unix").writerow(sanitized)
            round_trip_fields = [re.sub(r"\r\n?", "\n", field) for field in sanitized]
            out_hex = buffer.getvalue().encode(encoding).hex().upper()
            expected.append(
                (encoding, key, out_hex, len(unencodable), round_trip_fields)
            )
    assert_same_rows(files.csv_encoded_export(spark, tables), expected)
