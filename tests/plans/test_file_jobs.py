import datetime
from collections import defaultdict

import pytest

from marketmill.functions.delimited import Dialect
from marketmill.plans.factors import FISCAL_FACTORS
from marketmill.plans.files import handling, imports, statements
from marketmill.plans.files import queries as files
from marketmill.sources.catalog import read_table
from marketmill.sources.delimited import read_files
from tests.support import delimited_model
from tests.support.frames import (
    assert_same_rows,
    create_df,
    read_input_rows,
    setting,
    read_part_files_text,
)

TIMESTAMP = datetime.datetime(2012, 3, 1)


def delivered(spark, *bodies):
    """Build a csv_files DataFrame from file bodies listed newest to oldest."""
    timestamps = (TIMESTAMP - datetime.timedelta(days) for days in range(len(bodies)))
    rows = [
        (n, "any", ",", '"', "\\", 0, *row)
        for n, row in enumerate(zip(bodies, timestamps))
    ]
    return create_df(spark, "csv_files", rows)


def messages(spark, *texts):
    return create_df(
        spark,
        "csv_records",
        [(n, None, text, TIMESTAMP) for n, text in enumerate(texts)],
    )


def test_reports_rejected_and_malformed_files(spark, output):
    orders = imports.import_orders(
        delivered(spark, "num\n1\nx\n\n", 'num\n2\n"3', None), output
    )
    assert_same_rows(orders.select("file_id", "num"), [(1, 2)])
    assert_same_rows(output.read_table("orders_refused"), [(0, 3, "num")])
    file_errors = output.read_table("orders_faults").select(
        "file_id", "status", "record_no"
    )
    assert_same_rows(file_errors, [(1, "cut_off", 3), (2, "no_body", None)])


def test_invalid_last_value_rejects_all_splits_of_large_file(spark, output, tmp_path):
    body = "name,num\n" + "".join(f'"a\nb",{n}\n' for n in range(5000))
    (tmp_path / "sound.csv").write_text(body)
    (tmp_path / "bad.csv").write_text(body + "c,many")
    splits = read_files(spark, f"{tmp_path}/*.csv", whole_file_bytes=0)
    orders = imports.import_orders(splits, output).select("record_no", "name", "num")
    assert_same_rows(orders, [(n + 2, "a\nb", n) for n in range(5000)])
    (rejected,) = output.read_table("orders_refused").collect()
    assert rejected.path.endswith("bad.csv") and rejected.record_no == 5002


@pytest.mark.parametrize("whole_file_bytes", [10**6, 0], ids=["whole", "in_parts"])
def test_file_conversion_preserves_record_order(
    spark, output, tmp_path, whole_file_bytes
):
    source = tmp_path / "source.csv"
    source.write_text(
        "skip\r\n" + "".join(f"{n};'5\"\r\n';\r\n" for n in range(500)), newline=""
    )
    with setting(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        splits = read_files(spark, str(source), Dialect(";", "'"), 1, whole_file_bytes)
    handling.convert_files(splits, output)
    expected = "".join(f'"{n}","5""\n",""\n' for n in range(500))
    assert read_part_files_text(output.path_of("converted")) == expected


def test_invalid_messages_are_rejected_or_abort_import(spark, output):
    imports.import_order_messages(
        messages(spark, "a,1,b,2", "a,1,b,x", '"', None), output
    )
    rejects = output.read_table("rejected_orders").select("record_text", "reason")
    assert_same_rows(
        rejects, [("a,1,b,x", "bad_num"), ('"', "open_quote"), (None, "no_text")]
    )
    with pytest.raises(imports.BadRecordError, match="record 1: bad_num"):
        imports.import_order_messages(
            messages(spark, "c", ",,,"), output, stop_at_bad_record=True
        )
    assert_same_rows(output.read_table("orders"), [(0, "a", "b", 2)])


def test_every_message_is_either_clean_or_quarantined(spark, output):
    handling.quarantine_malformed(messages(spark, 'a,"b', 'a\\"', None, ""), output)
    record_ids = [
        {row.record_id for row in output.read_table(name).collect()}
        for name in ("malformed", "clean")
    ]
    assert record_ids == [{0}, {1, 2, 3}]


def test_statement_merge_upserts_latest_figure_per_period(spark, output):
    header = "ticker,item,2009-12,2010-12,2011-12\n"
    figures = imports.statement_figures(
        delivered(
            spark, header + "A,Revenue,1,(2),n/a\nA,Staff,9", header + "A,Revenue,7,7,3"
        )
    )
    existing_rows = [
        ("A", "2009-12", 1.0),
        ("A", "2010-12", -2.0),
        ("A", "2010-12", 5.0),
    ]
    existing_rows.append((None, "TTM", 4.0))
    tables = {
        factor.table: create_df(spark, factor.table, existing_rows)
        for factor in FISCAL_FACTORS
    }
    changes = statements.merge_statements(figures, tables, output).select(
        "period", "outcome"
    )
    expected_outcomes = [
        ("2009-12", "confirmed"),
        ("2010-12", "restated"),
        ("2011-12", "inserted"),
    ]
    assert_same_rows(changes, expected_outcomes)
    expected_rows = [*existing_rows[:2], existing_rows[3], ("A", "2011-12", 3.0)]
    assert_same_rows(read_table(spark, output.path, "fiscal_revenue"), expected_rows)
    assert_same_rows(read_table(spark, output.path, "fiscal_fcf"), existing_rows)


def test_statement_figures_are_reconciled_with_fiscal_tables(spark, tables):
    statement_files = list(
        delimited_model.decoded(read_input_rows(tables, "statement_files"))
    )
    statement_files.sort(key=lambda file: (file["received_at"], file["file_id"]))
    latest_amounts = {
        (statements.FACTORS_BY_ITEM[item], ticker, period): amount
        for *_, ticker, item, period, amount, _ in delimited_model.statements(
            statement_files
        )
        if ticker and item in statements.FACTORS_BY_ITEM and amount is not None
    }
    existing_by_key = defaultdict(set)
    for factor in FISCAL_FACTORS:
        for row in read_input_rows(tables, factor.table):
            existing_by_key[factor, row["ticker_symbol"], row["period"]].add(
                row[factor.value]
            )
    expected = []
    for (factor, *key), amount in latest_amounts.items():
        existing = existing_by_key[factor, *key]
        outcome = (
            "confirmed"
            if existing == {amount}
            else "restated" if existing else "inserted"
        )
        expected.append((factor.name, *key, outcome, amount))
    changes = files.imported_statement_merge(spark, tables)
    assert_same_rows(changes.drop("old_lowest", "old_highest"), expected)
