from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from marketmill import filesystem
from marketmill.sources import versions
from marketmill.sources.merged import BUCKETS_SETTING, MergedTable, hash_bucket
from marketmill.streaming.batches import BatchLog
from tests.support.frames import assert_same_rows, create_df, sum_scan_metric, setting

SCHEMA = "k int, version int, x string"
STORED_ROWS = [(1, 1, "a"), (2, 5, "b"), (11, 1, "c"), (21, 1, "d")]


class SimulatedShutdown(Exception):
    """Raised to simulate an application shutdown."""


@pytest.fixture
def table(spark, output):
    merged_table = MergedTable(output, "rows", SCHEMA, ["k"], expr("k div 10"))
    merged_table.replace(create_df(spark, SCHEMA, STORED_ROWS))
    return merged_table


@pytest.fixture
def early_compaction(monkeypatch):
    monkeypatch.setattr(versions, "FAN_IN", 2)


def count_rows_written(output, write_fn):
    files_before = set(Path(output.path).rglob("part-*.parquet"))
    write_fn()
    files_after = set(Path(output.path).rglob("part-*.parquet"))
    return sum(pq.read_metadata(file).num_rows for file in files_after - files_before)


def test_merge_keeps_latest_rows_and_writes_only_changes(spark, table, output):
    updates_df = create_df(spark, SCHEMA, [(1, 2, None), (2, 4, "late"), (35, 1, "e")])
    for n_new in (2, 0):
        assert (
            count_rows_written(output, lambda: table.merge(updates_df, ["version"]))
            == n_new
        )
        assert_same_rows(table.read(), [(1, 2, None), *STORED_ROWS[1:], (35, 1, "e")])


def test_upsert_into_large_table_writes_only_updated_rows(spark, output):
    table = MergedTable(output, "rows", SCHEMA, ["k"], hash_bucket(output, "k"))
    table.replace(
        spark.range(100_000).selectExpr("id AS k", "1 AS version", "'old' AS x")
    )
    updates_df = create_df(spark, SCHEMA, [(key * 2500, 2, "new") for key in range(40)])
    assert count_rows_written(output, lambda: table.upsert(updates_df)) == 40
    assert_same_rows(
        output.read_table("rows").groupBy("x").count(), [("old", 99_960), ("new", 40)]
    )


def test_upsert_can_empty_partition_and_replace_overwrites_table(spark, table):
    keys_df = create_df(spark, "k int", [(2,), (11,)])
    table.upsert(create_df(spark, SCHEMA, [(2, 0, "older"), (2, 0, "twice")]), keys_df)
    assert_same_rows(
        table.read(), [(1, 1, "a"), (2, 0, "older"), (2, 0, "twice"), (21, 1, "d")]
    )
    table.upsert(create_df(spark, SCHEMA, []), create_df(spark, "k int", [(21,), (2,)]))
    table.upsert(create_df(spark, SCHEMA, []))
    assert_same_rows(table.read(), [(1, 1, "a")])
    table.replace(create_df(spark, SCHEMA, [(7, 1, "anew")]))
    assert_same_rows(table.read(), [(7, 1, "anew")])


def test_compaction_preserves_updates_and_deletes(
    spark, table, output, early_compaction
):
    expected = {row[0]: row for row in STORED_ROWS}
    for step, (upsert_key, delete_key) in enumerate(
        [(3, 1), (1, 2), (12, 3), (2, 11), (3, 12), (5, 1)]
    ):
        expected[upsert_key] = (upsert_key, step, "new")
        del expected[delete_key]
        keys_df = create_df(spark, "k int", [(upsert_key,), (delete_key,)])
        table.upsert(create_df(spark, SCHEMA, [expected[upsert_key]]), keys_df)
        assert_same_rows(table.read(), expected.values())
    assert_same_rows(output.read_table("rows"), expected.values())
    assert_same_rows(
        table.read_partitions_of(create_df(spark, "k int", [(29,)])), [(21, 1, "d")]
    )
    assert len(list(Path(output.path).rglob("slot=*"))) == 3


def test_uncommitted_version_is_ignored(spark, table, monkeypatch, early_compaction):
    def interrupt(*_):
        raise SimulatedShutdown

    with monkeypatch.context() as patched, pytest.raises(SimulatedShutdown):
        patched.setattr(filesystem, "touch", interrupt)
        table.upsert(create_df(spark, SCHEMA, [(3, 1, "lost")]))
    assert_same_rows(table.read(), STORED_ROWS)
    table.upsert(create_df(spark, SCHEMA, [(22, 1, "next")]))
    assert_same_rows(table.read(), [*STORED_ROWS, (22, 1, "next")])


def test_batch_log_compacts_and_deduplicates_replayed_batches(
    spark, output, early_compaction
):
    log = BatchLog(output, "log", ["month"])
    for batch_id in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        rows = [(batch_id, batch_id % 2)] if batch_id != 2 else []
        batch_df = create_df(spark, "x int, month int", rows)
        assert_same_rows(log.store(batch_df, batch_id), rows)
    assert_same_rows(log.before(6, near=batch_df), [(0, 0), (4, 0)])
    logged_df = output.read_table("log").select("x", "batch_id")
    assert_same_rows(logged_df, [(n, n) for n in (0, 1, 3, 4, 5, 6)])
    assert len(list(Path(output.path).rglob("slot=*"))) == 3


def test_version_is_unreadable_after_its_directories_are_reused(
    spark, output, early_compaction
):
    table = versions.VersionedTable(spark, output.path_of("log"))
    latest_version = versions.FAN_IN + 1
    for version in range(1, latest_version + 1):
        table.append(spark.range(version, version + 1), version)
    assert_same_rows(
        table.read(through=latest_version - 1), [(n,) for n in range(1, latest_version)]
    )
    for version in (1, latest_version + 1):
        with pytest.raises(LookupError, match=f"version {version}"):
            table.read(through=version)


def test_point_lookup_avoids_full_bucket_scan(spark, output):
    table = MergedTable(output, "large", "id bigint", ["id"], hash_bucket(output, "id"))
    with setting(spark, {"spark.sql.files.maxRecordsPerFile": 500}):
        table.upsert(spark.range(80_000))
    keys_df = spark.range(12).union(spark.range(79_988, 80_000))
    assert_same_rows(table.rows_of(keys_df), keys_df)
    assert sum_scan_metric(table.rows_of(keys_df), "numOutputRows") < 80_000 / 4
    assert_same_rows(
        table.rows_of(spark.range(79_000, 81_000)), spark.range(79_000, 80_000)
    )


def test_table_keeps_initial_bucket_count(spark, output):
    for version, n_buckets in enumerate((3, 5)):
        with setting(spark, {BUCKETS_SETTING: n_buckets}):
            table = MergedTable(output, "rows", SCHEMA, ["k"], hash_bucket(output, "k"))
        rows = [(key, version, "x") for key in range(40)]
        table.upsert(create_df(spark, SCHEMA, rows))
    assert_same_rows(table.read(), rows)
    assert (
        len({bucket_dir.name for bucket_dir in Path(output.path).rglob("_part=*")}) == 3
    )
