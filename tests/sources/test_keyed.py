import pytest
from pyspark.sql.functions import lit

from marketmill import filesystem
from marketmill.plans.keys import loading
from marketmill.plans.keys.loading import load_batches, name_table, refused_name_table
from marketmill.runtime import SMALL_GROUP_ROWS_SETTING
from marketmill.sources import merged
from marketmill.sources.bucketed import BucketLayout
from marketmill.sources.output import OutputFolder
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    sum_scan_metric,
    setting,
)


def inserts(spark, *batches, first=1):
    rows = [
        (batch_no, name)
        for batch_no, names in enumerate(batches, first)
        for name in names
    ]
    return create_df(
        spark, "key_inserts", [(n, *row, 10) for n, row in enumerate(rows)]
    )


def read_stored_names(output):
    return sorted(row.name for row in name_table(output).read().collect())


def test_rejected_batch_inserts_no_rows(spark, output):
    batches = (
        ["a", "b"],
        ["b", "c"],
        ["c", "A"],
        ["d", "d"],
        [None, "x" * 11],
        ["d", "😀" * 10],
    )
    report_df = load_batches(inserts(spark, *batches), output)
    assert [
        (row.status, row.table_rows, row.table_sum)
        for row in sorted(report_df.collect())
    ] == [
        ("committed", 2, 20),
        ("existing_key", 2, 20),
        ("committed", 4, 40),
        ("repeated_key", 4, 40),
        ("null_key", 4, 40),
        ("committed", 6, 60),
    ]
    assert read_stored_names(output) == ["A", "a", "b", "c", "d", "😀" * 10]
    violations = [
        (2, "b", "existing_key"),
        (4, "d", "repeated_key"),
        (5, None, "null_key"),
    ]
    assert_same_rows(
        output.read_table("refused_names"), [*violations, (5, "x" * 11, "too_long")]
    )


def test_load_overwrites_table_unless_appending(spark, output):
    load_batches(inserts(spark, ["old"]), output)
    load_batches(inserts(spark, ["a"]), output)
    report_df = load_batches(
        inserts(spark, ["a", "b"], ["old"], first=2), output, append=True
    )
    assert_same_rows(
        report_df, [(2, "existing_key", 2, 1, 10), (3, "committed", 1, 2, 20)]
    )
    assert read_stored_names(output) == ["a", "old"]


def test_interrupted_load_exposes_no_partial_batches_and_can_resume(
    spark, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    inserts_df = inserts(spark, ["a", "b"], ["c", "d"], ["e"])
    load_batches(inserts_df.filter("batch_no = 1"), output)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(filesystem, "publish", interrupt)
        load_batches(inserts_df, output, append=True)
    assert read_stored_names(output) == ["a", "b"]
    load_batches(inserts_df, output, append=True)
    assert read_stored_names(output) == ["a", "b", "c", "d", "e"]


def test_resolves_chained_key_conflicts_across_thousands_of_batches(spark, output):
    # Each chained batch shares a key with the next, so its status depends on all earlier ones. The
    # first two batches share thousands of keys, and a third of the batches contend for one hot key.
    chain = [[f"k{n}", f"k{n + 1}"] for n in range(2000)]
    large_batch = [f"big{n}" for n in range(2500)]
    batches = [
        large_batch,
        [*large_batch, "k7"],
        *chain,
        *(["hot", f"own{n}"] for n in range(1000)),
    ]
    expected, stored_keys = [], set()
    for batch_no, names in enumerate(batches, 1):
        status = "committed" if stored_keys.isdisjoint(names) else "existing_key"
        stored_keys.update(names if status == "committed" else ())
        expected.append(
            (batch_no, status, len(names), len(stored_keys), 10 * len(stored_keys))
        )
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 2000}):
        assert_same_rows(load_batches(inserts(spark, *batches), output), expected)
    assert read_stored_names(output) == sorted(stored_keys)


def test_names_in_rejected_batches_are_deduplicated_across_loads(spark, output):
    load_batches(inserts(spark, ["old", "old"]), output, index_refused=True)
    load_batches(inserts(spark, ["a"], ["a", "b", None]), output, index_refused=True)
    load_batches(
        inserts(spark, ["b", "c", "c"], ["d"]), output, append=True, index_refused=True
    )
    assert_same_rows(refused_name_table(output).read(), [("a",), ("b",), ("c",)])


@pytest.fixture(scope="module")
def large_table(spark, tmp_path_factory):
    """Build a table of 60,000 names from three loads with overlapping key ranges."""
    table = name_table(
        OutputFolder(spark, str(tmp_path_factory.mktemp("keyed") / "it's 100%"))
    )
    for batch_no in range(3):
        df = spark.range(batch_no, 60_000, 3).selectExpr(
            "'k' || id AS name", "int(id) AS i"
        )
        table.insert(df.withColumn("batch_no", lit(batch_no)))
    return table


def test_point_lookup_skips_most_rows(spark, large_table):
    def fetch(*names):
        return large_table.fetch(
            create_df(spark, "name string", [(name,) for name in names])
        )

    assert_same_rows(fetch("k31337", "k31337", None), [("k31337", 31337, 2)])
    assert sum_scan_metric(large_table.read(), "numFiles") == 24
    # One bucket per load is opened, and the Bloom filters skip two of those three files.
    assert sum_scan_metric(fetch("k31337"), "numOutputRows") < 1.2 * 60_000 / 24
    assert (
        sum_scan_metric(fetch(*(f"k3{n}x" for n in range(12))), "numOutputRows")
        < 60_000 / 8
    )


def test_large_lookup_does_not_shuffle_stored_table(
    spark, large_table, as_on_a_cluster
):
    keys_df = spark.range(3000).selectExpr(
        "id", "'k' || if(id % 3 = 0, 7, id * 30) AS name"
    )
    with setting(spark, {"spark.sql.shuffle.partitions": 13}):
        plan = get_executed_plan(large_table.fetch(keys_df))
        actual_df = large_table.look_up(keys_df).select("id", "is_found", "i")
        values = [
            7 if n % 3 == 0 else 30 * n if n < 2000 else None for n in range(3000)
        ]
        assert_same_rows(
            actual_df, [(n, i is not None, i) for n, i in enumerate(values)]
        )
    plan_above_scan = plan.partition("FileScan")[0]
    assert "Join" in plan_above_scan and "Exchange" not in plan_above_scan


def test_fetch_prunes_buckets_when_keys_exceed_list_limit(
    spark, large_table, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_LISTED_KEYS", 1)
    actual_df = large_table.fetch(
        create_df(spark, "name string", [("k7",), ("k8",), (None,)])
    )
    assert_same_rows(actual_df, [("k7", 7, 1), ("k8", 8, 2)])
    assert sum_scan_metric(actual_df, "numFiles") <= 2 * 3


def test_totals_do_not_scan_table(large_table, monkeypatch):
    monkeypatch.delattr(BucketLayout, "read")
    assert large_table.totals() == [60_000, sum(range(60_000))]


def test_compacted_copy_has_one_file_per_bucket(spark, large_table, output):
    with setting(spark, {merged.BUCKETS_SETTING: 5}):
        loading.compact_names(large_table.output, output)
    compacted = name_table(output)
    assert (compacted.totals(), sum_scan_metric(compacted.read(), "numFiles")) == (
        large_table.totals(),
        5,
    )
    assert_same_rows(
        compacted.fetch(create_df(spark, "name string", [("k7",)])), [("k7", 7, 1)]
    )
    with pytest.raises(ValueError, match="already"):
        loading.compact_names(large_table.output, output)
