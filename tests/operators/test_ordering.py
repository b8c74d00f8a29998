import datetime
import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, count_distinct, lag, row_number

from marketmill.operators import ordering, slices
from marketmill.operators.ordering import highest_first, lowest_first, order_rows
from marketmill.operators.quantiles import exact_medians
from marketmill.runtime import SMALL_GROUP_ROWS_SETTING, materialize
from tests.support.frames import (
    assert_same_rows,
    count_shuffles,
    get_executed_plan,
    create_df,
    get_max_partition_fraction,
    setting,
    to_tuples,
)


@pytest.mark.parametrize("n_values", [1, 4, 1000], ids=["copies", "ties", "distinct"])
def test_sliced_groups_match_per_group_window_results(spark, tiny_groups, n_values):
    rng = random.Random(n_values)
    groups = ["hot"] * 6 + ["a", "é", "😀", "", None]
    rows = [(rng.choice(groups), rng.randrange(n_values)) for _ in range(400)] + [
        ("once", 7)
    ]
    expected = []
    for group in {group for group, _ in rows}:
        values = sorted(value for row_group, value in rows if row_group == group)
        running_sums = itertools.accumulate(values)
        for position, (value, previous, running_sum) in enumerate(
            zip(values, [None, *values], running_sums), 1
        ):
            expected.append(
                (
                    group,
                    value,
                    previous,
                    position,
                    len(values),
                    running_sum,
                    sum(values),
                )
            )

    result = (
        order_rows(create_df(spark, "g string, x int", rows), ["x"], within=["g"])
        .with_previous("before", "x")
        .with_position("place", total="n")
        .with_running_sum("so_far", col("x"), total="in_all")
        .rows()
    )
    assert_same_rows(result.withColumn("before", col("before.x")), expected)


@pytest.mark.parametrize("keys, sign", [(lowest_first, 1), (highest_first, -1)])
def test_nulls_sort_last_in_both_directions(spark, tiny_groups, keys, sign):
    values = [n / 7 for n in range(-40, 40)] + [math.inf, -math.inf, 5e-324]
    df = create_df(spark, "x double", [(x,) for x in [None, *values]])
    sorted_values = [*sorted(values, key=lambda x: sign * x), None]
    assert_same_rows(
        order_rows(df, keys("x")).with_position("n").rows(),
        zip(sorted_values, range(1, 99)),
    )


@pytest.mark.parametrize("slice_rows", [7, 40, 250])
def test_signed_zeros_get_consecutive_row_numbers(spark, slice_rows):
    rng = random.Random(slice_rows)
    values = [rng.choice([0.0, -0.0]) for _ in range(460)] + [
        n - 120.5 for n in range(240)
    ]
    df = create_df(
        spark, "g string, x double", [("hot", x) for x in rng.sample(values, 700)]
    )
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: slice_rows}):
        numbered_df = (
            order_rows(df, ["x"], within=["g"]).with_position("n", total="of").rows()
        )
    actual = sorted((row.n, row.x, row.of) for row in numbered_df.collect())
    assert actual == [(n, x, 700) for n, x in enumerate(sorted(values), 1)]


def test_row_numbers_continue_across_empty_slice(spark, monkeypatch):
    df = create_df(spark, "x string", [(x,) for x in "abbbcd"])
    df = df.select(collate("x", "UTF8_LCASE").alias("x"))
    # The two boundaries are distinct strings that collate as equal, so the slice between is empty.
    (group_hash,) = df.select(slices._group_hash([])).first()
    boundaries = slices.SliceBoundaries(
        {group_hash: ['{"x":"b"}', '{"x":"B"}']}, df.schema, n_tasks=3
    )
    monkeypatch.setattr(ordering, "sample_slices", lambda *_: boundaries)
    numbered_df = order_rows(df, ["x"]).with_position("n", total="of").rows()
    assert_same_rows(numbered_df.drop("x"), [(n, 6) for n in range(1, 7)])


def test_timestamp_boundaries_keep_microsecond_precision(spark, tiny_groups):
    start = datetime.datetime(2012, 3, 11, 2, 30)
    timestamps = [start + datetime.timedelta(microseconds=n) for n in range(100)]
    df = create_df(spark, "t timestamp_ntz", [(ts,) for ts in reversed(timestamps)])
    lagged_df = (
        order_rows(df, ["t"])
        .with_previous("before", "t")
        .rows()
        .select("t", "before.t")
    )
    assert_same_rows(lagged_df, zip(timestamps, [None, *timestamps]))


@pytest.mark.parametrize("rows", [[], [(3,)]])
def test_numbers_empty_and_single_row_inputs(spark, rows):
    numbered_df = (
        order_rows(create_df(spark, "x int", rows), ["x"]).with_position("n").rows()
    )
    assert_same_rows(numbered_df, [(x, 1) for (x,) in rows])


@pytest.mark.parametrize("value", ["id", "0"], ids=["distinct", "copies"])
def test_skewed_group_is_split_across_partitions(spark, as_on_a_cluster, value):
    df = materialize(spark.range(20_000).selectExpr("'hot' AS g", f"{value} AS x"))
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 500}):
        numbered_df = order_rows(df, ["x"], within=["g"]).with_position("n").rows()
    assert get_max_partition_fraction(numbered_df.filter("n > 0")) < 0.35
    assert numbered_df.agg(count_distinct("n"), F.max("n")).first() == (20_000, 20_000)


@pytest.mark.parametrize("within", [[], ["g"]], ids=["whole_table", "groups"])
def test_slices_balance_partitions_in_one_shuffle(spark, as_on_a_cluster, within):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, -1, id % 997) AS g", "id"
    )
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 500}):
        lagged_df = (
            order_rows(df, ["id"], within).with_previous("before", "id").rows("task")
        )
    assert get_max_partition_fraction(lagged_df.filter("before.id < id")) < 0.2
    assert (
        count_shuffles(
            get_executed_plan(lagged_df.groupBy(*within, "task").agg(F.max("before")))
        )
        == 1
    )


def test_plan_stays_small_with_many_slice_boundaries(spark, monkeypatch):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, id % 999, -1) AS g", "id")
    monkeypatch.setattr(slices, "SLICES_PER_PARTITION", 4096)
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 10}):
        ordered = order_rows(df, ["id"], within=["g"])
    n_boundaries = sum(map(len, ordered._slices.cuts.values()))
    numbered_df = (
        ordered.with_previous("before", "id").with_position("n", total="of").rows()
    )
    assert (
        len(numbered_df._jdf.queryExecution().optimizedPlan().toString())
        < 29_000
        < n_boundaries
    )

    window = Window.partitionBy("g").orderBy("id")
    expected = df.select(
        "*",
        lag("id").over(window),
        row_number().over(window),
        count("*").over(Window.partitionBy("g")),
    )
    actual = numbered_df.select("g", "id", "before.id", "n", "of")
    assert sorted(to_tuples(actual)) == sorted(to_tuples(expected))


def test_medians_are_exact(spark, tiny_groups):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(60) for _ in range(key)] for key in (1, 2, 3, 4, 150, 151)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    medians = exact_medians(
        create_df(spark, "k int, x int", [*rows, (0, None)]), "k", "x"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(x) for key, x in groups.items()
    }
