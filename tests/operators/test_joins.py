import pytest
from pyspark.sql import Window
from pyspark.sql.functions import assert_true, col, lag

from marketmill.operators.constraints import find_key_violations, find_violating_rows
from marketmill.operators.hot_keys import find_hot_keys
from marketmill.operators.joins import salted_join
from marketmill.operators.latest import get_latest_records, get_latest_by_series
from marketmill.runtime import SMALL_GROUP_ROWS_SETTING
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    get_max_partition_fraction,
    setting,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_groups, how):
    keys = [1] * 60 + [2] * 30 + [None] * 30 + [3, 4]
    left_df = create_df(
        spark, "k bigint, n int", [(key, n % 7) for n, key in enumerate(keys)]
    )
    right_df = create_df(
        spark, "k int, label string", [(1, "a"), (1, "b"), (3, "c"), (None, "d")]
    )
    assert_same_rows(
        salted_join(left_df, right_df, "k", how), left_df.join(right_df, "k", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_applies_extra_join_condition(spark, tiny_groups, how):
    left_df = create_df(
        spark, "k int, n int", [(1, n % 7) for n in range(60)] + [(2, 0), (None, 0)]
    )
    right_df = create_df(spark, "k int, low int", [(1, 3), (1, 5), (2, 1), (None, 0)])
    condition = col("n") >= col("low")
    expected_df = left_df.join(
        right_df, [left_df.k == right_df.k, condition], how
    ).drop(right_df.k)
    assert_same_rows(salted_join(left_df, right_df, "k", how, condition), expected_df)


def test_broadcast_join_skips_salting(spark):
    df = spark.range(2_000).selectExpr("id % 2 AS id")
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 5}):
        plan = get_executed_plan(salted_join(df, spark.range(9), "id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_hot_key_is_spread_across_partitions(spark, as_on_a_cluster):
    left_df = spark.range(20_000).selectExpr("if(id % 4 = 0, id, 0) AS k", "id AS n")
    right_df = spark.range(20_000).toDF("k")
    assert get_max_partition_fraction(left_df.join(right_df, "k")) > 0.7
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 500}):
        assert get_max_partition_fraction(salted_join(left_df, right_df, "k")) < 0.3


def test_precomputed_counts_skip_sampling_and_salt_keys_of_any_size(
    spark, as_on_a_cluster
):
    left_df = spark.range(2_000).selectExpr("if(id % 4 = 0, id, 0) AS k", "id AS n")
    right_df = spark.range(2_000).toDF("k")
    counts_df = left_df.groupBy("k").count()
    joined_df = salted_join(left_df, right_df, "k", counts=counts_df)
    assert_same_rows(joined_df, left_df)
    assert get_max_partition_fraction(joined_df) < 0.3
    failing_df = left_df.filter(assert_true(col("n") < 0).isNull())
    assert salted_join(failing_df, right_df, "k", counts=counts_df).columns == [
        "k",
        "n",
    ]


def test_hot_key_limit_scales_with_shuffle_partitions(spark, tiny_groups):
    df = spark.range(12_100).selectExpr("if(id < 12000, id % 1000, id) AS k")
    assert not find_hot_keys(df, ["k"]).is_complete
    with setting(spark, {"spark.sql.shuffle.partitions": 300}):
        hot_keys = find_hot_keys(df, ["k"])
    assert hot_keys.is_complete
    actual_df = df.select(
        col("k") < 1000,
        hot_keys.is_hot().alias("hot"),
        hot_keys.n_tasks().alias("tasks"),
    )
    assert_same_rows(actual_df.distinct(), [(True, True, 3), (False, False, 1)])


def test_salted_join_supports_map_and_variant_columns(spark, tiny_groups):
    df = spark.range(40).selectExpr(
        "0L AS k", "struct(map(id, 1)) AS m", "parse_json('1') AS v"
    )
    assert salted_join(df, spark.range(2).toDF("k"), "k").count() == 40


def test_rejects_join_types_that_preserve_replicated_side(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), "id", "full")


def test_latest_records_keep_whole_row_and_rank_nulls_lowest(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, None),
        ("b", None, 5),
        ("b", 0, 1),
        ("b", 0, 2),
        (None, 1, 1),
    ]
    latest_df = get_latest_records(
        create_df(spark, "k string, version int, x int", rows * 2), ["k"], ["version"]
    )
    assert_same_rows(latest_df, [("a", 2, None), ("b", 0, 2), (None, 1, 1)])


@pytest.mark.parametrize("n_long_series", [0, 2, 300])
def test_latest_by_series_handles_any_series_length(spark, tiny_groups, n_long_series):
    rows = [
        (series, n % 3, n % 5) for series in range(n_long_series) for n in range(12)
    ]
    rows += [(-1, 1, 2), (-1, 1, None), (None, 1, 1), (None, None, 4), (None, None, 3)]
    df = create_df(spark, "series int, day int, x int", rows)
    expected_df = df.groupBy("series", "day").max("x")
    assert_same_rows(get_latest_by_series(df, "series", "day", ["x"]), expected_df)


def test_window_after_latest_by_series_adds_no_shuffle(spark):
    df = spark.range(999).selectExpr("id % 90 AS series", "id % 7 AS day", "id AS x")
    previous = lag("x").over(Window.partitionBy("series").orderBy("day"))
    plan = get_executed_plan(
        get_latest_by_series(df, "series", "day").withColumn("before", previous)
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("n_rows", [30_000, 90_000])
def test_partition_size_stays_bounded_as_series_count_grows(spark, n_rows):
    df = spark.range(n_rows).selectExpr("id div 10 AS series", "id % 10 AS day")
    previous = lag("day").over(Window.partitionBy("series").orderBy("day"))
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 50}):
        lagged_df = get_latest_by_series(df, "series", "day").withColumn(
            "before", previous
        )
    assert get_executed_plan(lagged_df).count("Exchange") == 1
    assert (
        lagged_df.count() == n_rows
        and get_max_partition_fraction(lagged_df) * n_rows < 2_500
    )


def test_key_can_violate_multiple_constraints(spark):
    rows = [
        ("ok", 1, 0),
        ("long", 1, 1),
        ("long", 1, 2),
        ("ok", None, 3),
        ("ok", None, 4),
    ]
    df = create_df(spark, "name string, part int, x int", rows)
    key_columns = ["name", "part"]
    violations_df = find_key_violations(df, key_columns, {"too_long": ("name", 3)})
    expected = [("long", 1, "repeated_key", 2), ("long", 1, "too_long", 2)]
    assert_same_rows(violations_df, [*expected, ("ok", None, "null_key", 2)])
    violating_rows = find_violating_rows(df, violations_df, key_columns).collect()
    assert sorted(row.x for row in violating_rows) == [1, 1, 2, 2, 3, 4]
