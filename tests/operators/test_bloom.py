import pytest

from marketmill.operators.bloom import bloom_filter_rows, bloom_anti_join
from tests.support.frames import get_executed_plan


@pytest.mark.parametrize(
    "max_blocks, most_extra, join",
    [
        (2**20, 0.003, "BroadcastHashJoin"),
        (40, 0.4, "BroadcastHashJoin"),
        (30, 0, "SortMergeJoin"),
    ],
    ids=["roomy", "full", "overfull"],
)
def test_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, as_on_a_cluster, max_blocks, most_extra, join
):
    df = spark.range(100_000).selectExpr(
        "id", "string(id % 9) AS a", "struct(id div 9) AS b"
    )
    filtered_df = bloom_filter_rows(
        df, df.filter("id % 20 = 0").select("b", "a"), max_blocks
    )
    ids = {row.id for row in filtered_df.collect()}
    assert filtered_df.columns == df.columns and ids >= set(range(0, 100_000, 20))
    assert len(ids) - 5000 <= most_extra * 95_000
    assert join in get_executed_plan(filtered_df)


def test_empty_key_set_returns_no_rows(spark, as_on_a_cluster):
    assert bloom_filter_rows(spark.range(100), spark.range(0)).isEmpty()


def test_anti_join_does_not_treat_false_positives_as_matches(spark, tiny_groups):
    df = spark.range(3000).selectExpr("id", "nullif(id div 2, 7) AS key")
    keys_df = spark.range(0, 1500, 3).toDF("key")
    unmatched_df = bloom_anti_join(df, keys_df, max_blocks=4)
    assert unmatched_df.columns == df.columns
    assert sorted(row.id for row in unmatched_df.collect()) == [
        n for n in range(3000) if n // 2 % 3
    ]
