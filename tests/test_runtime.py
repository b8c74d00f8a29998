import threading
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, md5

from marketmill import filesystem, runtime
from tests.support.frames import get_executed_plan


def test_materialize_writes_to_checkpoint_dir_and_cleans_up_on_scope_exit(spark):
    unscoped_df = runtime.materialize(spark.range(5))
    with runtime.scratch_scope():
        (scoped_df,) = runtime.run_concurrently(
            spark, lambda: runtime.materialize(spark.range(5))
        )
    base_dir = spark.conf.get(
        runtime.CHECKPOINT_SETTING, spark.sparkContext.getCheckpointDir()
    )
    files = [df.inputFiles()[0] for df in (unscoped_df, scoped_df)]
    assert all(
        urlsplit(file).path.startswith(urlsplit(base_dir).path) for file in files
    )
    assert [filesystem.exists(spark, file) for file in files] == [True, False]


@pytest.mark.parametrize("limit, expected", [(10, 3), (0, 0)])
def test_materialize_and_count_returns_all_rows_and_match_count(spark, limit, expected):
    df, count = runtime.materialize_and_count(
        spark.range(10).limit(limit), col("id") < 3
    )
    assert (df.count(), count) == (limit, expected)


def test_background_jobs_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(runtime.run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError), runtime.side_jobs(spark) as submit:
        submit(divmod, 1, 0)


def test_spread_repartitions_only_inputs_with_few_files(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_file_df, multi_file_df = (
        runtime.materialize(spark.range(99, numPartitions=n)) for n in (1, parallelism)
    )
    assert runtime.spread(single_file_df).rdd.getNumPartitions() == parallelism
    assert runtime.spread(multi_file_df) is multi_file_df


def test_filter_pushdown_does_not_duplicate_expensive_expression(spark):
    df = runtime.with_columns_once(spark.range(9), digest=md5(col("id").cast("string")))
    assert get_executed_plan(df.filter("digest > '5'")).count("md5(") == 1
