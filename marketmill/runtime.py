"""Spark runtime utilities for task sizing, shared scratch space and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from marketmill.filesystem import TemporaryFolder
from marketmill.functions.arrays import constant_array

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SMALL_GROUP_ROWS_SETTING = "spark.marketmill.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 25_000
SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20
MAX_CONCURRENT_JOBS = 16

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_small_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that one task processes without splitting."""
    return int(spark.conf.get(SMALL_GROUP_ROWS_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketmill-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return the path of a new temporary folder under the checkpoint directory.

    It is removed when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_dir(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, remove the scratch folders created in the block. For long-running applications."""
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and reload it, to truncate lineage and survive executor loss.

    Unlike a checkpoint, the Parquet copy is compressed, supports column pruning and gives the
    optimizer accurate size statistics. ``compression`` overrides the session's codec.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None, compression: str | None = None
) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count rows matching ``condition`` (default: all) in one pass."""
    observation = Observation()
    count_expr = count_if(lit(True) if condition is None else condition).alias("n")
    return (
        materialize(df.observe(observation, count_expr), compression),
        observation.get["n"],
    )


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs a Spark action in a background thread.

    On exit, wait for all submitted actions and re-raise the exception if one failed.
    """
    futures: list[Future] = []

    def submit(action: Callable, *args) -> Future:
        thread_target = inheritable_thread_target(spark)(partial(action, *args))
        futures.append(pool.submit(copy_context().run, thread_target))
        return futures[-1]

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with side_jobs(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame of settings or fitted values as literals, avoiding Python workers."""
    struct_type = StructType.fromDDL(schema)
    values = constant_array(
        (dict(zip(struct_type.names, row)) for row in rows), struct_type.simpleString()
    )
    return spark.range(1, numPartitions=1).select(inline(values))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive parsing.

    Spark sizes tasks by bytes, which would leave most cores idle. Larger inputs are unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = df._jdf.queryExecution().analyzed().stats().sizeInBytes()
    if (
        n_bytes < n_cores * SMALL_INPUT_BYTES_PER_CORE
        and 0 < len(df.inputFiles()) < n_cores
    ):
        return df.repartition(n_cores)
    return df


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown through a plain projection copies the projected expressions into the
    filter. The optimizer does not do this for the output of a generator.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so executors need not import the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
