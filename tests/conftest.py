import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from marketmill.runtime import SMALL_GROUP_ROWS_SETTING
from marketmill.session import build_session
from marketmill.sources.output import OutputFolder
from tests.support.frames import setting
from tests.support.odd_tables import write_edge_case_tables
from tests.support.runs import run_queries_concurrently

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # The test tables are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a time zone with DST to catch any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd_tables")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "odd"])
def tables(request, spark):
    """Yield an input directory: sample data, or edge-case data with large groups split."""
    if request.param == "sample":
        yield request.getfixturevalue("data_dir")
    else:
        with setting(spark, {SMALL_GROUP_ROWS_SETTING: 40, **NO_BROADCAST}):
            yield request.getfixturevalue("odd_dir")


@pytest.fixture(scope="module")
def results_by_folder():
    return {}


@pytest.fixture
def result(request, spark, tables, query, results_by_folder):
    """Return the result of ``query`` on ``tables``. A module's selected queries run concurrently."""
    if tables not in results_by_folder:
        selected_queries = dict.fromkeys(
            test.callspec.params["query"]
            for test in request.session.items
            if test.module is request.module and "result" in test.fixturenames
        )
        results_by_folder[tables] = run_queries_concurrently(
            spark, selected_queries, tables
        )
    return results_by_folder[tables][query].result()


@pytest.fixture
def output(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size threshold so that small inputs trigger splitting and salting."""
    with setting(spark, {SMALL_GROUP_ROWS_SETTING: 5, **NO_BROADCAST}):
        yield


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and AQE partition coalescing to mimic large-table plans."""
    with setting(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False, **NO_BROADCAST}
    ):
        yield


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
