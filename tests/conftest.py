from __future__ import annotations

import os
import sys
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from freightdock.catalog import named_queries
from freightdock.runtime import CHECKPOINT_SETTING, build_session
from freightdock.sources.warehouse import Warehouse
from tests import invented

# Test time is dominated by query planning, so the JVM's optimising compiler only adds overhead.
# Hadoop spawns a process for each local file it writes, and vfork is the cheapest launch mechanism.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    + " -Djdk.lang.Process.launchMechanism=vfork" * (sys.platform == "linux")
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    derby_log_option = f'-Dderby.stream.error.file="{spark_dir / "derby.log"}"'
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_SETTING: str(spark_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to expose time-zone-dependent arithmetic.
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} {derby_log_option}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(test_data: Path) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = invented.generate_messy_tables(
        invented.read_rows(sample_dir, "mapping_rules"), seed=1
    )
    return invented.write_tables(tmp_path_factory.mktemp("messy"), **tables)


@pytest.fixture(scope="session")
def partitioned_dir(spark: SparkSession, messy_dir: str, tmp_path_factory) -> str:
    """Return a copy of ``messy_dir`` with the stored tables partitioned."""
    return invented.write_partitioned(
        spark, messy_dir, tmp_path_factory.mktemp("partitioned")
    )


@pytest.fixture(scope="session", params=["sample_dir", "messy_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Provide realistic data, then small synthetic tables with duplicate keys and invalid cells."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark: SparkSession, request: pytest.FixtureRequest):
    """Return a function that gets a named query's result for a data directory.

    On tables this small, a single query leaves most cores idle, so the first call for a directory
    runs the queries of all selected tests concurrently. A query's exception is raised only in the
    test that requests its result.
    """
    queries = named_queries()
    dependent_tests = [
        item for item in request.session.items if "result_of" in item.fixturenames
    ]

    def run_query(name: str, directory: str) -> DataFrame:
        result_df = queries[name](spark, directory)
        result_df.collect()
        return result_df

    @cache
    def run_selected_queries(directory: str) -> dict[str, Future]:
        is_partitioned = Path(directory).name.startswith("partitioned")
        query_names = dict.fromkeys(
            item.callspec.params["name"]
            for item in dependent_tests
            if ("partitioned_dir" in item.fixturenames) == is_partitioned
        )
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(run_query, name, directory) for name in query_names
            }

    return lambda name, directory: run_selected_queries(directory)[name].result()


@contextmanager
def _crash_on_commit(label_end: str, *, committed: bool):
    original_commit = Warehouse.commit

    def commit_or_crash(warehouse, label, *args, **kwargs):
        if committed or not label.endswith(label_end):
            entry = original_commit(warehouse, label, *args, **kwargs)
        if label.endswith(label_end):
            raise InterruptedError(label)
        return entry

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "commit", commit_or_crash)
        yield


@pytest.fixture
def stop_before():
    """Simulate a crash just before the commit whose label has the given suffix.

    The task's files have already been written at that point.
    """
    return partial(_crash_on_commit, committed=False)


@pytest.fixture
def stop_after():
    """Simulate a crash just after the commit whose label has the given suffix."""
    return partial(_crash_on_commit, committed=True)
