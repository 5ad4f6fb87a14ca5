from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from hazeline.plans.catalog import get_all_queries
from hazeline.sources import versions
from tests import awkward_tables, stops

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Deliberately far from UTC: results must not depend on the session time zone.
    "spark.sql.session.timeZone": "America/Denver",
    # The remaining settings only speed up the many small jobs in a test run.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("hazeline-tests")
        .config(map=TEST_SETTINGS)
    )
    session = builder.config(
        "spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared"))
    ).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_publishing() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(versions, "create_marker", stops.create_marker_unless_stopped)
        yield


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the path of sample tables large enough to evaluate sketch and model accuracy."""
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(
        tmp_path_factory.mktemp("odd"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tables(request: pytest.FixtureRequest, inputs: str) -> str:
    """Return the table directory from the fixture named by the test's `inputs` parameter."""
    return request.getfixturevalue(inputs)


@pytest.fixture
def result(
    started_queries: dict[tuple[str, str], Future], name: str, inputs: str
) -> pa.Table:
    """Return the query result for the test's `name` and `inputs` parameters."""
    return started_queries[name, inputs].result()


@pytest.fixture(scope="module")
def started_queries(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the queries for a module's selected tests concurrently, since small jobs leave most cores idle."""

    def run_query(name: str, input_dir: str) -> pa.Table:
        return get_all_queries()[name](spark, input_dir).toArrow()

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    cases = dict.fromkeys(
        (test.callspec.params["name"], test.callspec.params["inputs"]) for test in tests
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, inputs): pool.submit(
                run_query, name, request.getfixturevalue(inputs)
            )
            for name, inputs in cases
        }
        pool.shutdown(cancel_futures=True)


def _sample_tables_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {scale}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)
