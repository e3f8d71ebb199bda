import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from feedstats.session import build_session
from tests.tables import write_edge_case_tables, write_tables

# Test jobs are too short to benefit from the optimising JIT compiler or a concurrent garbage collector.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g -XX:MetaspaceSize=512m "
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[8]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "2",
            # The test data spans this zone's daylight saving gap. Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def side_by_side(spark) -> Iterator[Callable]:
    """Run a check concurrently for a module's selected test cases, since one small job leaves most cores idle.

    Each check receives its own Spark session and the case's parameters. Each test then waits on its own future.
    """
    # The first foreachBatch call in a process initialises shared state and is not thread-safe, so make it up front.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    pool = ThreadPoolExecutor(max_workers=5)

    def submit_checks(
        request: pytest.FixtureRequest, check: Callable[..., None]
    ) -> dict[pytest.Item, Future]:
        cases = [
            item
            for item in request.session.items
            if request.fixturename in item.fixturenames
        ]
        return {
            case: pool.submit(check, spark.newSession(), **case.callspec.params)
            for case in cases
        }

    yield submit_checks
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the sample data")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
