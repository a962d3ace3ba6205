import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from pannier.session import build_session
from tests.awkward import write_edge_case_tables

JVM_SETTINGS = {
    # Disable the optimising JIT compiler, which costs more than it saves on thousands of tiny queries.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.stage.maxConsecutiveAttempts": "100",
}

_OUTCOME_KEY = pytest.StashKey[Future]()


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        **JVM_SETTINGS,
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a half-hour offset and daylight saving time to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of a dataset with enough baskets to measure model quality."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def together(request) -> Callable[[Callable[[str], None]], None]:
    """Run a test's check concurrently for all selected values of its `name` parameter, and report the current case's outcome.

    Jobs on tiny tables are dominated by Spark planning and scheduling, so several take little longer than one.
    """

    def run_concurrently(check: Callable[[str], None]) -> None:
        if _OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[_OUTCOME_KEY] = pool.submit(
                            check, item.callspec.params["name"]
                        )
        request.node.stash[_OUTCOME_KEY].result()

    return run_concurrently
