import os
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql import SparkSession

from tests.live import StreamTestHarness
from tests.odd_shop import write_edge_case_shop
from tests.tapes import write_shop
from tillstream.config import SECRET_KEY_ENV_VAR
from tillstream.session import build_session, settings

# Disable automatic broadcast joins and partition coalescing, and use a non-UTC time zone.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/St_Johns",
}

# Jobs on small tables finish too quickly to benefit from the JVM's optimizing JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    session = build_session(
        "tillstream-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={derby_log}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def example_key():
    """Set a dummy secret key (bytes 0 to 31) for the test session."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(SECRET_KEY_ENV_VAR, bytes(range(32)).hex())
        yield


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_edge_case_shop(tmp_path_factory.mktemp("odd-shop"), seed=1)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_shop(tmp_path_factory.mktemp("empty-shop"))


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def live(spark, tmp_path) -> StreamTestHarness:
    return StreamTestHarness(spark, tmp_path)


@pytest.fixture(scope="class")
def side_by_side(request, spark):
    """Yield a function that runs a check concurrently for each selected test's ``name`` in a class.

    Spark jobs on small tables mostly wait, so a thread pool makes the class several times faster.
    """
    ensure_callback_server_started(spark.sparkContext._gateway)
    tests = (test for test in request.session.items if test.cls is request.cls)
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(os.cpu_count())

    def submit_checks(
        check: Callable[[SparkSession, str], None],
        conf: Mapping[str, str] | None = None,
    ) -> dict[str, Future]:
        def run_in_new_session(name: str) -> None:
            session = spark.newSession()
            with settings(session, conf or {}):
                check(session, name)

        return {name: pool.submit(run_in_new_session, name) for name in names}

    yield submit_checks
    pool.shutdown(cancel_futures=True)
