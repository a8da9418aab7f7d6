from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import JobResult, write_tables
from tests.odd_tables import generate_edge_case_tables
from tillbook.session import build_session

# The optimising JIT compiler costs more than it saves on thousands of tiny jobs.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_configure():
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1"
        )


@pytest.fixture(scope="session")
def spark():
    """Build a Spark session in a time zone with DST, which must not affect any result."""
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in reversed(original_settings.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def no_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data(request, tables) -> str:
    """Return the data directory for a test marked with ``parametrize_jobs``."""
    return request.getfixturevalue(tables)


@pytest.fixture(scope="module")
def started_jobs(request, spark):
    """Run the jobs of the module's selected tests concurrently, as one job leaves cores idle."""

    def run_job(job, data_dir):
        df = job(spark, data_dir)
        return JobResult(df.dtypes, df.collect())

    cases = dict.fromkeys(
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(run_job, job, request.getfixturevalue(tables))
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_jobs, job, tables) -> JobResult:
    """Return the job result for a test marked with ``parametrize_jobs``."""
    return started_jobs[job, tables].result()
