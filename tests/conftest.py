"""The Spark session and the data folders. ``TEST_DATA_DIR`` names the folder that holds sf0.001 and sf0.01."""

import os
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from aislecast.jobs import discover_jobs
from aislecast.session import build_session
from tests import awkward_data
from tests.support import JobRun


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("aislecast tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    return awkward_data.build(Path(small_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def start_job(spark, tmp_path_factory):
    """Submit each job once per data directory, using a thread pool because one small job leaves most cores idle.

    If ``earlier`` is given, the job waits for that upstream run and reuses its output directory.
    """
    futures = {}
    pool = ThreadPoolExecutor(4)

    def submit_job(
        name: str, data_dir: str, earlier: Future[JobRun] | None = None, **options
    ) -> Future[JobRun]:
        def run_job(job: Callable, default_dir: Path) -> JobRun:
            return JobRun.of(
                job,
                spark,
                data_dir,
                earlier.result().output_dir if earlier else default_dir,
                options,
            )

        if (name, data_dir) not in futures:
            futures[name, data_dir] = pool.submit(
                run_job, discover_jobs()[name], tmp_path_factory.mktemp(name)
            )
        return futures[name, data_dir]

    yield submit_job
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def awkward_run(start_job, awkward_dir):
    """Return a function that runs a job on the edge-case dataset and waits for its result."""
    return lambda name: start_job(name, awkward_dir).result()
