"""Fixtures for Spark sessions, test datasets and cached job results."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from chattide.jobs import discover_jobs
from chattide.session import build_session
from tests.made_up import write_tables
from tests.odd_tables import generate_edge_case_tables

# Tests run many short queries, for which the optimizing JIT compiler costs more than it saves.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir} {_FAST_STARTUP_JVM_OPTIONS}",
            # Fail any test that runs an implicit cross join.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """A session with automatic broadcast joins disabled and an unusual time zone (UTC+8:45)."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Australia/Eucla")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request) -> SparkSession:
    """Run a test with both the small-table and the large-table query plans."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A sample dataset covering one week of chat, with about 10,000 logged messages."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """A dataset ten times the size of `sample_dir`, for models that need more training data."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


class JobResults:
    """Cached job results for one dataset. Small jobs are mostly idle, so they run concurrently."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._runs: dict[str, Future] = {}

    def prepare(self, names: list[str]) -> None:
        jobs = discover_jobs()

        def run_job(name: str) -> pa.Table:
            return jobs[name](self.spark, self.data_dir).toArrow()

        with ThreadPoolExecutor(8) as pool:
            self._runs.update(
                {n: pool.submit(run_job, n) for n in names if n not in self._runs}
            )

    def table(self, name: str) -> pa.Table:
        self.prepare([name])
        return self._runs[name].result()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


@pytest.fixture(scope="session")
def results_so_far() -> dict[str, JobResults]:
    return {}


@pytest.fixture(params=["sample", "odd", "empty"])
def results(request, results_so_far) -> JobResults:
    """Job results for the sample, edge-case (using large-table plans) and empty datasets."""
    dataset = request.param
    if dataset not in results_so_far:
        session = request.getfixturevalue(
            "spark_at_scale" if dataset == "odd" else "spark"
        )
        results_so_far[dataset] = JobResults(
            session, request.getfixturevalue(f"{dataset}_dir")
        )
        selected_cases = [
            item.callspec.params
            for item in request.session.items
            if _uses_job_fixtures(item)
        ]
        results_so_far[dataset].prepare(
            [case["job"] for case in selected_cases if case["results"] == dataset]
        )
    return results_so_far[dataset]


def _uses_job_fixtures(item: pytest.Item) -> bool:
    return {"job", "results"} <= set(getattr(item, "fixturenames", ()))
