import os
from collections.abc import Iterator
from concurrent.futures import Future

import pytest
from pyspark.sql import SparkSession

from spanloom.catalog import QUERIES
from spanloom.session import build_session
from tests.support.answers import QueryResult, run_queries
from tests.support.awkward import write_edge_case_data
from tests.support.sessions import create_large_input_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "spanloom-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            # On tiny inputs, JIT optimization and checksum files cost more than the job itself.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing"
                ".FileSystemBasedCheckpointFileManager"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # An unusual UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark: SparkSession) -> SparkSession:
    return create_large_input_session(spark)


@pytest.fixture(params=["spark", "large_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    """Run a test twice: with the default plans, and with the plans for large, skewed input."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def asked_queries(request: pytest.FixtureRequest) -> list[str]:
    """Return the queries that the selected tests request through the ``answer`` fixture."""
    callspecs = [
        item.callspec for item in request.session.items if hasattr(item, "callspec")
    ]
    requested = {callspec.params.get("answer") for callspec in callspecs}
    return [name for name in QUERIES if name in requested]


@pytest.fixture(scope="session")
def sample_answers(spark, sample_dir, asked_queries) -> dict[str, Future]:
    return run_queries(spark, sample_dir, asked_queries)


@pytest.fixture(scope="session")
def awkward_answers(large_spark, awkward_dir, asked_queries) -> dict[str, Future]:
    return run_queries(large_spark, awkward_dir, asked_queries)


@pytest.fixture(params=["sample", "awkward"])
def answers(request: pytest.FixtureRequest) -> dict[str, Future]:
    """Return query results for the sample data, or for edge-case data with large-input plans."""
    return request.getfixturevalue(f"{request.param}_answers")


@pytest.fixture
def answer(request: pytest.FixtureRequest, answers: dict[str, Future]) -> QueryResult:
    return answers[request.param].result()
