import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from doseledger.session import get_or_create_session
from tests.awkward import write_edge_case_tables
from tests.sessions import LARGE_TABLE_SETTINGS, create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Disable artifact isolation so the many test sessions can share compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_or_create_session("doseledger tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="module", autouse=True)
def forget_bucketed_tables() -> Iterator[None]:
    """Drop the bucketed input tables after each test module, since all sessions share one catalog."""
    yield
    if session := SparkSession.getActiveSession():
        for table in session.sql("SHOW TABLES LIKE 'doseledger_*'").collect():
            session.sql(f"DROP TABLE {table.tableName}")


@pytest.fixture
def large_spark(spark: SparkSession) -> SparkSession:
    """Return a session configured to treat small tables as if they were large and skewed."""
    return create_session(spark, LARGE_TABLE_SETTINGS)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def larger_sample_dir(samples: Path) -> str:
    return str(samples / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)
