"""Shared fixtures: local Spark sessions, sample tables, and synthetic edge-case tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from millwright.operators.joins import HOT_KEY_ROWS_CONF
from millwright.session import build_session
from millwright.sources.workspace import Workspace
from tests.support.awkward_tables import write_edge_case_tables
from tests.support.tables import TableFactory


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with whole-stage codegen and AQE disabled, since their overhead dominates on tiny tables."""
    settings = {
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.codegen.wholeStage", "false")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def standard_spark(spark) -> SparkSession:
    """Return a session with the recommended settings, where codegen failures raise instead of using the slow fallback."""
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.fallback", "false")
    return session


@pytest.fixture(scope="session")
def large_scale_spark(spark) -> SparkSession:
    """Return a session that simulates large tables: no auto-broadcast, no AQE coalescing, and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    session.conf.set(HOT_KEY_ROWS_CONF, "5")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session", params=["sample", "awkward"])
def dataset(request) -> tuple[SparkSession, str]:
    """Pair the standard session with the sample tables, and the large-scale session with the edge-case tables."""
    session_fixture = (
        "standard_spark" if request.param == "sample" else "large_scale_spark"
    )
    return request.getfixturevalue(session_fixture), request.getfixturevalue(
        f"{request.param}_dir"
    )


@pytest.fixture
def tables(spark, tmp_path) -> TableFactory:
    return TableFactory(spark, tmp_path / "input")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace.at(spark, str(tmp_path / "output"))
