"""Shared fixtures: a Spark session, the smallest sample dataset, and a graph with known results."""

import os

import pytest

from rankloom.session import CHECKPOINT_DIR, build_session
from rankloom.sources.store import TableStore
from tests.helpers import SAMPLE_EDGES, SAMPLE_VERTICES, connect_duckdb, make_graph


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_folder():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_folder):
    """Return the path to the sample tables for the analysis tests. Set ``TEST_TABLES`` to use another dataset."""
    return os.path.join(data_folder, os.environ.get("TEST_TABLES", "sf0.001"))


@pytest.fixture(scope="session")
def duck(tables):
    with connect_duckdb(tables) as connection:
        yield connection


@pytest.fixture(scope="session")
def six(spark):
    return make_graph(spark, SAMPLE_EDGES, SAMPLE_VERTICES)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
