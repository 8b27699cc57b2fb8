"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from marketweave.session import build_session, session_options
from marketweave.sources.scratch import scratch_scope
from tests import datasets
from tests.support import LARGE_SCALE_OPTIONS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.driver.memory": "6g",
        # The tests run thousands of short jobs, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("marketweave-tests", "local[*]", options)
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def own_scratch():
    with scratch_scope():
        yield


@pytest.fixture
def at_scale(spark):
    """Yield the session configured to use the large-scale code paths on small tables."""
    with session_options(spark, LARGE_SCALE_OPTIONS):
        yield spark


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return datasets.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))
