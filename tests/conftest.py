import os

import pytest

from chalkline.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        # On small inputs, full JIT compilation takes longer than running the code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the per-task size limits so that small inputs exercise the skew-handling paths."""
    monkeypatch.setattr("chalkline.operators.ordered.HOT_GROUP_ROWS", 6)
    monkeypatch.setattr("chalkline.operators.components.MAX_EDGES_PER_TASK", 5)
    monkeypatch.setattr("chalkline.operators.availability.ROOMS_PER_SHARD", 8)
    monkeypatch.setattr("chalkline.operators.availability.ASKS_PER_TASK", 12)
    monkeypatch.setattr("chalkline.plans.allocation.packing.ROOMS_PER_PIECE", 2)
