"""Shared fixtures: a local Spark session and directories of test input tables."""

import os

import pytest

from armslength.operators import components, sampling, skew
from armslength.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "5",
            # Use a zone with daylight saving to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths on small data: salting, chunking and no broadcast joins."""
    monkeypatch.setattr(skew, "ROWS_PER_LANE", 10)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(sampling, "COPIES_PER_RUN", 4)
    monkeypatch.setattr(components, "FINISH_EDGES", 3)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test twice: with the default settings and with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
