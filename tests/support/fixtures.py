"""Pytest fixtures for the Spark session and test tables."""

import os

import pytest

from aerostrata import limits
from aerostrata.session import build_session
from aerostrata.sources.store import Store
from tests.support.made_up import write_edge_case_tables, write_tables
from tests.support.plain import Tables

# "made_up" and "empty" are generated by the tests; any other name is a folder in TEST_DATA_DIR.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "made_up").split(",")


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # On small tables the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a zone far from UTC to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    """Provide small tables with edge-case rows, hot keys and dense spatial clusters."""
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session", params=TABLE_SETS)
def tables(request, tmp_path_factory) -> Tables:
    if request.param == "made_up":
        return request.getfixturevalue("odd")
    if request.param == "empty":
        return Tables(write_tables(tmp_path_factory.mktemp("empty")))
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], request.param))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_huge(monkeypatch) -> None:
    """Lower the size thresholds so that small tables exercise the large-table code paths."""
    overrides = {
        "BROADCAST_BYTES": 0,
        "TASK_ROWS": 150,
        "TILE_ROWS": 32,
        "RADIUS_LEAF_SITES": 32,
        "GLOBAL_LEAF_SITES": 32,
        "FOLD_EVERY": 2,
        "LOOKUP_KEYS": 0,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(limits, name, value)


@pytest.fixture(params=["small", "huge"])
def any_size(request) -> None:
    """Run a test twice: with the default limits and with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so that small shuffles keep all their partitions, like large ones."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, False)
    yield
    spark.conf.unset(conf_key)
