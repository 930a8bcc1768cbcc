"""Shared fixtures for the Spark session and test tables."""

import pytest

from gleanery.operators import (
    balance,
    graph,
    interactions,
    mining,
    ordering,
    pairs,
    products,
)
from gleanery.session import build_session
from tests import odd_tables
from tests.support import settings

JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "gleanery-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.default.parallelism": "3",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Make tests fail on implicit cross joins and time-zone-dependent results.
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Return a temporary directory containing the edge-case tables from ``odd_tables``."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all(data_dir)
    return str(data_dir)


@pytest.fixture
def skewed(monkeypatch):
    """Lower the thresholds so a few rows trigger hot-key, large-basket and long-file handling."""
    monkeypatch.setattr(balance, "HOT_KEY_ROWS", 12)
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 6)
    monkeypatch.setattr(mining, "LARGE_BASKET_ROWS", 4)
    monkeypatch.setattr(ordering, "STRETCH_LENGTH", 4)
    monkeypatch.setattr(graph, "FINISHING_EDGES", 3)
    monkeypatch.setattr(interactions, "HOT_ITEM_PAIRS", 80)
    monkeypatch.setattr(products, "SLAB_ENTRIES", 5)
    monkeypatch.setattr(products, "HEAD_ENTRIES", 2)


@pytest.fixture
def at_scale(spark, skewed):
    """Force the large-input code paths: apply ``skewed`` and disable automatic broadcast joins."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
