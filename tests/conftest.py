"""Shared pytest fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_feeds import write_edge_case_feeds
from yardmart.sources.store import Store


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Reduce query planning and codegen overhead, which dominates runtime on small inputs.
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_feeds(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory with a small version of every feed, filled with dirty edge-case data."""
    feeds_dir = tmp_path_factory.mktemp("odd-feeds")
    write_edge_case_feeds(feeds_dir)
    return str(feeds_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
