"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

from collections import Counter

import pytest

from farewatch.cli import discover_queries
from farewatch.session import build_session
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with DST to expose timestamp shifts."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # Listing a hundred local directories on the driver is faster than launching a Spark job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        # Tests read their own stage metrics, which a long session would otherwise evict.
        "spark.ui.retainedStages": "1000000",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory containing the shared sample tables."""
    return get_data_dir("sf0.01")


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark config for the duration of the test."""
    original_settings = {}

    def configure(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield configure
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def worked(spark, tmp_path):
    """Return a function that asserts a query's selected columns match hand-computed rows."""

    def to_multiset(rows):
        return Counter(
            tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows
        )

    def assert_query_result(name, columns, expected, **tables):
        result_df = discover_queries()[name](spark, write_tables(tmp_path, **tables))
        assert to_multiset(result_df.select(*columns.split()).collect()) == to_multiset(
            expected
        )

    return assert_query_result
