"""Entry points that run each streaming job on all data available in a data directory.

A job stores its checkpoint and tables under ``root``, so the next call with the same ``root``
processes only new or changed data. If ``root`` is omitted, the job starts from scratch in a new
path under the shared directory.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from farewatch.session import new_shared_path
from farewatch.sources.catalog import CatalogTable
from farewatch.sources.database import DEFAULT_TABLE
from farewatch.sources.datasets import (
    find_maintained_table,
    read_snapshot_history,
    read_table,
    stream_table,
)
from farewatch.streaming.corrections import SnapshotCorrections
from farewatch.streaming.fares import HourlyLowestFares, LatestFares, PriceDropAlerts
from farewatch.streaming.ingest import (
    CatalogLoad,
    OfferSummary,
    PriceLoad,
    SnapshotMerge,
)
from farewatch.streaming.job import StreamOrChangeFeedJob
from farewatch.streaming.service_health import FailureBursts, UnansweredSearches


def stream_merge_snapshots(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Merge landed objects into the history and return whether each was merged or quarantined."""
    job = SnapshotMerge(spark, root or new_shared_path(spark, "snapshot-merge"))
    return _run_until_caught_up(job, data_dir, "landed_files")


def stream_summarize_offers(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Update the offer summary incrementally from history rows and return it."""
    job = OfferSummary(spark, root or new_shared_path(spark, "offer-summary"))
    return _run_until_caught_up(job, data_dir, "snapshot_history")


def stream_load_prices(spark: SparkSession, data_dir: str, root: str = "") -> DataFrame:
    """Load valid, deduplicated staged offers into a new price table and return its rows."""
    job = PriceLoad(spark, root or new_shared_path(spark, "price-load"))
    return job.catch_up(stream_table(spark, data_dir, "staged_offers"))


def stream_load_catalog(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Load valid, deduplicated staged offers into a catalog table at ``root/prices``."""
    root = root or new_shared_path(spark, "catalog-load")
    table_name = f"{DEFAULT_TABLE}_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    job = CatalogLoad(spark, root, CatalogTable(spark, table_name, f"{root}/prices"))
    return job.catch_up(stream_table(spark, data_dir, "staged_offers"))


def stream_latest_fares(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Return each flight's current, previous and lowest price."""
    job = LatestFares(spark, root or new_shared_path(spark, "latest-fares"))
    return _run_until_caught_up(job, data_dir, "price_history")


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Return active alerts for trips whose fare fell at least 10% below the previous minimum."""
    job = PriceDropAlerts(spark, root or new_shared_path(spark, "price-alerts"))
    return _run_until_caught_up(job, data_dir, "price_history")


def stream_snapshot_corrections(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Upsert landed responses into the history and return each flight's current fare."""
    job = SnapshotCorrections(spark, root or new_shared_path(spark, "corrections"))
    job.seed(read_snapshot_history(spark, data_dir))
    return _run_until_caught_up(job, data_dir, "landed_files")


def stream_hourly_lowest_fares(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Return the lowest quoted fare per searched route and hour."""
    searches = read_table(spark, data_dir, "fare_searches")
    job = HourlyLowestFares(
        spark, root or new_shared_path(spark, "hourly-fares"), searches
    )
    return job.catch_up(stream_table(spark, data_dir, "api_replies"))


def stream_unanswered_searches(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Return the searches that received no successful reply within 15 minutes."""
    job = UnansweredSearches(spark, root or new_shared_path(spark, "unanswered"))
    return job.catch_up(
        stream_table(spark, data_dir, "fare_searches"),
        stream_table(spark, data_dir, "api_replies"),
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, root: str = ""
) -> DataFrame:
    """Return bursts of failed replies, which indicate outages or throttling."""
    job = FailureBursts(spark, root or new_shared_path(spark, "failure-bursts"))
    return job.catch_up(stream_table(spark, data_dir, "api_replies"))


def _run_until_caught_up(
    job: StreamOrChangeFeedJob, data_dir: str, table_name: str
) -> DataFrame:
    """Consume the maintained table's change feed if there is one, else the input table's new files."""
    if table := find_maintained_table(job.spark, data_dir, table_name):
        return job.follow(table)
    return job.catch_up(stream_table(job.spark, data_dir, table_name))
