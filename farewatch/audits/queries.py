"""Entry points that run each audit against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch.audits import (
    exports,
    history,
    landing,
    losses,
    prices,
    requests,
    service,
)
from farewatch.session import materialize
from farewatch.sources.datasets import (
    read_landed_files,
    read_prices,
    read_snapshot_history,
    read_table,
)


def list_fetch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing zone's folders with their sizes and late arrivals."""
    return landing.list_fetch_dates(read_landed_files(spark, data_dir))


def quarantine_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the objects that yield no search result to a quarantine table, and list them."""
    unusable = landing.find_unusable_objects(read_landed_files(spark, data_dir))
    return materialize(unusable, "quarantine").drop("body")


def infer_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types of the landed JSON, with their first and last fetch dates."""
    return landing.infer_snapshot_schema(read_landed_files(spark, data_dir))


def audit_landed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request for each landed response and how it differs from the default search."""
    tables = ("fare_searches", "api_replies", "reply_details")
    return requests.get_landed_requests(
        *[read_table(spark, data_dir, name) for name in tables]
    )


def audit_merged_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offer summary rows that aggregate more than one leg."""
    return history.find_merged_offers(
        read_snapshot_history(spark, data_dir, "origin", "destination")
    )


def audit_repeated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate documents stored in the history under different ids."""
    return history.find_duplicate_snapshots(read_snapshot_history(spark, data_dir))


def audit_flatten_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, itineraries and legs dropped when the history is flattened."""
    return history.count_flatten_losses(
        read_snapshot_history(spark, data_dir, "origin")
    )


def audit_leg_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs whose segments have inconsistent airports or times."""
    fields = ("departure", "arrival", "origin", "destination")
    return history.find_inconsistent_legs(
        read_snapshot_history(spark, data_dir, *fields)
    )


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each exported CSV file."""
    return exports.infer_csv_types(read_table(spark, data_dir, "offer_csv_lines"))


def audit_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's time zone offsets from its legs to detect incorrect times and durations."""
    return history.infer_timezone_offsets(
        read_snapshot_history(spark, data_dir, "origin", "destination")
    )


def audit_price_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the staged price formats and the values they parse to."""
    return exports.profile_price_formats(read_table(spark, data_dir, "staged_offers"))


def reconcile_staged_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staged offers with the price history."""
    staged = read_table(spark, data_dir, "staged_offers")
    return exports.reconcile(staged, read_prices(spark, data_dir))


def missing_fetch_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each tracked trip's daily time series."""
    return prices.find_missing_fetch_days(read_prices(spark, data_dir))


def profile_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null and distinct counts for each price table column, per fetch date."""
    return prices.profile_columns(read_prices(spark, data_dir))


def fetch_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the search API's daily success rate and latency."""
    return service.fetch_success_rates(
        read_table(spark, data_dir, "fare_searches"),
        read_table(spark, data_dir, "api_replies"),
    )


def trace_lost_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each searched trip and fetch date with the stage, if any, that lost its prices."""
    return losses.trace_lost_fetches(
        read_table(spark, data_dir, "fare_searches"),
        read_table(spark, data_dir, "api_replies"),
        read_landed_files(spark, data_dir),
        read_snapshot_history(spark, data_dir),
        read_prices(spark, data_dir),
    )
