"""Batch job entry points. Each runs against a data directory and returns what it wrote.

The data directory is never modified. Every call writes to a new directory under the shared path.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.audits.columns import profile_columns
from farewatch.functions.documents import (
    entry_count,
    itinerary_list,
    variant_string_or_null,
)
from farewatch.operators.frames import union_by_name
from farewatch.operators.offers import SUMMARY_SEGMENT_FIELDS
from farewatch.operators.validation import validate_offers, rejected_offers
from farewatch.plans import load
from farewatch.plans.archive import PriceArchive, archive_departed
from farewatch.plans.catalog_load import load_to_catalog, deduplicate_catalog_table
from farewatch.plans.summarize import export_offers
from farewatch.reports.trends import daily_lowest_fares
from farewatch.schemas import (
    VARIANT,
    PRICE_VALUE_COLUMNS,
    struct_of,
    search_result_schema,
)
from farewatch.session import materialize, new_shared_path, store
from farewatch.sources.catalog import CatalogTable
from farewatch.sources.database import DEFAULT_TABLE, Database, embedded_database
from farewatch.sources.datasets import (
    has_table,
    read_landed_files,
    read_prices,
    read_snapshot_history,
    read_table,
    table_path,
)
from farewatch.sources.landing import LandingArea
from farewatch.sources.nested_history import NestedHistory
from farewatch.sources.price_table import PriceTable
from farewatch.sources.typed_history import TypedHistory
from farewatch.streaming.fares import LatestFares
from farewatch.streaming.job import ChangeFeedJob
from farewatch.streaming.reports import DailyReport

ARCHIVE_CUTOFFS = (date(2024, 2, 1), date(2024, 3, 1), date(2024, 3, 1))


def summarize_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot history's offer summary to CSV and return the exported rows."""
    history = read_snapshot_history(spark, data_dir, *SUMMARY_SEGMENT_FIELDS)
    return export_offers(history, new_shared_path(spark, "export"))


def reject_invalid_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected staged offers separately; return one row per validation error."""
    output_dir = new_shared_path(spark, "screen")
    staged = read_table(spark, data_dir, "staged_offers")
    validated = validate_offers(staged)
    store(
        validated.filter("is_valid").select(*staged.columns),
        f"{output_dir}/valid_offers",
    )
    rejected = store(rejected_offers(validated), f"{output_dir}/rejected_offers")
    return rejected.select("row_id", F.inline("faults"))


def load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the CSV export to the price history and return the new rows with their line IDs."""
    table, rejects_path = _seed_price_table(spark, data_dir)
    staged = load.stage_export_lines(read_table(spark, data_dir, "offer_csv_lines"))
    return load.append_offers(staged, table, rejects_path).withColumnRenamed(
        "row_id", "line_id"
    )


def resume_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the distinct staged offers that are missing from the price history."""
    table, rejects_path = _seed_price_table(spark, data_dir)
    return load.append_missing_offers(
        read_table(spark, data_dir, "staged_offers"), table, rejects_path
    )


def load_new_fetch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new fetch dates; return valid, appended and stored row counts per staged date."""
    table, rejects_path = _seed_price_table(spark, data_dir)
    return load.append_new_fetch_dates(
        read_table(spark, data_dir, "staged_offers"), table, rejects_path
    )


def reload_fetch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staged fetch dates and return row counts per date, before and after."""
    table, rejects_path = _seed_price_table(spark, data_dir)
    return load.reload_fetch_dates(
        read_table(spark, data_dir, "staged_offers"), table, rejects_path
    )


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged offers and return the price history with each row's ``change_kind``."""
    table, rejects_path = _seed_price_table(spark, data_dir)
    merged = load.upsert_offers(
        read_table(spark, data_dir, "staged_offers"), table, rejects_path
    )
    old_id = F.when(F.col("change_kind") != "inserted", F.col("id"))
    return merged.select(old_id.alias("old_id"), *PRICE_VALUE_COLUMNS, "change_kind")


def dedupe_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by repeated loads and return each row with its number of copies."""
    table, _ = _seed_price_table(spark, data_dir)
    return load.deduplicate_table(table)


def archive_departed_flights(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = ARCHIVE_CUTOFFS
) -> DataFrame:
    """Archive departed flights at each cutoff and return every row with its storage location."""
    table, _ = _seed_price_table(spark, data_dir)
    archive = PriceArchive(spark, new_shared_path(spark, "archive"))
    for cutoff in cutoffs:
        archive_departed(table, archive, cutoff)
    live = table.read().withColumn("stored_in", F.lit("live"))
    archived = archive.read().withColumn("stored_in", F.lit("archive"))
    return union_by_name([live, archived]).select(
        "id", "stored_in", "cutoff", *PRICE_VALUE_COLUMNS
    )


def load_prices_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged offers into a catalog table of the price history and return its rows.

    Load 1 appends the new fetch dates and is then rerun as a no-op. Load 2 overwrites the existing
    dates. Each row has the ``load_number`` that wrote it; seeded rows have 0 and an ``old_id``.
    """
    table, rejects_path = _seed_catalog_table(spark, data_dir)
    existing_dates = table.fetch_dates

    staged = read_table(spark, data_dir, "staged_offers")
    run_load = partial(load_to_catalog, staged, rejects_path, table.name)
    first = run_load("new-dates")
    _ = run_load("new-dates")
    second = run_load("reload", only=existing_dates)
    row_id = F.col("id")
    load_number = (
        F.when(row_id > second.after_id, 2)
        .when(row_id > first.after_id, 1)
        .otherwise(0)
    )
    old_id = F.when(load_number == 0, row_id).alias("old_id")
    return table.read().select(
        "id", old_id, load_number.alias("load_number"), *PRICE_VALUE_COLUMNS
    )


def resume_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing staged offers to a catalog table of the price history and return its rows.

    ``old_id`` is null for the appended rows.
    """
    return _run_catalog_load(spark, data_dir, "missing")


def upsert_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged offers into a catalog table of the price history, by flight and date.

    Returns the table's rows. ``old_id`` is null for the inserted rows.
    """
    return _run_catalog_load(spark, data_dir, "upsert")


def dedupe_catalog_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates left by repeated loads from a catalog table and return its rows."""
    table, _ = _seed_catalog_table(spark, data_dir)
    deduplicate_catalog_table(table)
    return table.read()


def correct_current_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's current fare, updated from the change feed after a reload."""
    return _run_follower_with_reload(
        LatestFares(spark, new_shared_path(spark, "latest-fares")), data_dir
    )


def correct_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily price series, updated from the change feed after a reload."""
    root = new_shared_path(spark, "daily-report")
    name = f"daily_lowest_fares_{uuid.uuid4().hex}"
    return _run_follower_with_reload(
        DailyReport(spark, root, daily_lowest_fares, name), data_dir
    )


def publish_prices_to_database(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish valid staged offers to a SQL database and summarize it by fetch date and route.

    If ``database`` is omitted, an embedded one runs in this process for the duration of the call.
    """
    if database is None:
        with embedded_database(spark) as embedded:
            return materialize(
                publish_prices_to_database(spark, data_dir, embedded), "published"
            )
    staged = read_table(spark, data_dir, "staged_offers")
    load.publish_offers(staged, database, new_shared_path(spark, "rejected-offers"))
    return (
        database.read(spark)
        .groupBy("fetch_date", "origin", "destination")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            F.sum("price").alias("price_sum"),
            F.count_if(F.col("layover").isNull()).alias("null_layovers"),
            F.min("departure_time").alias("first_departure"),
            F.count_distinct("flight_number").alias("flight_numbers"),
        )
    )


def _entry_counts() -> list[Column]:
    """Return columns that count the itineraries, legs and segments in a document's ``data``."""
    legs = F.flatten(F.array_compact("data.itineraries.legs"))
    segments = F.flatten(F.array_compact(legs["segments"]))
    arrays = {"itineraries": "data.itineraries", "legs": legs, "segments": segments}
    return [
        entry_count(entries).cast("bigint").alias(name)
        for name, entries in arrays.items()
    ]


def _new_catalog_table(spark: SparkSession, output_dir: str) -> CatalogTable:
    return CatalogTable(
        spark, f"{DEFAULT_TABLE}_{uuid.uuid4().hex}", f"{output_dir}/prices"
    )


def _seed_catalog_table(spark: SparkSession, data_dir: str) -> tuple[CatalogTable, str]:
    """Return a new catalog table seeded with the price history, and a path for rejected offers."""
    output_dir = new_shared_path(spark, "catalog")
    table = _new_catalog_table(spark, output_dir)
    table.ensure_table()
    table.append(read_prices(spark, data_dir))
    return table, f"{output_dir}/rejected_offers"


def _run_catalog_load(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    table, rejects_path = _seed_catalog_table(spark, data_dir)
    result = load_to_catalog(
        read_table(spark, data_dir, "staged_offers"), rejects_path, table.name, mode
    )
    old_id = F.when(F.col("id") <= result.after_id, F.col("id")).alias("old_id")
    return table.read().select("id", old_id, *PRICE_VALUE_COLUMNS)


def _run_follower_with_reload(job: ChangeFeedJob, data_dir: str) -> DataFrame:
    """Run ``job`` on a seeded catalog table, reload the staged fetch dates, and run it again."""
    table, rejects_path = _seed_catalog_table(job.spark, data_dir)
    job.follow(table)
    staged = read_table(job.spark, data_dir, "staged_offers")
    load_to_catalog(staged, rejects_path, table.name, "reload")
    return job.follow(table)


def _seed_price_table(spark: SparkSession, data_dir: str) -> tuple[PriceTable, str]:
    """Return a new copy of the price history, and a path for rejected offers."""
    output_dir = new_shared_path(spark, "load")
    existing_table = PriceTable(spark, f"{data_dir}/prices")
    source_path = table_path(data_dir, "price_history")
    if existing_table.exists:
        store(existing_table.read(), source_path := f"{output_dir}/source")
    table = PriceTable.copy_of(spark, source_path, f"{output_dir}/prices")
    return table, f"{output_dir}/rejected_offers"
