"""Load, deduplicate and compact the price table in the Spark catalog."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.operators.fares import deduplicate_prices
from farewatch.plans.load import (
    build_upsert_partitions,
    missing_offers,
    validate_and_write_rejects,
    materialize_with_fetch_dates,
)
from farewatch.sources.catalog import CatalogTable
from farewatch.sources.database import DEFAULT_TABLE
from farewatch.sources.table import distinct_dates

MODES = ("append", "missing", "new-dates", "reload", "upsert")
SMALL_FILE_BYTES = 4 << 20


class LoadResult(NamedTuple):
    """The ``fetch_dates`` written by a load, and the table's highest id before that load."""

    fetch_dates: list[str]
    after_id: int


def load_to_catalog(
    staged: DataFrame,
    rejects_path: str,
    name: str = DEFAULT_TABLE,
    mode: str = "new-dates",
    only: Collection[str] | None = None,
    location: str | None = None,
) -> LoadResult:
    """Write the valid offers to the table ``name`` with new, higher ids, creating it if needed.

    ``append``
        Appends every valid offer.
    ``missing``
        Appends each distinct offer that is not already in the table. This recovers an interrupted
        load, even one that had committed only some of a fetch date's files.
    ``new-dates``
        Skips the fetch dates that already have rows.
    ``reload``
        Overwrites each fetch date that has a valid offer.
    ``upsert``
        Updates the rows that match on flight and fetch date, preserving their ids, and inserts
        unmatched flights. The highest ``row_id`` wins. Unchanged dates are not rewritten.

    If ``only`` is given, writes are restricted to those fetch dates. Invalid offers are appended
    to ``rejects_path`` with their validation errors.
    """
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {', '.join(MODES)}.")
    table = CatalogTable(staged.sparkSession, name, location)
    table.open_for_writing()
    offers = validate_and_write_rejects(staged, rejects_path)
    dates = {date for date in offers.fetch_dates if only is None or date in only}
    if mode == "new-dates":
        dates -= set(distinct_dates(table.read(dates), "fetch_date"))
    offers, after_id = offers.of_dates(dates), table.last_id

    if mode == "upsert":
        output_df, written_dates = build_upsert_partitions(offers, table, after_id)
        table.rewrite(output_df, written_dates)
        return LoadResult(written_dates, after_id)
    if mode == "missing":
        missing_df = offers.with_ids(missing_offers(offers, table), after_id)
        output_df, written_dates = materialize_with_fetch_dates(
            missing_df, "missing-offers", F.col("fetch_date")
        )
    else:
        output_df = offers.with_ids(offers.rows, after_id)
        written_dates = offers.fetch_dates
    if written_dates:
        (table.replace if mode == "reload" else table.append)(output_df)
    return LoadResult(written_dates, after_id)


def deduplicate_catalog_table(
    table: CatalogTable, only: Collection[str] | None = None
) -> LoadResult:
    """Deduplicate rows that differ only by id, keeping the lowest id.

    Checks all fetch dates, or those in ``only``, and rewrites just the ones with duplicates. The
    table tracks its highest id, so later loads do not reuse the ids of deleted rows.
    """
    table.open_for_writing()
    after_id = table.last_id
    dates = distinct_dates(
        deduplicate_prices(table.read(only)).filter("copies > 1"), "fetch_date"
    )
    table.rewrite(deduplicate_prices(table.read(dates)), dates)
    return LoadResult(dates, after_id)


def compact_catalog(
    table: CatalogTable, most_files: int = 1, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[str]:
    """Compact each fetch date with more than ``most_files`` small files and return those dates.

    Every append adds a file to each partition it writes. Partitions are selected from file sizes
    alone. Rows and ids are unchanged, so downstream consumers have nothing to reprocess.
    """
    table.open_for_writing()
    small_file_counts_df = (
        table.files()
        .filter(F.col("size_bytes") < small_file_bytes)
        .groupBy("fetch_date")
        .count()
    )
    dates = distinct_dates(
        small_file_counts_df.filter(F.col("count") > most_files), "fetch_date"
    )
    table.rewrite(table.read(dates), dates)
    return dates
