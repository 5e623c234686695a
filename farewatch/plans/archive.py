"""Archive job: keep the price table small by archiving the prices of departed flights."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewatch.schemas import DATE, PRICES, struct_of
from farewatch.sources.price_table import PriceTable
from farewatch.sources.table import Table, distinct_dates


class PriceArchive(Table):
    """Unmodified rows archived from one price table, each tagged with its run's ``cutoff``."""

    def __init__(self, spark: SparkSession, root: str):
        schema = StructType([*PRICES, *struct_of(cutoff=DATE)])
        super().__init__(spark, root, schema, "fetch_date", "month")


def archive_departed(
    table: PriceTable, archive: PriceArchive, cutoff: date
) -> list[str]:
    """Archive the rows that depart before the ``cutoff`` date and return their fetch dates.

    Only those dates are rewritten, and archived ids are never reused. Rows are appended to the
    archive before they are deleted from the table, so a failure in between loses no data; the next
    run first rolls back the archived copies. Loading an old export later would reinsert departed
    flights.
    """
    if archive.notes.get("move") != table.notes.get("move"):
        _roll_back_incomplete_move(table, archive)
    has_departed = F.col("departure_time") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    dates = distinct_dates(table.read().filter(has_departed), "fetch_date")
    if dates:
        prices_df = table.read(dates)
        move_id = uuid.uuid4().hex
        departed_df = prices_df.filter(has_departed).withColumn(
            "cutoff", F.lit(cutoff.isoformat()).cast("date")
        )
        archive.append(departed_df, move=move_id, dates=dates)
        table.replace(prices_df.filter(~has_departed), dates, move=move_id)
    return dates


def _roll_back_incomplete_move(table: PriceTable, archive: PriceArchive) -> None:
    """Delete the archive rows copied by the last move that are still in the price table."""
    dates = archive.notes.get("dates", [])
    months = archive.periods_of(dates)
    retained_df = archive.read_periods(months).join(table.read(dates), "id", "anti")
    archive.replace(retained_df, months, move=table.notes.get("move"))
