"""Audits of the nested history for issues that flattening and aggregation would hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.documents import entry_count
from farewatch.functions.times import minutes_between, parse_time
from farewatch.operators.fares import ROUTE_KEY
from farewatch.operators.flatten import explode_legs_with_segments
from farewatch.operators.frames import with_columns_evaluated_once
from farewatch.operators.offers import OFFER_KEY

# Time zones differ by multiples of 15 minutes and range from UTC-12 to UTC+14.
TZ_OFFSET_STEP_MINUTES = 15
MAX_TZ_OFFSET_DIFF_MINUTES = 26 * 60


def find_merged_offers(history: DataFrame) -> DataFrame:
    """Find offer summary rows that aggregate more than one leg.

    ``routings`` is 1 if all the legs follow the same airport sequence. A higher value means the
    summary has combined the stops of different journeys.
    """
    routing = F.arrays_zip(
        F.col("segments.origin.displayCode").alias("origin"),
        F.col("segments.destination.displayCode").alias("destination"),
    )
    return (
        explode_legs_with_segments(history)
        .groupBy(*OFFER_KEY)
        .agg(
            F.count("*").alias("legs"),
            F.count_distinct("snapshot_id").alias("snapshots"),
            F.count_distinct(routing).alias("routings"),
        )
        .filter(F.col("legs") > 1)
    )


def find_duplicate_snapshots(history: DataFrame) -> DataFrame:
    """Find documents that were merged more than once and so contribute duplicate segments.

    Documents are compared by SHA-256 digest to avoid shuffling their contents.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct("message", "data")), 256)).alias(
        "digest"
    )
    itinerary_count = entry_count("data.itineraries").alias("itineraries")
    return (
        history.groupBy("fetch_date", "route", "depart_date", itinerary_count, digest)
        .agg(
            F.count("*").alias("copies"),
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
        )
        .filter(F.col("copies") > 1)
        .drop("digest")
    )


def count_flatten_losses(history: DataFrame) -> DataFrame:
    """Count total and empty entries per fetch date and nesting level. Flattening drops empty ones."""
    leg_arrays = F.col("data.itineraries.legs")
    segment_arrays = F.flatten(F.array_compact(leg_arrays))["segments"]
    sizes = history.select(
        "fetch_date",
        F.transform(leg_arrays, entry_count).alias("leg_counts"),
        F.transform(segment_arrays, entry_count).alias("segment_counts"),
    )
    segment_count = F.aggregate("segment_counts", F.lit(0), lambda acc, x: acc + x)
    return sizes.groupBy("fetch_date").agg(
        F.count("*").alias("snapshots"),
        F.count_if(entry_count("leg_counts") == 0).alias("empty_snapshots"),
        F.sum(entry_count("leg_counts")).alias("itineraries"),
        F.sum(_count_zeros("leg_counts")).alias("empty_itineraries"),
        F.sum(entry_count("segment_counts")).alias("legs"),
        F.sum(_count_zeros("segment_counts")).alias("empty_legs"),
        F.sum(F.coalesce(segment_count, F.lit(0))).alias("segments"),
    )


def _count_zeros(array_col: str) -> Column:
    return entry_count(array_col) - entry_count(F.array_remove(array_col, 0))


def find_inconsistent_legs(history: DataFrame) -> DataFrame:
    """Find legs whose segments do not form a valid journey, with one row per leg and ``problem``."""
    legs = explode_legs_with_segments(history).withColumns(
        {
            "origins": F.col("segments.origin.displayCode"),
            "destinations": F.col("segments.destination.displayCode"),
        }
    )
    visited = F.array_compact(F.concat(F.slice("origins", 1, 1), "destinations"))
    airport_mismatches = F.zip_with(
        "destinations",
        _drop_first("origins"),
        lambda dest, next_origin: dest != next_origin,
    )
    overlaps = F.zip_with(
        "segments.arrival",
        _drop_first("segments.departure"),
        lambda arrival, departure: F.when(
            departure < arrival, parse_time(departure) < parse_time(arrival)
        ),
    )
    checks = {
        "missing_airport": F.exists(F.concat("origins", "destinations"), F.isnull),
        "broken_chain": F.array_contains(airport_mismatches, True),
        "revisit": F.array_size(F.array_distinct(visited)) < F.array_size(visited),
        "overlap": F.array_contains(overlaps, True),
        "bad_departure": parse_time("departure").isNull(),
        "bad_duration": F.col("duration").isNull() | (F.col("duration") <= 0),
    }
    failed_checks = F.array(
        *[F.when(condition, name) for name, condition in checks.items()]
    )
    return legs.select(
        "snapshot_id",
        "itinerary_pos",
        "leg_pos",
        F.explode(failed_checks).alias("problem"),
        "fetch_date",
    ).dropna(subset="problem")


def infer_timezone_offsets(history: DataFrame) -> DataFrame:
    """Infer each route's time zone offsets (destination minus origin) from leg times and durations.

    This validates local times and durations without a time zone lookup table. A consistent route
    has one offset, or a few around daylight saving time transitions. A rare or impossible offset
    indicates legs with an incorrect time or duration.
    """
    legs = with_columns_evaluated_once(
        explode_legs_with_segments(history), leaves=parse_time("departure")
    )
    local_time_diff = minutes_between("leaves", parse_time("arrival"))
    offset = F.col("offset_minutes")
    is_possible = (offset % TZ_OFFSET_STEP_MINUTES == 0) & (
        F.abs(offset) <= MAX_TZ_OFFSET_DIFF_MINUTES
    )
    share = F.col("legs") / F.sum("legs").over(Window.partitionBy(*ROUTE_KEY))
    return (
        legs.groupBy(
            F.col("segments")[0]["origin"]["displayCode"].alias("origin"),
            F.element_at("segments", -1)["destination"]["displayCode"].alias(
                "destination"
            ),
            (local_time_diff - F.col("duration")).alias("offset_minutes"),
        )
        .agg(
            F.count("*").alias("legs"),
            F.min("leaves").alias("first_departure"),
            F.max("leaves").alias("last_departure"),
        )
        .dropna()
        .withColumns({"share_of_route": share, "is_possible": is_possible})
    )


def _drop_first(array_col: str) -> Column:
    return F.slice(array_col, 2, F.array_size(array_col))
