"""Layover times within a leg, and gaps between consecutive listings of a flight number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.times import minutes_between, parse_time
from farewatch.operators.flatten import SEGMENT_POSITION, explode_legs, explode_segments
from farewatch.operators.ordering import with_group_position

SEGMENT_KEY = ["snapshot_id", *SEGMENT_POSITION]


def connections(history: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive segments in a leg, as ``inbound`` and ``outbound``.

    Pairs are built within the leg's segment array, so no shuffle is needed.
    """
    num_connections = F.array_size("segments") - 1
    segment_pairs = F.arrays_zip(
        F.slice("segments", 1, num_connections).alias("inbound"),
        F.slice("segments", 2, num_connections).alias("outbound"),
    )
    return (
        explode_legs(history)
        .filter(num_connections > 0)
        .select("*", F.posexplode(segment_pairs).alias("segment_pos", "pair"))
        .select(*SEGMENT_KEY, "fetch_date", "pair.inbound", "pair.outbound")
    )


def connection_layovers(history: DataFrame) -> DataFrame:
    """Return each connection's layover in minutes and whether it requires an airport change."""
    arrival_airport = F.col("inbound.destination.displayCode")
    departure_airport = F.col("outbound.origin.displayCode")
    layover_minutes = minutes_between(
        parse_time("inbound.arrival"), parse_time("outbound.departure")
    )
    return connections(history).select(
        *SEGMENT_KEY,
        "fetch_date",
        arrival_airport.alias("arrives_at"),
        departure_airport.alias("leaves_from"),
        (arrival_airport != departure_airport).alias("changes_airport"),
        layover_minutes.alias("layover_minutes"),
    )


def next_departure_gaps(history: DataFrame) -> DataFrame:
    """Pair each segment with the next listing of its flight number on the same fetch date.

    Times come from each segment's parent leg. ``layover_duration`` is the time from this listing's
    arrival to the next listing's departure, and is negative if the two overlap.
    """
    listings = explode_segments(history).select(
        *SEGMENT_KEY, "fetch_date", "segment.flightNumber", "departure", "arrival"
    )
    ordered = with_group_position(
        listings,
        keys=["fetch_date", "flightNumber"],
        order=["departure", *SEGMENT_KEY],
        carry=["departure", "arrival"],
    )
    gap_minutes = minutes_between(parse_time("arrival"), parse_time("next.departure"))
    return ordered.select(
        *listings.columns,
        F.col("next.departure").alias("next_departure"),
        F.col("next.arrival").alias("next_arrival"),
        gap_minutes.alias("layover_duration"),
    )
