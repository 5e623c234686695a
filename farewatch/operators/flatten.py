"""Flatten nested search documents into itineraries, legs and segments without shuffling.

Each step explodes one array, keeps the parent columns, and adds the element with its zero-based
position. A null or empty array produces no rows; a null element produces one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_POSITION = ["itinerary_pos", "leg_pos", "segment_pos"]


def explode_itineraries(documents: DataFrame) -> DataFrame:
    """Explode ``data.itineraries`` into one row each, with ``formattedPrice`` and ``legs``."""
    itinerary = F.posexplode("data.itineraries").alias("itinerary_pos", "itinerary")
    return (
        documents.select("*", itinerary)
        .withColumns(
            {
                "formattedPrice": F.col("itinerary.price.formatted"),
                "legs": F.col("itinerary.legs"),
            }
        )
        .drop("data", "itinerary")
    )


def explode_legs(documents: DataFrame) -> DataFrame:
    """Return one row per leg, with its times, ``duration``, ``segments`` and itinerary price."""
    leg = F.posexplode("legs").alias("leg_pos", "leg")
    return (
        explode_itineraries(documents)
        .select("*", leg)
        .withColumns(
            {
                "departure": F.col("leg.departure"),
                "arrival": F.col("leg.arrival"),
                "duration": F.col("leg.durationInMinutes"),
                "segments": F.col("leg.segments"),
            }
        )
        .drop("legs", "leg")
    )


def explode_legs_with_segments(documents: DataFrame) -> DataFrame:
    """Return one row per leg with a non-empty ``segments`` array."""
    return explode_legs(documents).filter(F.array_size("segments") > 0)


def explode_segments(documents: DataFrame) -> DataFrame:
    """Return one row per ``segment``. The time and duration columns come from the parent leg."""
    segment = F.posexplode("segments").alias("segment_pos", "segment")
    return explode_legs(documents).select("*", segment).drop("segments")


def flatten_segments(documents: DataFrame) -> DataFrame:
    """Build the segment table: :func:`explode_segments` with the struct flattened into columns."""
    return (
        explode_segments(documents)
        .withColumns(
            {
                "flightNumber": F.col("segment.flightNumber"),
                "marketingCarrier": F.col("segment.marketingCarrier.name"),
                "operatingCarrier": F.col("segment.operatingCarrier.name"),
                "origin": F.col("segment.origin.displayCode"),
                "destination": F.col("segment.destination.displayCode"),
            }
        )
        .drop("segment")
    )
