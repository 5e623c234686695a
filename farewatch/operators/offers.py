"""Aggregate segments into one row per offer, with its route, carriers and stops."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.functions import ColumnOrName, column
from farewatch.functions.numbers import parse_price
from farewatch.functions.stops import count_stops, intermediate_stops, join_stops
from farewatch.functions.times import date_of, parse_time
from farewatch.operators.flatten import (
    SEGMENT_POSITION,
    explode_itineraries,
    flatten_segments,
    explode_legs_with_segments,
)
from farewatch.schemas import OFFER_SUMMARY, struct_of, search_result_schema

OFFER_KEY = ("fetch_date", "formattedPrice", "departure")
SUMMARY_SEGMENT_FIELDS = (
    "flightNumber",
    "marketingCarrier",
    "operatingCarrier",
    "origin",
    "destination",
)
# Read schema with only the JSON fields needed to summarize a document.
SUMMARY_FIELDS = struct_of(data=search_result_schema(*SUMMARY_SEGMENT_FIELDS))
MAX_STOPS = 2

_FIRST_SEGMENT_FIELDS = (
    "flightNumber",
    "origin",
    "marketingCarrier",
    "operatingCarrier",
    "duration",
)


def first_in_group(value: ColumnOrName, sort_key: ColumnOrName) -> Column:
    """Aggregate to the value with the lowest ``sort_key``, even if null, for any row order."""
    return F.min_by(value, sort_key)


def last_in_group(value: ColumnOrName, sort_key: ColumnOrName) -> Column:
    """Aggregate to the value with the highest ``sort_key``, even if null, for any row order."""
    return F.max_by(value, sort_key)


def collect_in_group(value: ColumnOrName, sort_key: ColumnOrName) -> Column:
    """Collect values into an array ordered by ``sort_key``. Only use on groups of bounded size."""
    entry = F.struct(column(sort_key).alias("place"), column(value).alias("value"))
    return F.sort_array(F.collect_list(entry))["value"]


def airport_visits(
    documents: DataFrame, order_by: str = "snapshot_id", keys: Sequence[str] = OFFER_KEY
) -> DataFrame:
    """Map each segment to a visit to its destination airport, as input for :func:`group_offers`.

    Visits are ordered by the document's ``order_by`` column, then by position in the document.
    """
    sort_key = F.struct(order_by, *SEGMENT_POSITION)
    first_segment = F.when(F.col("segment_pos") == 0, F.struct(*_FIRST_SEGMENT_FIELDS))
    return flatten_segments(documents).select(
        *keys,
        F.col("destination").alias("airport"),
        sort_key.alias("first_place"),
        sort_key.alias("last_place"),
        first_segment.alias("opening"),
    )


def group_offers(visits: DataFrame, keys: Sequence[str] = OFFER_KEY) -> DataFrame:
    """Return one row per offer, with its first segment's fields, ``destination`` and ``stops``.

    Visits are pre-aggregated by airport, so each offer's collected array has one element per
    airport even under heavy skew, such as a third of all legs sharing one key. The array is also
    returned as ``visits``, so later segments can be merged in without rereading earlier ones.
    """
    per_airport = visits.groupBy(*keys, "airport").agg(
        F.min("first_place").alias("first_place"),
        F.max("last_place").alias("last_place"),
        first_in_group("opening", "first_place").alias("opening"),
    )
    visit = F.struct("airport", "first_place", "last_place", "opening")
    # Repartition first: an offer's airports are in different tasks, so map-side aggregation
    # would have nothing to combine.
    by_offer = per_airport.repartition(*keys).groupBy(*keys)
    offers = by_offer.agg(
        first_in_group("opening", "first_place").alias("opening"),
        last_in_group("airport", "last_place").alias("destination"),
        collect_in_group("airport", "first_place").alias("airports"),
        F.collect_list(visit).alias("visits"),
    )
    stops = intermediate_stops("airports", "opening.origin", "destination")
    return offers.select(
        *keys, "opening.*", "destination", stops.alias("stops"), "visits"
    )


def project_summary(
    offers: DataFrame, *leading_cols: str, stop_count: Column | None = None
) -> DataFrame:
    """Select any ``leading_cols``, followed by the eleven summary columns.

    ``numStops`` is ``stop_count`` if given, otherwise the number of entries in the layover string.
    """
    return (
        offers.withColumn("layover", join_stops("stops"))
        .withColumn(
            "numStops", count_stops("layover") if stop_count is None else stop_count
        )
        .select(*leading_cols, *OFFER_SUMMARY.names)
    )


def summarize_offers(history: DataFrame, order_by: str = "snapshot_id") -> DataFrame:
    """Return one summary row per fetch date, displayed price and leg departure.

    Legs that share this key are merged, even across documents, and their stops are combined. Use
    :func:`summarize_legs` to keep them separate.
    """
    return project_summary(group_offers(airport_visits(history, order_by)))


def summarize_for_loading(history: DataFrame, order_by: str) -> DataFrame:
    """Like :func:`summarize_offers`, but count stops as the price table does: one per airport."""
    offers = group_offers(airport_visits(history, order_by))
    return project_summary(offers, stop_count=F.array_size("stops"))


def summarize_legs(history: DataFrame) -> DataFrame:
    """Return one summary row per leg, without merging legs or shuffling."""
    first_segment = F.col("segments")[0]
    airports = F.col("segments.destination.displayCode")
    legs = explode_legs_with_segments(history).withColumns(
        {
            "flightNumber": first_segment["flightNumber"],
            "marketingCarrier": first_segment["marketingCarrier"]["name"],
            "operatingCarrier": first_segment["operatingCarrier"]["name"],
            "origin": first_segment["origin"]["displayCode"],
            "destination": F.element_at(airports, -1),
        }
    )
    legs = legs.withColumn(
        "stops", intermediate_stops(airports, "origin", "destination")
    )
    return project_summary(legs, "snapshot_id", "itinerary_pos", "leg_pos")


def one_way_tickets(history: DataFrame) -> DataFrame:
    """Return single-leg itineraries with their origin, destination, parsed times and price."""
    leg = F.get("legs", 0)
    segments = leg["segments"]
    return (
        explode_itineraries(history)
        .filter(F.array_size("legs") == 1)
        .withColumns(
            {
                "origin": F.get(segments, 0)["origin"]["displayCode"],
                "destination": F.try_element_at(segments, F.lit(-1))["destination"][
                    "displayCode"
                ],
                "departure_time": parse_time(leg["departure"]),
                "arrival_time": parse_time(leg["arrival"]),
                "stops": F.array_size(segments) - 1,
                "price": parse_price("formattedPrice"),
            }
        )
        .drop("legs")
    )


def chainable_tickets(history: DataFrame) -> DataFrame:
    """Return one-way tickets with two distinct, non-null airports and valid timestamps."""
    tickets = one_way_tickets(history).filter(F.col("origin") != F.col("destination"))
    return tickets.dropna(subset=["departure_time", "arrival_time"])


def filter_offers_matching_search(
    history: DataFrame, max_stops: int = MAX_STOPS
) -> DataFrame:
    """Keep itineraries that match the searched route and date, with at most ``max_stops`` stops."""
    itinerary_route = F.concat("origin", F.lit("-"), "destination")
    return (
        one_way_tickets(history)
        .filter(F.col("stops").between(0, max_stops))
        .filter(itinerary_route == F.col("route"))
        .filter(date_of("departure_time") == F.col("depart_date"))
        .select(
            "snapshot_id",
            "itinerary_pos",
            "fetch_date",
            "route",
            "departure_time",
            "stops",
            "price",
        )
    )


def filter_summary(
    summary: DataFrame,
    origin: str | None = None,
    destination: str | None = None,
    depart_date: str | None = None,
    max_stops: int | None = None,
) -> DataFrame:
    """Keep summary rows that match all given filters; ``depart_date`` is ``yyyy-MM-dd``."""
    if origin is not None:
        summary = summary.filter(F.col("origin") == origin)
    if destination is not None:
        summary = summary.filter(F.col("destination") == destination)
    if depart_date is not None:
        summary = summary.filter(F.col("departure").startswith(f"{depart_date}T"))
    if max_stops is not None:
        summary = summary.filter(F.col("numStops") <= max_stops)
    return summary
