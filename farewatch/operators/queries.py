"""Queries that run the transformation operators against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.functions.documents import compact_json, entry_count
from farewatch.operators import connections, flatten, inference, offers, snapshots
from farewatch.operators.frames import preview, union_by_name
from farewatch.operators.offers import OFFER_KEY, SUMMARY_SEGMENT_FIELDS
from farewatch.operators.ordering import with_surrogate_ids
from farewatch.operators.validation import validate_offers, select_valid_offers
from farewatch.schemas import TEXT, struct_of, search_result_schema
from farewatch.sources.datasets import (
    read_landed_files,
    read_prices,
    read_snapshot_history,
    read_table,
)


def tag_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed object with its folder's fetch date, without reading the body."""
    return snapshots.tag_snapshots(read_landed_files(spark, data_dir)).drop("body")


def compact_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minify each API response body, keeping only the message and the declared result fields."""
    body = compact_json("body", struct_of(message=TEXT, data=search_result_schema()))
    return read_table(spark, data_dir, "api_replies").withColumn("body", body)


def union_drifted_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all landed itineraries into one table, handling schema drift between days."""
    return snapshots.union_drifted_snapshots(read_landed_files(spark, data_dir))


def explode_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per itinerary with its price and leg count."""
    itineraries_df = flatten.explode_itineraries(
        read_snapshot_history(spark, data_dir, "origin")
    )
    return itineraries_df.select(
        "snapshot_id",
        "itinerary_pos",
        "fetch_date",
        "formattedPrice",
        entry_count("legs").alias("legs"),
    )


def explode_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leg with its times, segment count and itinerary price."""
    legs_df = flatten.explode_legs(read_snapshot_history(spark, data_dir, "origin"))
    with_counts_df = legs_df.withColumn("segments", entry_count("segments"))
    return with_counts_df.drop("route", "depart_date", "message")


def flatten_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per segment with its itinerary's price and its leg's times."""
    history_df = read_snapshot_history(spark, data_dir, *SUMMARY_SEGMENT_FIELDS)
    return flatten.flatten_segments(history_df).select(
        *connections.SEGMENT_KEY,
        "fetch_date",
        "formattedPrice",
        "departure",
        "arrival",
        "duration",
        *SUMMARY_SEGMENT_FIELDS,
    )


def summarize_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per leg."""
    return offers.summarize_legs(
        read_snapshot_history(spark, data_dir, *SUMMARY_SEGMENT_FIELDS)
    )


def offer_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stop of each offer, numbered in travel order."""
    history_df = read_snapshot_history(spark, data_dir, *SUMMARY_SEGMENT_FIELDS)
    stop = F.posexplode("stops").alias("stop_pos", "airport")
    grouped_df = offers.group_offers(offers.airport_visits(history_df))
    return grouped_df.select(*OFFER_KEY, "origin", "destination", stop)


def preview_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 offer summary rows by fetch date, formatted price and departure."""
    history_df = read_snapshot_history(spark, data_dir, *SUMMARY_SEGMENT_FIELDS)
    return preview(offers.summarize_offers(history_df), order=OFFER_KEY)


def conform_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the valid staged offers to the price table schema without loading them."""
    return select_valid_offers(
        validate_offers(read_table(spark, data_dir, "staged_offers"))
    )


def stack_known_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the loaded offers, which have an ``id``, with staged ones, which have a ``row_id``."""
    return union_by_name(
        [read_prices(spark, data_dir), conform_offers(spark, data_dir)]
    )


def renumber_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new consecutive ids to all loaded rows in fetch date order, even after late loads."""
    prices_df = read_prices(spark, data_dir).select(
        F.col("id").alias("old_id"), "fetch_date"
    )
    return with_surrogate_ids(prices_df, ["fetch_date", "old_id"])


def filter_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itineraries that match their one-way search."""
    history_df = read_snapshot_history(spark, data_dir, "origin", "destination")
    return offers.filter_offers_matching_search(history_df)


def next_departure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each segment to the next listing of the same flight number."""
    return connections.next_departure_gaps(
        read_snapshot_history(spark, data_dir, "flightNumber")
    )


def connection_layovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the layover duration of each connection."""
    fields = ("departure", "arrival", "origin", "destination")
    return connections.connection_layovers(
        read_snapshot_history(spark, data_dir, *fields)
    )


def typed_itineraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all landed itineraries, with a typed column for each field found in any of them."""
    return inference.typed_itineraries(read_landed_files(spark, data_dir))
