"""Trace missing prices to the pipeline stage that lost them, from search to price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.documents import (
    ITINERARY_LIST_SCHEMA,
    is_successful_response,
    parse_document,
)
from farewatch.functions.keys import landing_key
from farewatch.functions.times import date_of, parse_date
from farewatch.operators.frames import union_by_name, with_columns_evaluated_once
from farewatch.operators.searches import object_key
from farewatch.schemas import struct_of

STAGES = ("answered", "landed", "merged", "loaded")


def trace_lost_fetches(
    searches: DataFrame,
    replies: DataFrame,
    objects: DataFrame,
    history: DataFrame,
    prices: DataFrame,
) -> DataFrame:
    """Return the stages reached and the ``lost_at`` stage for each searched trip and fetch date.

    Each table is reduced to flags keyed by the landing object key for the trip and date, then
    combined in one aggregation. This avoids shuffling response bodies, and partial aggregation
    shrinks hot keys before the shuffle.
    """
    successful_ids = (
        replies.filter(is_successful_response("http_status", "body"))
        .select("search_id")
        .distinct()
    )
    requested = searches.select(
        "search_id",
        object_key().alias("key"),
        F.col("from_entity_id").alias("origin"),
        F.col("to_entity_id").alias("destination"),
        parse_date("depart_date").alias("depart_date"),
        date_of("requested_at").alias("fetch_date"),
    ).join(successful_ids.withColumn("answered", F.lit(True)), "search_id", "left")
    documents = with_columns_evaluated_once(
        objects, document=parse_document("body", struct_of(data=ITINERARY_LIST_SCHEMA))
    )
    landed = documents.select(
        F.col("object_key").alias("key"),
        F.col("document").isNotNull().alias("landed"),
        (F.array_size("document.data.itineraries") == 0).alias("no_offers"),
    )
    merged = history.select(
        landing_key("fetch_date", "depart_date", "route").alias("key")
    )
    route = F.concat("origin", F.lit("-"), "destination")
    loaded = prices.select(
        landing_key("fetch_date", date_of("departure_time"), route).alias("key")
    )

    stage_records = union_by_name(
        [
            requested,
            landed,
            merged.withColumn("merged", F.lit(True)),
            loaded.withColumn("loaded", F.lit(True)),
        ]
    )
    trip_cols = ["origin", "destination", "depart_date", "fetch_date"]
    flags = [(F.count_if(name) > 0).alias(name) for name in (*STAGES, "no_offers")]
    trip_aggs = [F.max(name).alias(name) for name in trip_cols]
    search_count = F.count("search_id").alias("searches")
    per_key = (
        stage_records.dropna(subset="key")
        .groupBy("key")
        .agg(*trip_aggs, search_count, *flags)
    )
    lost_at = (
        F.when(F.col("loaded"), None)
        .when(F.col("no_offers"), "no_offers")
        .when(F.col("merged"), "load")
        .when(F.col("landed"), "merge")
        .when(F.col("answered"), "landing")
        .otherwise("fetch")
    )
    return per_key.filter("searches > 0").select(
        *trip_cols, "searches", *STAGES, lost_at.alias("lost_at")
    )
