"""Prioritize which trips to search next under a limited request budget."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.models.features import latest_fetch_date
from farewatch.operators.fares import (
    ROUTE_KEY,
    TRIP_KEY,
    daily_lows,
    filter_priced_rows,
)
from farewatch.operators.ordering import with_surrogate_ids
from farewatch.operators.searches import PARAMETERS, object_key

# Each day's search ids are offset by its epoch day multiplied by this value.
IDS_PER_DAY = 10**10


def plan_next_searches(prices: DataFrame, last_id: int = 0) -> DataFrame:
    """Plan the next day's searches for all upcoming trips, in the extract's input schema.

    ``missed_changes`` is the expected number of changes to a trip's lowest fare in the ``age_days``
    since its last fetch, based on its historical daily change rate (0.5 for a new trip).
    ``priority`` ranks trips by that value, highest first, so filtering on it enforces a request
    budget. ``is_sendable`` is false if the extract would reject an airport code. Search ids are
    greater than ``last_id`` and than the ids planned for any earlier day.
    """
    next_day = F.date_add(latest_fetch_date(filter_priced_rows(prices)), 1)
    prev_price = F.lag("lowest_price").over(
        Window.partitionBy(*TRIP_KEY).orderBy("fetch_date")
    )
    trips = (
        daily_lows(prices)
        .filter(F.col("travel_date") >= next_day)
        .withColumn("has_changed", F.col("lowest_price") != prev_price)
        .groupBy(*TRIP_KEY)
        .agg(
            F.count_if("has_changed").alias("changes"),
            F.datediff(F.max("fetch_date"), F.min("fetch_date")).alias("watched_days"),
            F.datediff(next_day, F.max("fetch_date")).alias("age_days"),
        )
    )
    missed_changes = (
        (F.col("changes") + 1) * F.col("age_days") / (F.col("watched_days") + 2)
    )
    scored_trips = trips.withColumns(
        {"missed_changes": missed_changes, "most_missed_first": -missed_changes}
    )
    id_offset = F.unix_date(next_day).cast("bigint") * IDS_PER_DAY
    optional_cols = [column for _, column, default in PARAMETERS if default is not None]
    searches = with_surrogate_ids(
        scored_trips, ["most_missed_first", "travel_date", *ROUTE_KEY]
    ).select(
        (F.greatest(id_offset, F.lit(last_id)) + F.col("id")).alias("search_id"),
        next_day.cast("timestamp_ntz").alias("requested_at"),
        F.col("origin").alias("from_entity_id"),
        F.col("destination").alias("to_entity_id"),
        F.col("travel_date").cast("string").alias("depart_date"),
        *[F.lit(None).cast("string").alias(column) for column in optional_cols],
        F.col("id").alias("priority"),
        "age_days",
        "missed_changes",
    )
    return searches.withColumn("is_sendable", object_key().isNotNull())
