"""Reports on how fares vary by booking date and departure time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.times import epoch_days
from farewatch.operators.fares import (
    FLIGHT_KEY,
    ROUTE_KEY,
    SEARCH_KEY,
    TRIP_KEY,
    bookable_lows,
    daily_lows,
    daily_prices,
    relative_lows,
)
from farewatch.operators.medians import low_cardinality_median

NEARBY_DAYS = 3
# Six-hour time slots, starting at midnight.
DAY_SLOTS = ("night", "morning", "afternoon", "evening")


def fare_calendar(prices: DataFrame) -> DataFrame:
    """Return each trip's latest and all-time lowest fares, and the cheapest date within three days.

    Ties are broken by earliest date.
    """
    trips = (
        daily_lows(prices)
        .groupBy(*TRIP_KEY)
        .agg(
            F.max("fetch_date").alias("last_fetch_date"),
            F.max_by("lowest_price", "fetch_date").alias("current_price"),
            F.min("lowest_price").alias("record_price"),
            F.min_by("fetch_date", F.struct("lowest_price", "fetch_date")).alias(
                "record_date"
            ),
        )
    )
    nearby_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy(epoch_days("travel_date"))
        .rangeBetween(-NEARBY_DAYS, NEARBY_DAYS)
    )
    cheapest_nearby = F.min(F.struct("current_price", "travel_date")).over(
        nearby_window
    )
    return trips.withColumn("best", cheapest_nearby).select(
        *trips.columns,
        F.col("best.travel_date").alias("best_nearby_date"),
        F.col("best.current_price").alias("best_nearby_price"),
    )


def booking_curve(prices: DataFrame) -> DataFrame:
    """Compute the median daily lowest fare by route and whole weeks before departure.

    Also reports the median ratio to each trip's typical fare. Trips observed only once are
    excluded because they carry no information about price changes.
    """
    weeks_ahead = F.floor(F.col("days_ahead") / 7).cast("int")
    return (
        relative_lows(prices)
        .filter(F.col("trip_days") > 1)
        .withColumn("weeks_ahead", weeks_ahead)
        .groupBy(*ROUTE_KEY, "weeks_ahead")
        .agg(
            F.count("*").alias("observations"),
            F.array_size(F.collect_set("travel_date")).cast("bigint").alias("trips"),
            F.median("lowest_price").alias("median_price"),
            F.median("relative_price").alias("median_relative"),
        )
    )


def buy_or_wait_hindsight(prices: DataFrame) -> DataFrame:
    """For each daily lowest fare, return the best later price, the days to wait and the saving."""
    # Descending order turns the minimum over later dates into a single-pass running minimum.
    later_dates_window = (
        Window.partitionBy(*TRIP_KEY)
        .orderBy(F.desc("fetch_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cheapest_later = F.min(F.struct("lowest_price", "fetch_date")).over(
        later_dates_window
    )
    saving = F.col("lowest_price").cast("bigint") - F.col("best.lowest_price")
    return (
        bookable_lows(prices)
        .withColumn("best", cheapest_later)
        .select(
            *SEARCH_KEY,
            "lowest_price",
            F.col("best.lowest_price").alias("best_later_price"),
            F.datediff("best.fetch_date", "fetch_date").alias("wait_days"),
            saving.alias("saving"),
            F.when(saving > 0, "wait").otherwise("buy").alias("advice"),
        )
    )


def departure_slot_fares(prices: DataFrame) -> DataFrame:
    """Compute the median fare for each departure time slot by route and weekday (1 is Monday).

    Each flight is counted once, at its latest price.
    """
    flights = (
        daily_prices(prices)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max_by("price", "fetch_date").alias("price"))
        .withColumns(
            {
                "weekday": F.weekday(F.col("departure_time").cast("date")) + 1,
                "slot": F.floor(F.hour("departure_time") / 6),
            }
        )
    )
    slots = low_cardinality_median(
        flights, [*ROUTE_KEY, "weekday", "slot"], "price", "median"
    )
    medians = [
        F.max(F.when(F.col("slot") == slot, F.col("median"))).alias(f"{name}_price")
        for slot, name in enumerate(DAY_SLOTS)
    ]
    return slots.groupBy(*ROUTE_KEY, "weekday").agg(
        F.sum("row_count").alias("flights"), *medians
    )
