"""Grouping keys and aggregations for each reporting grain of the price table.

A *route* is an origin and a destination, a *trip* is a route on one travel date, a *search* is a
trip on one fetch date, and a *flight* is a route with a departure time and flight number. Strings
are compared exactly. Only prices above 0 count as fares.

The daily series are plain aggregations, so partial aggregation reduces hot routes and duplicates
before the shuffle. The result has one row per fetch date for a trip or flight, and one row per
travel date and fetch date for a route. Window partitions over these series are therefore bounded
by the number of dates, not by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.times import date_of
from farewatch.operators.ordering import split_large_groups
from farewatch.schemas import PRICE_VALUE_COLUMNS

ROUTE_KEY = ["origin", "destination"]
TRIP_KEY = [*ROUTE_KEY, "travel_date"]
SEARCH_KEY = [*TRIP_KEY, "fetch_date"]
FLIGHT_KEY = [*ROUTE_KEY, "departure_time", "flight_number"]
# Lead with a hash: sorts are fast only with a high-cardinality first key, which an airport is not.
HASHED_SEARCH_KEY = ["search_hash", *SEARCH_KEY]


def with_travel_date(df: DataFrame) -> DataFrame:
    """Add ``travel_date``, the date of ``departure_time``."""
    return df.withColumn("travel_date", date_of("departure_time"))


def filter_priced_rows(prices: DataFrame) -> DataFrame:
    """Keep rows with a positive price and add ``travel_date``."""
    return with_travel_date(prices.filter(F.col("price") > 0))


def deduplicate_prices(prices: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Deduplicate rows that differ only in ``id``, keeping the lowest id and a ``copies`` count.

    If ``sort_cols`` is given, deduplication uses a sort that starts with those columns, which must
    be equal across duplicates. Input already partitioned by a subset of them is not shuffled
    again, and the output is sorted within partitions.
    """
    if not sort_cols:
        return (
            prices.groupBy(*PRICE_VALUE_COLUMNS)
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            .select("id", *PRICE_VALUE_COLUMNS, "copies")
        )
    dedup_cols = list(dict.fromkeys([*sort_cols, *PRICE_VALUE_COLUMNS]))
    dedup_window = Window.partitionBy(*dedup_cols).orderBy(F.lit(0))
    numbered = prices.select(
        F.min("id").over(dedup_window).alias("id"),
        *dedup_cols,
        F.count("*").over(dedup_window).alias("copies"),
        F.row_number().over(dedup_window).alias("copy"),
    )
    return numbered.filter(F.col("copy") == 1).drop("copy")


def distinct_offers(prices: DataFrame, sort_cols: Sequence[str] = ()) -> DataFrame:
    """Return deduplicated fares, so that repeated loads do not distort counts and medians.

    ``sort_cols`` is passed to :func:`deduplicate_prices` and may include ``travel_date``.
    """
    offers = (
        deduplicate_prices(filter_priced_rows(prices), sort_cols)
        if sort_cols
        else filter_priced_rows(deduplicate_prices(prices))
    )
    return offers.drop("copies")


def split_offers_by_group_size(
    prices: DataFrame, keys: Sequence[str], sort_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split distinct offers into those in regular and those in skewed (very large) groups.

    Groups are defined by ``keys``, which must be a subset of ``SEARCH_KEY``. Regular offers are
    shuffled once by ``keys`` and sorted by ``HASHED_SEARCH_KEY`` and ``sort_cols``, so windows and
    aggregations over those columns need no further shuffle. Skewed offers stay distributed across
    all tasks, so aggregate them before applying a window.
    """
    regular, skewed = split_large_groups(filter_priced_rows(prices), keys)
    # Recomputing the travel date after the shuffle is cheaper than shuffling the column.
    partition_cols = [
        date_of("departure_time") if key == "travel_date" else key for key in keys
    ]
    repartitioned = with_travel_date(regular.repartition(*partition_cols))
    repartitioned = repartitioned.withColumn("search_hash", F.xxhash64(*SEARCH_KEY))
    return distinct_offers(
        repartitioned, [*HASHED_SEARCH_KEY, *sort_cols]
    ), distinct_offers(skewed)


def daily_lows(prices: DataFrame) -> DataFrame:
    """Return each trip's ``lowest_price`` per fetch date."""
    return (
        filter_priced_rows(prices)
        .groupBy(*SEARCH_KEY)
        .agg(F.min("price").alias("lowest_price"))
    )


def daily_prices(prices: DataFrame) -> DataFrame:
    """Return each flight's lowest ``price`` per fetch date."""
    return (
        filter_priced_rows(prices)
        .groupBy(*FLIGHT_KEY, "fetch_date")
        .agg(F.min("price").alias("price"))
    )


def with_previous_price(daily_df: DataFrame) -> DataFrame:
    """Add each flight's ``previous_date`` and ``previous_price`` to the daily prices."""
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("fetch_date")
    return daily_df.withColumns(
        {
            "previous_date": F.lag("fetch_date").over(flight_window),
            "previous_price": F.lag("price").over(flight_window),
        }
    )


def bookable_lows(prices: DataFrame) -> DataFrame:
    """Return daily lows fetched on or before the travel date, with ``days_ahead`` as lead time."""
    lows = daily_lows(prices).filter(F.col("fetch_date") <= F.col("travel_date"))
    return lows.withColumn("days_ahead", F.datediff("travel_date", "fetch_date"))


def relative_lows(prices: DataFrame) -> DataFrame:
    """Return bookable lows with ``trip_days`` and ``relative_price`` (ratio to the trip median)."""
    trip_window = Window.partitionBy(*TRIP_KEY)
    return bookable_lows(prices).withColumns(
        {
            "relative_price": F.col("lowest_price")
            / F.median("lowest_price").over(trip_window),
            "trip_days": F.count("*").over(trip_window),
        }
    )
