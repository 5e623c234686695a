"""Reports that rank, look up and compare the stored offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.times import date_of, epoch_days, parse_date
from farewatch.operators.fares import (
    ROUTE_KEY,
    SEARCH_KEY,
    TRIP_KEY,
    distinct_offers,
    filter_priced_rows,
    with_travel_date,
)
from farewatch.operators.frames import null_safe_join
from farewatch.operators.medians import histogram, with_median_values
from farewatch.operators.ordering import with_group_position
from farewatch.operators.searches import STOP_CHOICES
from farewatch.session import materialize

TOP_DESTINATIONS = 5
OUTLIER_DEVIATIONS = 5


def rank_cheapest_first(prices: DataFrame) -> DataFrame:
    """Rank the rows in each search by price, departure time and ID, with null prices last."""
    offers = with_travel_date(prices).select(
        "id",
        *SEARCH_KEY,
        "price",
        "departure_time",
        F.col("price").isNull().alias("is_unpriced"),
    )
    sort_columns = ["is_unpriced", "price", "departure_time", "id"]
    ranked = with_group_position(offers, SEARCH_KEY, sort_columns, carry=["price"])
    return ranked.select(
        "id",
        "fetch_date",
        *TRIP_KEY,
        "price",
        F.col("position").cast("int").alias("price_rank"),
        (F.col("price").cast("bigint") - F.col("first.price")).alias("above_cheapest"),
    )


def lookup_fares_as_of_search(searches: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each search's last known lowest fare as of the search date, and that fare's age.

    A trip's history has at most three fares per day, one per stop count. It is collected into an
    array, so the as-of lookup is an equi-join with at most one match per search.
    """
    fare = F.struct(
        (-epoch_days("fetch_date")).alias("age"), "price", "fetch_date", "num_stops"
    )
    fare_history = (
        filter_priced_rows(prices)
        .filter(F.col("num_stops").between(0, len(STOP_CHOICES) - 1))
        .groupBy(*SEARCH_KEY, "num_stops")
        .agg(F.min("price").alias("price"))
        .groupBy(*TRIP_KEY)
        .agg(F.collect_list(fare).alias("fares"))
    )
    requested_stops = F.split("stops", ",")
    allowed_stops = [
        F.col("stops").isNull() | F.array_contains(requested_stops, name)
        for name in STOP_CHOICES
    ]
    parsed_searches = searches.select(
        "search_id",
        F.col("from_entity_id").alias("origin"),
        F.col("to_entity_id").alias("destination"),
        parse_date("depart_date").alias("travel_date"),
        date_of("requested_at").alias("asked_on"),
        F.array(*allowed_stops).alias("allowed"),
    )

    def is_eligible(fare: Column) -> Column:
        return (fare["fetch_date"] <= F.col("asked_on")) & F.col("allowed")[
            fare["num_stops"]
        ]

    return (
        null_safe_join(parsed_searches, fare_history, TRIP_KEY, "left")
        .withColumn("answer", F.array_min(F.filter("fares", is_eligible)))
        .select(
            "search_id",
            F.col("answer.fetch_date").alias("as_of"),
            F.datediff("asked_on", "answer.fetch_date").alias("age_days"),
            F.col("answer.price").alias("lowest_price"),
        )
    )


def best_tradeoff_offers(prices: DataFrame) -> DataFrame:
    """Return the offers in each search that are Pareto-optimal on price, duration and stops.

    This avoids pairwise comparisons. Only the cheapest offer per stop count and duration is a
    candidate, so even the largest search has at most one row per minute for each stop count. In
    price order, a candidate is kept if it is faster than all preceding ones. This filter runs first
    per stop count and then per stop limit, with each remaining offer exploded to every limit that
    it satisfies.
    """
    candidates = (
        filter_priced_rows(prices)
        .filter((F.col("duration") > 0) & F.col("num_stops").isNotNull())
        .groupBy(*SEARCH_KEY, "num_stops", "duration")
        .agg(F.min(F.struct("price", "id")).alias("cheapest"))
        .select(*SEARCH_KEY, "num_stops", "duration", "cheapest.*")
    )
    frontier_by_stops = _pareto_frontier(candidates, "num_stops")
    stop_limits = F.collect_set("num_stops").over(Window.partitionBy(*SEARCH_KEY))
    offers_by_limit = (
        frontier_by_stops.withColumn("limits", stop_limits)
        .withColumn("stop_limit", F.explode("limits"))
        .filter(F.col("stop_limit") >= F.col("num_stops"))
    )
    return (
        _pareto_frontier(offers_by_limit, "stop_limit")
        .filter(F.col("stop_limit") == F.col("num_stops"))
        .select("id", *SEARCH_KEY, "price", "duration", "num_stops")
    )


def _pareto_frontier(offers: DataFrame, partition_column: str) -> DataFrame:
    preceding_window = (
        Window.partitionBy(*SEARCH_KEY, partition_column)
        .orderBy("price", "duration", "num_stops")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_dominated = F.min("duration").over(preceding_window) <= F.col("duration")
    return offers.withColumn("is_beaten", is_dominated).filter(
        ~F.col("is_beaten").eqNullSafe(True)
    )


def cheapest_destinations(
    prices: DataFrame, count: int = TOP_DESTINATIONS
) -> DataFrame:
    """Return the ``count`` cheapest destinations per origin and fetch date, for upcoming travel."""
    rank_window = Window.partitionBy("origin", "fetch_date").orderBy(
        "price", "destination"
    )
    return (
        filter_priced_rows(prices)
        .filter(F.col("travel_date") >= F.col("fetch_date"))
        .groupBy(*ROUTE_KEY, "fetch_date")
        .agg(
            F.min("price").alias("price"),
            F.min_by("travel_date", F.struct("price", "travel_date")).alias(
                "travel_date"
            ),
        )
        .withColumn("price_rank", F.row_number().over(rank_window))
        .filter(F.col("price_rank") <= count)
        .select(
            "origin", "fetch_date", "price_rank", "destination", "travel_date", "price"
        )
    )


def stop_savings(prices: DataFrame) -> DataFrame:
    """Compare connecting and direct flights on price and duration, per route and stop count.

    Comparisons are within a search, using its cheapest offer for each stop count. Ties go to the
    shortest duration.
    """
    cheapest_offers = (
        filter_priced_rows(prices)
        .filter((F.col("duration") > 0) & (F.col("num_stops") >= 0))
        .groupBy(*SEARCH_KEY, "num_stops")
        .agg(
            F.min("price").alias("price"),
            F.min_by("duration", F.struct("price", "duration")).alias("duration"),
        )
    )
    direct_offer = F.max(F.when(F.col("num_stops") == 0, F.struct("price", "duration")))
    return (
        cheapest_offers.withColumn(
            "direct", direct_offer.over(Window.partitionBy(*SEARCH_KEY))
        )
        .filter((F.col("num_stops") > 0) & F.col("direct").isNotNull())
        .groupBy(*ROUTE_KEY, "num_stops")
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(F.col("price") < F.col("direct.price")).alias("cheaper"),
            F.median(F.col("price") / F.col("direct.price")).alias(
                "median_price_ratio"
            ),
            F.median(F.col("duration") - F.col("direct.duration")).alias(
                "median_extra_minutes"
            ),
        )
    )


def fare_outliers(
    prices: DataFrame, threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find offers more than ``threshold`` median absolute deviations from the trip's median price.

    Both medians are computed from the trip's price histogram. Only the outlier prices are joined
    back, to a materialized projection of the offers, so full rows are read and shuffled only once.
    """
    offers = materialize(
        distinct_offers(prices).select("id", *SEARCH_KEY, "price"), "offers"
    )
    trip_window = Window.partitionBy(*TRIP_KEY)
    price_deviations = (
        with_median_values(histogram(offers, TRIP_KEY, "price"), TRIP_KEY, "price")
        .withColumn("median_price", F.avg("middle").over(trip_window))
        .withColumn("distance", F.abs(F.col("price") - F.col("median_price")))
    )
    outlier_prices = (
        with_median_values(price_deviations, TRIP_KEY, "distance")
        .withColumn("deviation", F.avg("middle").over(trip_window))
        .filter(
            (F.col("deviation") > 0)
            & (F.col("distance") > threshold * F.col("deviation"))
        )
        .select(*TRIP_KEY, "price", "median_price", "deviation")
    )
    side = F.when(F.col("price") < F.col("median_price"), "low").otherwise("high")
    return null_safe_join(offers, outlier_prices, [*TRIP_KEY, "price"]).select(
        "id", *SEARCH_KEY, "price", "median_price", "deviation", side.alias("side")
    )
