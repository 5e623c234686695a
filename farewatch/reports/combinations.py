"""Reports on round-trip, hidden-city and self-transfer fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.stops import STOP_SEPARATOR
from farewatch.functions.times import epoch_seconds, epoch_days
from farewatch.operators.fares import (
    ROUTE_KEY,
    SEARCH_KEY,
    daily_lows,
    filter_priced_rows,
    with_travel_date,
)
from farewatch.operators.frames import null_safe_join
from farewatch.operators.offers import chainable_tickets
from farewatch.session import materialize

LONGEST_STAY_DAYS = 28
SHORTEST_TRANSFER_SECONDS = 2 * 3600
LONGEST_TRANSFER_SECONDS = 24 * 3600


def round_trip_fares(
    prices: DataFrame, max_stay_days: int = LONGEST_STAY_DAYS
) -> DataFrame:
    """Find the cheapest return fare 1 to ``max_stay_days`` days after each outbound daily low.

    Ties go to the earliest return date. Both directions of a route share one window partition,
    which avoids a self-join.
    """
    lows = daily_lows(prices).filter(F.col("origin") != F.col("destination"))
    stay_window = (
        Window.partitionBy(F.least(*ROUTE_KEY), F.greatest(*ROUTE_KEY), "fetch_date")
        .orderBy(epoch_days("travel_date"))
        .rangeBetween(1, max_stay_days)
    )
    is_forward = F.col("origin") < F.col("destination")
    fare = F.struct("lowest_price", "travel_date")
    forward_fare = F.when(is_forward, fare)
    reverse_fare = F.when(~is_forward, fare)
    return_count = F.when(
        is_forward, F.count(reverse_fare).over(stay_window)
    ).otherwise(F.count(forward_fare).over(stay_window))
    cheapest_return = F.when(
        is_forward, F.min(reverse_fare).over(stay_window)
    ).otherwise(F.min(forward_fare).over(stay_window))
    total_price = F.col("lowest_price").cast("bigint") + F.col("back.lowest_price")
    return (
        lows.withColumns(
            {"return_options": return_count.cast("int"), "back": cheapest_return}
        )
        .filter(F.col("return_options") > 0)
        .select(
            *SEARCH_KEY,
            "return_options",
            F.col("back.travel_date").alias("return_date"),
            F.col("lowest_price").alias("outbound_price"),
            F.col("back.lowest_price").alias("return_price"),
            total_price.alias("total_price"),
        )
    )


def hidden_city_fares(prices: DataFrame) -> DataFrame:
    """Find airports that are cheaper to reach as a through ticket's first stop than directly."""
    is_direct = F.col("num_stops") == 0
    is_through = (F.col("num_stops") > 0) & (F.col("layover") != "")
    first_stop = F.substring_index("layover", STOP_SEPARATOR, 1)
    keys = ["origin", "airport", "travel_date", "fetch_date"]
    return (
        filter_priced_rows(prices)
        .filter(is_direct | is_through)
        .withColumn(
            "airport", F.when(is_direct, F.col("destination")).otherwise(first_stop)
        )
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_direct, F.col("price"))).alias("direct_price"),
            F.min(F.when(is_through, F.struct("price", "destination"))).alias(
                "through"
            ),
        )
        .filter(F.col("through.price") < F.col("direct_price"))
        .select(
            *keys,
            "direct_price",
            F.col("through.price").alias("through_price"),
            F.col("through.destination").alias("ticketed_to"),
            (F.col("direct_price") - F.col("through.price"))
            .cast("bigint")
            .alias("saving"),
        )
    )


def self_transfer_savings(history: DataFrame) -> DataFrame:
    """Compare each through fare with the cheapest two tickets that connect in 2 to 24 hours.

    To avoid a pairwise join of tickets, candidate transfer airports are found per search. Each
    first ticket then looks up the cheapest onward fare in its connection window.
    """
    tickets = materialize(
        with_travel_date(chainable_tickets(history).filter(F.col("price") > 0))
        .groupBy(*SEARCH_KEY, "departure_time", "arrival_time")
        .agg(F.min("price").alias("price")),
        "tickets",
    )
    first_tickets = (
        tickets.withColumnRenamed("destination", "via_airport")
        .groupBy("fetch_date", "origin", "travel_date", "via_airport", "arrival_time")
        .agg(F.min("price").alias("first_price"))
    )
    arrivals = null_safe_join(
        first_tickets,
        _transfer_options(tickets),
        ["fetch_date", "origin", "travel_date", "via_airport"],
    )
    split_price = F.col("first_price").cast("bigint") + F.col("onward_price")
    return (
        _with_onward_price(arrivals, tickets)
        .groupBy("fetch_date", *ROUTE_KEY, "travel_date", "through_price")
        .agg(
            F.min(F.struct(split_price.alias("split_price"), "via_airport")).alias(
                "best"
            )
        )
        .select(
            "*",
            "best.*",
            (F.col("through_price") - F.col("best.split_price")).alias("saving"),
        )
        .drop("best")
    )


def _transfer_options(tickets: DataFrame) -> DataFrame:
    """Return one row per search and candidate transfer airport, with the search's through price.

    A candidate has tickets both from the origin and to the destination. The two intersected arrays
    hold at most one entry per airport.
    """
    through_fares = tickets.groupBy(*SEARCH_KEY).agg(
        F.min("price").alias("through_price")
    )
    outbound_keys = ["fetch_date", "origin", "travel_date"]
    inbound_keys = ["fetch_date", "destination"]
    outbound = tickets.groupBy(*outbound_keys).agg(
        F.collect_set("destination").alias("reached")
    )
    inbound = tickets.groupBy(*inbound_keys).agg(
        F.collect_set("origin").alias("feeding")
    )
    via_airport = F.explode(F.array_intersect("reached", "feeding")).alias(
        "via_airport"
    )
    return null_safe_join(
        null_safe_join(through_fares, outbound, outbound_keys), inbound, inbound_keys
    ).select(*SEARCH_KEY, "through_price", via_airport)


def _with_onward_price(arrivals: DataFrame, tickets: DataFrame) -> DataFrame:
    """Add the lowest fare from ``via_airport`` to ``destination`` in each connection window.

    Time is bucketed into blocks as long as the connection window. Each window then spans a suffix
    of one block and a prefix of the next, so its minimum is the lesser of two running minimums.
    """
    block_seconds = LONGEST_TRANSFER_SECONDS - SHORTEST_TRANSFER_SECONDS
    departures = tickets.select(
        "fetch_date",
        F.col("origin").alias("via_airport"),
        "destination",
        "price",
        epoch_seconds("departure_time").alias("leaves"),
        F.explode(F.array(F.lit(0), F.lit(1))).alias("blocks_ahead"),
    ).withColumn("second", F.col("leaves") - F.col("blocks_ahead") * block_seconds)
    window_starts = arrivals.withColumn(
        "second", epoch_seconds("arrival_time") + SHORTEST_TRANSFER_SECONDS
    )

    block_number = F.floor(F.col("second") / block_seconds)
    block_window = Window.partitionBy(
        "fetch_date", "via_airport", "destination", block_number
    )
    suffix_min = F.min(F.when(F.col("blocks_ahead") == 0, F.col("price")))
    next_prefix_min = F.min(F.when(F.col("blocks_ahead") == 1, F.col("price")))
    onward_price = F.least(
        suffix_min.over(block_window.orderBy(F.desc("second"))),
        next_prefix_min.over(block_window.orderBy("second")),
    )
    return (
        window_starts.unionByName(departures, allowMissingColumns=True)
        .withColumn("onward_price", onward_price)
        .dropna(subset=["first_price", "onward_price"])
    )
