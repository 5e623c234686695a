"""Cheapest and earliest-arrival paths from the home airport, using any number of tickets."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.times import date_of
from farewatch.operators.fares import ROUTE_KEY, filter_priced_rows
from farewatch.operators.offers import chainable_tickets
from farewatch.session import materialize, materialize_with_metrics

MIN_CONNECTION_INTERVAL = "INTERVAL 60 MINUTES"

_STEPS_PER_PASS = 4
_ROUTE_DAY_KEY = ["airport", "destination", "day"]
_NEXT_STATE_EXPRS = (
    "destination AS airport",
    "tickets + int(airport != destination) AS tickets",
    "airport != destination AS is_new",
)


def busiest_origin(df: DataFrame) -> str | None:
    """Return the most frequent origin, breaking ties by lowest code, or None for empty input."""
    top_row = df.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    return top_row.origin if top_row else None


def cheapest_ticket_chains(prices: DataFrame, home: str | None = None) -> DataFrame:
    """Return the lowest total ticket price from ``home`` to each airport, per fetch date.

    Each route is weighted by its lowest fare on that fetch date. Travel dates are ignored, so
    totals are lower bounds. ``single_price`` is the fare for a single direct ticket, if any.
    """
    keys = ["fetch_date", "airport"]
    home = F.lit(busiest_origin(prices) if home is None else home).cast("string")
    routes = (
        filter_priced_rows(prices)
        .filter(
            (F.col("destination") != home) & (F.col("destination") != F.col("origin"))
        )
        .groupBy("fetch_date", *ROUTE_KEY)
        .agg(F.min("price").alias("price"))
    )
    edges = materialize(_with_self_loops(routes, "fetch_date"), "routes")
    direct_fares = edges.filter(F.col("airport") == home).select(
        "fetch_date",
        F.col("destination").alias("airport"),
        F.col("price").alias("single_price"),
    )

    def relax_edges(paths: DataFrame) -> DataFrame:
        return _expand_frontier(paths, edges, keys).selectExpr(
            "fetch_date",
            "total_price + coalesce(price, 0) AS total_price",
            *_NEXT_STATE_EXPRS,
        )

    initial_paths = direct_fares.select(
        *keys, F.col("single_price").cast("bigint").alias("total_price")
    )
    return _run_bellman_ford(initial_paths, keys, "total_price", relax_edges).join(
        direct_fares, keys, "left"
    )


def earliest_arrivals(history: DataFrame, home: str | None = None) -> DataFrame:
    """Return the earliest arrival at each airport, per date of departure from ``home``.

    Connections between tickets require at least one hour.
    """
    tickets = materialize(
        chainable_tickets(history).select(*ROUTE_KEY, "departure_time", "arrival_time"),
        "tickets",
    )
    home = F.lit(busiest_origin(tickets) if home is None else home).cast("string")
    candidates = tickets.filter(F.col("destination") != home)
    initial_paths = (
        candidates.filter(F.col("origin") == home)
        .withColumn("start_date", date_of("departure_time"))
        .groupBy("start_date", F.col("destination").alias("airport"))
        .agg(F.min("arrival_time").alias("earliest_arrival"))
    )
    departures = materialize(
        _non_dominated_departures(candidates.filter(F.col("origin") != home)),
        "departures",
    )
    daily_arrivals = materialize(
        _earliest_arrivals_by_day(departures), "departure-days"
    )
    routes = materialize(
        daily_arrivals.select("airport", "destination").distinct(), "routes"
    )
    earliest_departure = F.col("earliest_arrival") + F.expr(MIN_CONNECTION_INTERVAL)

    def relax_edges(paths: DataFrame) -> DataFrame:
        # Expand only new paths; the outgoing edges of the others have already been relaxed.
        frontier = paths.filter("is_new").select(
            "start_date",
            "airport",
            "tickets",
            earliest_departure.alias("departure_time"),
        )
        probes = frontier.join(routes, "airport").withColumn(
            "day", date_of("departure_time")
        )
        extended_paths = _match_earliest_arrivals(
            probes, departures, daily_arrivals
        ).selectExpr(
            "start_date",
            "destination AS airport",
            "arrival_time AS earliest_arrival",
            "tickets + 1 AS tickets",
            "true AS is_new",
        )
        return paths.withColumn("is_new", F.lit(False)).unionByName(extended_paths)

    return _run_bellman_ford(
        initial_paths,
        ["start_date", "airport"],
        "earliest_arrival",
        relax_edges,
        steps=1,
    )


def _with_self_loops(routes: DataFrame, *keys: str) -> DataFrame:
    """Return routes as ``airport`` to ``destination`` edges, plus a self-loop per destination."""
    self_loops = routes.select(
        *keys, F.col("destination").alias("origin"), "destination"
    ).distinct()
    edges = routes.unionByName(self_loops, allowMissingColumns=True)
    return edges.withColumnRenamed("origin", "airport")


def _expand_frontier(paths: DataFrame, edges: DataFrame, keys: list[str]) -> DataFrame:
    """Join every path to its self-loop, and new paths to their outgoing edges as well.

    The outgoing edges of older paths have already been relaxed.
    """
    return paths.join(edges, keys).filter("is_new OR airport = destination")


def _non_dominated_departures(tickets: DataFrame) -> DataFrame:
    """Return the earliest arrival per route and departure time, excluding dominated departures.

    A departure is dominated if a later one on the same route and day arrives earlier.
    """
    return (
        tickets.groupBy(
            F.col("origin").alias("airport"), "destination", "departure_time"
        )
        .agg(F.min("arrival_time").alias("arrival_time"))
        .withColumn("day", date_of("departure_time"))
        .withColumn("best", _suffix_min_arrival(_ROUTE_DAY_KEY, "departure_time"))
        .filter(F.col("arrival_time") == F.col("best"))
        .drop("best")
    )


def _earliest_arrivals_by_day(departures: DataFrame) -> DataFrame:
    """Return the earliest arrival per route and departure day."""
    return departures.groupBy(*_ROUTE_DAY_KEY).agg(
        F.min("arrival_time").alias("arrival_time")
    )


def _match_earliest_arrivals(
    probes: DataFrame, departures: DataFrame, daily_arrivals: DataFrame
) -> DataFrame:
    """Find each probe row's earliest ``arrival_time`` for same-day and later-day departures.

    Both lookups are range joins implemented as a union and a window: one over the departures of
    a route and day, the other over the route's daily arrivals. For a hot route, a window
    partition therefore holds only one day of departures, or one schedule row per day.
    """

    def match_earliest(
        probe_df: DataFrame, schedule: DataFrame, keys: list[str], order_col: str
    ) -> DataFrame:
        combined = probe_df.unionByName(schedule, allowMissingColumns=True)
        matched = combined.withColumn(
            "arrival_time", _suffix_min_arrival(keys, order_col)
        )
        return matched.dropna(subset=["start_date", "arrival_time"])

    same_day_departures = departures.join(
        probes.select(*_ROUTE_DAY_KEY), _ROUTE_DAY_KEY, "semi"
    )
    next_day_probes = probes.withColumn("day", F.date_add("day", 1))
    return match_earliest(
        probes, same_day_departures, _ROUTE_DAY_KEY, "departure_time"
    ).unionByName(
        match_earliest(
            next_day_probes, daily_arrivals, ["airport", "destination"], "day"
        )
    )


def _suffix_min_arrival(keys: list[str], order_col: str) -> Column:
    return F.min("arrival_time").over(
        Window.partitionBy(*keys).orderBy(F.desc(order_col))
    )


def _run_bellman_ford(
    initial_paths: DataFrame,
    keys: list[str],
    cost_col: str,
    relax_edges: Callable[[DataFrame], DataFrame],
    steps: int = _STEPS_PER_PASS,
) -> DataFrame:
    """Find the minimum ``cost_col`` per key with Bellman-Ford, breaking ties by fewest ``tickets``.

    ``relax_edges`` returns the current paths and their extensions by one ticket. Only the best
    path per key is kept, and iteration stops once no path improves. If self-loops carry the
    current paths forward, each step references the previous one only once, so several ``steps``
    can run in one job.
    """
    best_paths = initial_paths.selectExpr("*", "1 AS tickets", "true AS is_new")
    min_cost_agg = F.min(F.struct(cost_col, "tickets", "is_new")).alias("best")
    while True:
        for _ in range(steps):
            best_paths = (
                relax_edges(best_paths)
                .groupBy(*keys)
                .agg(min_cost_agg)
                .select(*keys, "best.*")
            )
        best_paths, metrics = materialize_with_metrics(
            best_paths, "journeys", improved=F.count_if("is_new")
        )
        if not metrics.get("improved"):
            return best_paths.drop("is_new")
