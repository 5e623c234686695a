"""Tests for the network analyses against plain Python reference implementations."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from farewatch.network import hubs, journeys, queries
from tests.builders import itinerary, leg, loaded, snapshot
from tests.support import frame

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir"]


def get_busiest_origin(rows):
    counts = Counter(row["origin"] for row in rows)
    return min(counts, key=lambda origin: (-counts[origin], origin))


def reference_cheapest_paths(prices):
    source = get_busiest_origin(prices)
    fares_by_date = defaultdict(lambda: defaultdict(dict))
    for row in prices:
        if (row["price"] or 0) > 0:
            outbound_fares = fares_by_date[row["fetch_date"]][row["origin"]]
            outbound_fares[row["destination"]] = min(
                row["price"], outbound_fares.get(row["destination"], 2**31)
            )
    for fetch_date, routes in fares_by_date.items():
        queue, visited = [(0, 0, source)], set()
        while queue:
            total_price, num_tickets, airport = heapq.heappop(queue)
            if airport in visited:
                continue
            visited.add(airport)
            if airport != source:
                yield fetch_date, airport, total_price, num_tickets, routes[source].get(
                    airport
                )
            for destination, price in routes[airport].items():
                heapq.heappush(
                    queue, (total_price + price, num_tickets + 1, destination)
                )


def reference_earliest_arrivals(tickets):
    source = get_busiest_origin(tickets)
    tickets_by_origin = defaultdict(set)
    for row in tickets:
        ticket = (row["departure_time"], row["destination"], row["arrival_time"])
        if row["destination"] != source:
            tickets_by_origin[row["origin"]].add(ticket)
    for start_date in {
        departure.date() for departure, _, _ in tickets_by_origin[source]
    }:
        frontier = {
            (dest, arrival)
            for departure, dest, arrival in tickets_by_origin[source]
            if departure.date() == start_date
        }
        min_tickets, num_tickets = {}, 1
        while frontier:
            min_tickets.update(dict.fromkeys(frontier, num_tickets))
            frontier = {
                (dest, arrival)
                for airport, prev_arrival in frontier
                for departure, dest, arrival in tickets_by_origin[airport]
                if departure >= prev_arrival + timedelta(hours=1)
            } - min_tickets.keys()
            num_tickets += 1
        for airport in {airport for airport, _ in min_tickets}:
            earliest_arrival = min(
                arrival for dest, arrival in min_tickets if dest == airport
            )
            yield start_date, airport, earliest_arrival, min_tickets[
                airport, earliest_arrival
            ]


def reference_pagerank(prices):
    routings = {
        (row["origin"], row["layover"] or "", row["destination"]) for row in prices
    }
    paths = [
        [origin, *filter(None, stops.split(", ")), dest]
        for origin, stops, dest in routings
    ]
    airports = sorted({airport for path in paths for airport in path})
    num_airports = len(airports)
    weights = np.zeros((num_airports, num_airports))
    for path in paths:
        for source, target in set(pairwise(path)):
            weights[airports.index(target), airports.index(source)] += source != target
    transition_matrix = np.where(weights.any(axis=0), weights, 1.0)
    transition_matrix /= transition_matrix.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(num_airports) - 0.85 * transition_matrix,
        np.full(num_airports, 0.15 / num_airports),
    )
    return zip(
        airports,
        scores,
        (weights > 0).sum(axis=1),
        (weights > 0).sum(axis=0),
        strict=True,
    )


def assert_pagerank_matches(result_df, prices):
    actual = {airport: values for airport, *values in result_df.collect()}
    expected = reference_pagerank(prices)
    assert actual == {
        airport: pytest.approx(values, rel=1e-8) for airport, *values in expected
    }


def test_cheapest_chains_handle_long_paths_and_break_ties_by_fewest_tickets(spark):
    path = [
        loaded(n, origin=f"A{n}", destination=f"A{n + 1}", price=10) for n in range(11)
    ]
    shortcut = loaded(99, origin="A0", destination="A2", price=20)
    chains_df = journeys.cheapest_ticket_chains(
        frame(spark, "price_history", [*path, shortcut])
    )
    actual = {row.airport: row[2:] for row in chains_df.collect()}
    assert (actual["A2"], actual["A11"]) == ((20, 1, 20), (110, 10, None))


def test_path_with_fewest_tickets_can_use_later_intermediate_arrival(spark):
    timetable = [
        ("H A", 1, 2),
        ("A B", 3, 4),
        ("H B", 1, 8),
        ("B C", 9, 10),
        ("C D", 10, 11),
    ]
    legs = [
        leg(route, *[f"2024-04-01T{h:02}:00:00" for h in hours])
        for route, *hours in timetable
    ]
    history_df = frame(spark, "snapshot_history", [snapshot(1, *map(itinerary, legs))])
    actual = {
        row.airport: row[2:]
        for row in journeys.earliest_arrivals(history_df, "H").collect()
    }
    assert actual["B"] == (datetime(2024, 4, 1, 4), 2)
    assert actual["C"] == (datetime(2024, 4, 1, 10), 2)
    assert "D" not in actual


@pytest.mark.parametrize(
    "routes",
    [
        [("A", "A")],
        [(f"S{n}", "HUB") for n in range(300)],
        [("IN", "A0"), *[(f"A{n}", f"A{(n + 1) % 12}") for n in range(12)]],
    ],
    ids=["lone airport", "dead end", "ring"],
)
def test_pagerank_converges_on_degenerate_graphs(spark, routes):
    prices = [
        loaded(n, origin=origin, destination=dest)
        for n, (origin, dest) in enumerate(routes)
    ]
    assert_pagerank_matches(
        hubs.airport_hub_rank(frame(spark, "price_history", prices)), prices
    )
