"""Report entry points. Each runs against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch.reports import (
    carriers,
    combinations,
    overview,
    shopping,
    spells,
    timing,
    transfers,
    trends,
)
from farewatch.session import materialize
from farewatch.sources.datasets import read_prices, read_snapshot_history, read_table


def daily_lowest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily price series for each trip."""
    return trends.daily_lowest_fares(read_prices(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change in a flight's price."""
    return trends.price_changes(read_prices(spark, data_dir))


def price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return each flight's periods of constant price."""
    return materialize(
        trends.price_periods(read_prices(spark, data_dir)), "price-periods"
    )


def rolling_fare_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily lowest fare with its trailing week."""
    return trends.rolling_fare_stats(read_prices(spark, data_dir))


def offer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the flights added, retained and removed between fetches."""
    return trends.offer_churn(read_prices(spark, data_dir))


def chained_fare_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained fare index over time for each origin airport."""
    return trends.chained_fare_index(read_prices(spark, data_dir))


def fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trip's latest fare with its price history and nearby travel dates."""
    return timing.fare_calendar(read_prices(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each route's fares change as departure approaches."""
    return timing.booking_curve(read_prices(spark, data_dir))


def buy_or_wait_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether booking later would have been cheaper, for each trip and day."""
    return timing.buy_or_wait_hindsight(read_prices(spark, data_dir))


def departure_slot_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's typical fare by weekday and time of day."""
    return timing.departure_slot_fares(read_prices(spark, data_dir))


def rank_cheapest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the offers in each search by ascending price."""
    return shopping.rank_cheapest_first(read_prices(spark, data_dir))


def answer_searches_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each search's lowest fare as of the search date."""
    searches = read_table(spark, data_dir, "fare_searches")
    return shopping.lookup_fares_as_of_search(searches, read_prices(spark, data_dir))


def best_tradeoff_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offers that are Pareto-optimal on price, duration and stops."""
    return shopping.best_tradeoff_offers(read_prices(spark, data_dir))


def cheapest_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest destinations per origin and fetch date."""
    return shopping.cheapest_destinations(read_prices(spark, data_dir))


def stop_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the price and duration of connecting and direct flights on each route."""
    return shopping.stop_savings(read_prices(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers, such as mistake fares and prices missing a decimal point."""
    return shopping.fare_outliers(read_prices(spark, data_dir))


def round_trip_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest return fare within four weeks of each outbound fare."""
    return combinations.round_trip_fares(read_prices(spark, data_dir))


def hidden_city_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airports that are cheaper as a first stop than as a destination."""
    return combinations.hidden_city_fares(read_prices(spark, data_dir))


def self_transfer_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each through fare with the cheapest pair of separate tickets."""
    history = read_snapshot_history(spark, data_dir, "origin", "destination")
    return combinations.self_transfer_savings(history)


def unify_carrier_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a carrier's name to its most frequent spelling."""
    return carriers.unify_carrier_names(read_prices(spark, data_dir))


def carrier_route_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sellers on each route by offer share and price."""
    return carriers.carrier_route_shares(read_prices(spark, data_dir))


def codeshare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the carrier pairs in which one sells flights that the other operates."""
    return carriers.codeshare_pairs(read_prices(spark, data_dir))


def layover_airport_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the connections offered at each layover airport."""
    fields = ("flightNumber", "departure", "arrival", "origin", "destination")
    return transfers.layover_airport_stats(
        read_snapshot_history(spark, data_dir, *fields)
    )


def fare_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fares by month, route and seller, with subtotals."""
    return overview.fare_rollup(read_prices(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each route's price percentiles."""
    return overview.fare_quantiles(read_prices(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flights per origin and week from materialized weekly sketches."""
    sketches = overview.weekly_flight_sketches(read_prices(spark, data_dir))
    return overview.flights_per_week(materialize(sketches, "flight-sketches"))


def approx_frequent_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routings that make up at least 0.1% of all rows."""
    return overview.frequent_routings(read_prices(spark, data_dir))


def sample_route_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 100 rows per route, with sampling weights."""
    return overview.sample_route_offers(read_prices(spark, data_dir))


def fare_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per route, the probability that a price is unchanged after a number of days."""
    return spells.fare_lifetimes(read_prices(spark, data_dir))


def detect_carrier_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a carrier cut the prices of many flights at once."""
    return spells.detect_carrier_sales(read_prices(spark, data_dir))
