"""Entry points that run each network analysis on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch.network import hubs, journeys
from farewatch.sources.datasets import read_prices, read_snapshot_history


def cheapest_ticket_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest ticket chain from the busiest origin to each airport, per fetch date."""
    return journeys.cheapest_ticket_chains(read_prices(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest arrival at each airport from the busiest origin, per start date."""
    history = read_snapshot_history(spark, data_dir, "origin", "destination")
    return journeys.earliest_arrivals(history)


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the graph of offered routings."""
    return hubs.airport_hub_rank(read_prices(spark, data_dir))
