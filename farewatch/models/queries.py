"""Entry points that run each model on the price history in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch.models import (
    carrier_effects,
    curve_kinds,
    fair_price,
    forecast,
    next_searches,
    price_drops,
)
from farewatch.sources.datasets import has_table, read_prices, read_table


def carrier_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's price premium or discount relative to its competitors."""
    return carrier_effects.carrier_price_effects(read_prices(spark, data_dir))


def predict_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the expected fare for each offer from the last two weeks."""
    return fair_price.predict_fares(read_prices(spark, data_dir))


def predict_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each flight's price drops by 5% within a week."""
    return price_drops.predict_price_drops(read_prices(spark, data_dir))


def forecast_lowest_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each watched trip's lowest fare for the last week, using only earlier data."""
    return forecast.forecast_lowest_fares(read_prices(spark, data_dir))


def cluster_booking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by booking curve."""
    return curve_kinds.cluster_booking_curves(read_prices(spark, data_dir))


def plan_next_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next day's searches, prioritizing those whose fares most likely changed."""
    max_search_id = None
    if has_table(spark, data_dir, "fare_searches"):
        searches = read_table(spark, data_dir, "fare_searches")
        [max_search_id] = searches.selectExpr("max(search_id)").first()
    return next_searches.plan_next_searches(
        read_prices(spark, data_dir), max_search_id or 0
    )
