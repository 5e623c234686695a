"""Summary reports over the whole price table: rollups, sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.fares import (
    FLIGHT_KEY,
    ROUTE_KEY,
    distinct_offers,
    filter_priced_rows,
)

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The quantiles' relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# 2^14 registers give a standard error of 0.8% in at most 16 kB per sketch.
SKETCH_PRECISION = 14
MIN_FREQUENT_SHARE = 0.001
SAMPLE_ROWS = 100


def fare_rollup(prices: DataFrame) -> DataFrame:
    """Roll up offers, flights and prices by travel month, origin, destination and seller.

    ``depth`` is the number of leading dimensions that a row is grouped by. Subtotals are computed
    from aggregates at the finest grain, so the offers are not expanded once per rollup level.
    """
    dimensions = ["travel_month", *ROUTE_KEY, "marketing_carrier"]
    per_seller = (
        distinct_offers(prices)
        .groupBy(*FLIGHT_KEY, "marketing_carrier")
        .agg(
            F.count("*").alias("offers"),
            F.min("price").alias("min_price"),
            F.sum("price").alias("price_sum"),
            F.max("price").alias("max_price"),
        )
    )
    # A flight with several sellers counts for each of them, but only once in the subtotals.
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("marketing_carrier")
    is_first_seller = F.row_number().over(flight_window) == 1
    base_aggregates = (
        per_seller.withColumns(
            {
                "travel_month": F.trunc(F.col("departure_time").cast("date"), "month"),
                "is_first_seller": is_first_seller,
            }
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("offers").alias("offers"),
            F.count("*").alias("sold_flights"),
            F.count_if("is_first_seller").alias("own_flights"),
            F.min("min_price").alias("min_price"),
            F.sum(F.col("price_sum").cast("decimal(28, 0)")).alias("price_sum"),
            F.max("max_price").alias("max_price"),
        )
    )
    depth = F.lit(len(dimensions)) - F.bit_count(F.grouping_id())
    flights = F.when(F.grouping_id() == 0, F.sum("sold_flights")).otherwise(
        F.sum("own_flights")
    )
    totals = base_aggregates.rollup(*dimensions).agg(
        depth.alias("depth"),
        F.sum("offers").alias("offers"),
        flights.alias("flights"),
        F.min("min_price").alias("min_price"),
        (F.sum("price_sum").cast("double") / F.sum("offers")).alias("mean_price"),
        F.max("max_price").alias("max_price"),
    )
    return totals.select("depth", *[name for name in totals.columns if name != "depth"])


def fare_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate each route's price percentiles using sketches that are merged across tasks."""
    quantiles = F.percentile_approx(
        "price", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_priced_rows(prices)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select(
            *ROUTE_KEY,
            "row_count",
            *[
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def weekly_flight_sketches(prices: DataFrame) -> DataFrame:
    """Count rows and build a HyperLogLog sketch of flights per origin and week (from Monday)."""
    week_start = F.date_sub("fetch_date", F.weekday("fetch_date"))
    return prices.groupBy("origin", week_start.alias("week_start")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*FLIGHT_KEY), SKETCH_PRECISION).alias("sketch"),
    )


def flights_per_week(sketches: DataFrame) -> DataFrame:
    """Estimate each origin's weekly and cumulative distinct flights from weekly sketches."""
    cumulative_window = Window.partitionBy("origin").orderBy("week_start")
    return sketches.select(
        "origin",
        "week_start",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("week_flights"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "flights_to_date"
        ),
    )


def flights_between(sketches: DataFrame, first_week: str, last_week: str) -> DataFrame:
    """Estimate each origin's distinct ``flights`` over an inclusive range of weekly sketches."""
    return (
        sketches.filter(F.col("week_start").between(first_week, last_week))
        .groupBy("origin")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("flights"))
    )


def frequent_routings(
    prices: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return the routings that make up at least ``min_share`` of all rows.

    Routings have low cardinality, so an exact count shuffles little data. The total comes from the
    row counts in the file metadata.
    """
    layover = F.coalesce("layover", F.lit("")).alias("layover")
    return (
        prices.groupBy("origin", layover, "destination")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", prices.agg(F.count("*")).scalar())
        .filter(F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )


def sample_route_offers(
    prices: DataFrame, size: int = SAMPLE_ROWS, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` rows per route. ``weight`` is the number of rows each represents.

    The rows with the lowest ID hashes are selected, so the sample is deterministic. Spark limits
    each route to ``size`` rows per task before the shuffle.
    """
    hash_window = Window.partitionBy(*ROUTE_KEY).orderBy(
        F.xxhash64(F.lit(seed), "id"), "id"
    )
    sampled = prices.withColumn("draw", F.row_number().over(hash_window)).filter(
        F.col("draw") <= size
    )
    weight = F.greatest(F.count("*") / size, F.lit(1.0))
    weights = prices.groupBy(*ROUTE_KEY).agg(weight.alias("weight"))
    return sampled.join(weights, ROUTE_KEY).select(
        "id", *ROUTE_KEY, "fetch_date", "price", "weight"
    )
