"""Survival analysis of quoted prices and detection of carrier sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.fares import (
    FLIGHT_KEY,
    ROUTE_KEY,
    daily_prices,
    filter_priced_rows,
)
from farewatch.session import materialize

SALE_LOOKBACK_DAYS = 7
SALE_CUT_PERCENT = 10
SALE_COMPARISONS = 5


def fare_lifetimes(prices: DataFrame) -> DataFrame:
    """Estimate, per route, the Kaplan-Meier probability that a price is unchanged after ``days``.

    A spell is a period of constant price that ends when the flight is next observed at a different
    price. A flight's last spell is right-censored: it counts as at risk while observed, but never
    as changed. Spells are aggregated by duration before the route window is applied, so each
    partition holds at most one row per duration in days.
    """
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("fetch_date")
    spell_end = F.coalesce(F.lead("fetch_date").over(flight_window), "last_seen")
    spells = (
        daily_prices(prices)
        .withColumn("previous", F.lag("price").over(flight_window))
        .withColumn(
            "last_seen", F.max("fetch_date").over(Window.partitionBy(*FLIGHT_KEY))
        )
        .filter(~F.col("price").eqNullSafe(F.col("previous")))
        .select(
            *ROUTE_KEY,
            F.datediff(spell_end, "fetch_date").alias("days"),
            (F.lead("price").over(flight_window) > F.col("price")).alias("has_risen"),
        )
    )
    duration_counts = spells.groupBy(*ROUTE_KEY, "days").agg(
        F.count("*").alias("spells"),
        F.count("has_risen").alias("changed"),
        F.count_if("has_risen").alias("rose"),
    )
    route_window = Window.partitionBy(*ROUTE_KEY)
    survival = F.product(1 - F.col("changed") / F.col("at_risk")).over(
        route_window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "at_risk", F.sum("spells").over(route_window.orderBy(F.desc("days")))
        )
        .filter(F.col("changed") > 0)
        .select(
            *ROUTE_KEY, "days", "at_risk", "changed", "rose", survival.alias("survival")
        )
    )


def detect_carrier_sales(prices: DataFrame) -> DataFrame:
    """Find runs of consecutive days when at least half of a carrier's fares were down 10% or more.

    Each fare is compared with the same flight's fare a week earlier, and a day needs at least five
    comparisons. Each carrier is aggregated to one row per route and day, and then to one row per
    day before the carrier window is applied.
    """
    carrier = "marketing_carrier"
    daily_fares = (
        filter_priced_rows(prices)
        .filter(F.col(carrier) != "")
        .groupBy(carrier, *FLIGHT_KEY, "fetch_date")
        .agg(F.min("price").cast("bigint").alias("price"))
    )
    lookback_window = (
        Window.partitionBy(carrier, *FLIGHT_KEY)
        .orderBy(F.unix_date("fetch_date"))
        .rangeBetween(-SALE_LOOKBACK_DAYS, -SALE_LOOKBACK_DAYS)
    )
    price = F.col("price")
    prior_price = F.col("earlier")
    is_discounted = 100 * price <= (100 - SALE_CUT_PERCENT) * prior_price
    discount_percent = F.when(is_discounted, 100 * (prior_price - price) / prior_price)
    daily_route_stats = (
        daily_fares.withColumn("earlier", F.min("price").over(lookback_window))
        .dropna(subset="earlier")
        .groupBy(carrier, "fetch_date", *ROUTE_KEY)
        .agg(
            F.count("*").alias("comparisons"),
            F.count(discount_percent).alias("cuts"),
            F.sum(discount_percent).alias("percents"),
        )
    )
    daily_route_stats = materialize(daily_route_stats, "compared-fares")

    totals = [F.sum(name).alias(name) for name in ("comparisons", "cuts")]
    sale_day_number = F.row_number().over(
        Window.partitionBy(carrier).orderBy("fetch_date")
    )
    sale_days = (
        daily_route_stats.groupBy(carrier, "fetch_date")
        .agg(*totals)
        .filter(f"comparisons >= {SALE_COMPARISONS} AND 2 * cuts >= comparisons")
        .select(
            carrier,
            "fetch_date",
            F.date_sub("fetch_date", sale_day_number).alias("sale"),
        )
    )
    return (
        daily_route_stats.join(sale_days, [carrier, "fetch_date"])
        .groupBy(carrier, "sale")
        .agg(
            F.min("fetch_date").alias("sale_start"),
            F.max("fetch_date").alias("sale_end"),
            *totals,
            F.count_distinct(F.when(F.col("cuts") > 0, F.struct(*ROUTE_KEY))).alias(
                "routes"
            ),
            (F.sum("percents") / F.sum("cuts")).alias("mean_cut_percent"),
        )
        .drop("sale")
    )
