"""Reports on marketing carriers (sellers) and operating carriers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.fares import (
    FLIGHT_KEY,
    HASHED_SEARCH_KEY,
    ROUTE_KEY,
    SEARCH_KEY,
    TRIP_KEY,
    split_offers_by_group_size,
)
from farewatch.operators.frames import null_safe_join, union_by_name
from farewatch.operators.medians import low_cardinality_median

SELLER = "marketing_carrier"
OPERATOR = "operating_carrier"


def unify_carrier_names(prices: DataFrame) -> DataFrame:
    """Map each carrier spelling to a ``canonical_name``, the carrier's most frequent spelling.

    Spellings match if they differ only in case, accents, spacing and punctuation.
    """
    spellings = (
        prices.select(F.explode(F.array(SELLER, OPERATOR)).alias("spelling"))
        .dropna()
        .groupBy("spelling")
        .agg(F.count("*").alias("mentions"))
        .withColumn("name_key", _normalize_name(F.col("spelling")))
    )
    # Spellings with no letters or digits all have an empty key, so treat each as its own carrier.
    carrier_window = Window.partitionBy(
        "name_key", F.when(F.col("name_key") == "", F.col("spelling"))
    )
    canonical = F.first("spelling").over(
        carrier_window.orderBy(F.desc("mentions"), "spelling")
    )
    return spellings.select(
        "spelling", "name_key", canonical.alias("canonical_name"), "mentions"
    )


def _normalize_name(spelling: Column) -> Column:
    """Normalize a name to lowercase letters and digits, without accents.

    Spark has no Unicode normalization, so this runs as a pandas UDF, once per distinct spelling.
    """

    def normalize_text(text: str) -> str:
        decomposed = unicodedata.normalize("NFKD", text).lower()
        return "".join(
            char for char in decomposed if char.isalpha() or char.isdecimal()
        )

    @F.pandas_udf("string")
    def name_key(spellings: pd.Series) -> pd.Series:
        return spellings.map(normalize_text)

    return name_key(spelling)


def carrier_route_shares(prices: DataFrame) -> DataFrame:
    """Compute each seller's offer share, median price and lowest-price count per route.

    ``contests`` counts the searches in which the seller has an offer, and ``wins`` those in which
    it has the lowest price, including ties.
    """
    keys = [*ROUTE_KEY, SELLER]
    # Split by trip rather than by search, so that a price repeated across fetch dates is
    # pre-aggregated before the next shuffle.
    regular, large = split_offers_by_group_size(prices, TRIP_KEY, [SELLER, "price"])
    offers = union_by_name([_flag_search_winners(regular), large])
    seller_stats = low_cardinality_median(
        offers, keys, "price", "median_price", ["entered", "won"]
    )
    share = F.col("row_count") / F.sum("row_count").over(Window.partitionBy(*ROUTE_KEY))
    shares = seller_stats.withColumn("offer_share", share)
    return null_safe_join(shares, _count_search_wins(large), keys, "left").select(
        *keys,
        F.col("row_count").alias("offers"),
        "offer_share",
        "median_price",
        (F.col("entered") + F.zeroifnull("contests")).alias("contests"),
        (F.col("won") + F.zeroifnull("wins")).alias("wins"),
    )


def _flag_search_winners(offers: DataFrame) -> DataFrame:
    """Flag each seller's cheapest offer per search as ``entered``, and ``won`` if none is lower."""
    is_seller_lowest = (
        F.row_number().over(
            Window.partitionBy(*HASHED_SEARCH_KEY, SELLER).orderBy("price")
        )
        == 1
    )
    is_lowest = F.col("price") == F.min("price").over(
        Window.partitionBy(*HASHED_SEARCH_KEY)
    )
    return offers.withColumn("entered", is_seller_lowest).withColumn(
        "won", F.col("entered") & is_lowest
    )


def _count_search_wins(offers: DataFrame) -> DataFrame:
    """Count ``contests`` and ``wins`` per route and seller, for trips too large for one task."""
    return (
        offers.groupBy(*SEARCH_KEY, SELLER)
        .agg(F.min("price").alias("price"))
        .withColumn(
            "lowest_price", F.min("price").over(Window.partitionBy(*SEARCH_KEY))
        )
        .groupBy(*ROUTE_KEY, SELLER)
        .agg(
            F.count("*").alias("contests"),
            F.count_if(F.col("price") == F.col("lowest_price")).alias("wins"),
        )
    )


def codeshare_pairs(prices: DataFrame) -> DataFrame:
    """Return each codeshare pair's flight count, route count and share of the seller's flights."""
    listings = (
        prices.where((F.col(SELLER) != "") & (F.col(OPERATOR) != ""))
        .select(*FLIGHT_KEY, SELLER, OPERATOR)
        .distinct()
    )
    # A flight may be listed under several operators, but counts only once in its seller's total.
    is_first = F.col(OPERATOR) == F.min(OPERATOR).over(
        Window.partitionBy(*FLIGHT_KEY, SELLER)
    )
    pairs = (
        listings.withColumn("is_first", is_first)
        .groupBy(SELLER, OPERATOR, *ROUTE_KEY)
        .agg(F.count("*").alias("flights"), F.count_if("is_first").alias("firsts"))
        .groupBy(SELLER, OPERATOR)
        .agg(
            F.sum("flights").alias("flights"),
            F.count("*").alias("routes"),
            F.sum("firsts").alias("firsts"),
        )
    )
    seller_flight_count = F.sum("firsts").over(Window.partitionBy(SELLER))
    pair_window = Window.partitionBy(
        F.least(SELLER, OPERATOR), F.greatest(SELLER, OPERATOR)
    )
    return (
        pairs.withColumn("share_of_seller", F.col("flights") / seller_flight_count)
        .where(F.col(SELLER) != F.col(OPERATOR))
        .withColumn("mutual", F.count("*").over(pair_window) > 1)
        .drop("firsts")
    )
