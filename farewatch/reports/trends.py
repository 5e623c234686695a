"""Reports on how fares and offers change between fetch dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.times import epoch_days
from farewatch.operators.fares import (
    FLIGHT_KEY,
    HASHED_SEARCH_KEY,
    SEARCH_KEY,
    TRIP_KEY,
    daily_lows,
    daily_prices,
    split_offers_by_group_size,
    with_previous_price,
    with_travel_date,
)
from farewatch.operators.medians import histogram, with_median_values

DAYS_PER_WEEK = 7
# A flight price that more than halves or doubles between two fetches is treated as a data error.
MAX_PLAUSIBLE_FACTOR = 2


def daily_lowest_fares(prices: DataFrame) -> DataFrame:
    """Return the distinct offer count, price range, median price and cheapest offer per search.

    Ties for the cheapest offer are broken by earliest departure, then by load order.
    """
    regular, large = split_offers_by_group_size(prices, SEARCH_KEY, ["price"])
    summaries = _summarize_searches(regular, HASHED_SEARCH_KEY).drop("search_hash")
    return summaries.unionByName(_summarize_searches(large, SEARCH_KEY))


def _summarize_searches(offers: DataFrame, group_cols: list[str]) -> DataFrame:
    offer = F.struct(
        "departure_time", "id", "flight_number", "marketing_carrier", "num_stops"
    )
    price_histogram = histogram(
        offers, group_cols, "price", F.min(offer).alias("offer")
    )
    summaries = (
        with_median_values(price_histogram, group_cols, "price")
        .groupBy(*group_cols)
        .agg(
            F.sum("frequency").alias("offers"),
            F.min("price").alias("lowest_price"),
            F.avg("middle").alias("median_price"),
            F.max("price").alias("highest_price"),
            F.min_by("offer", "price").alias("cheapest"),
        )
    )
    offer_fields = ("flight_number", "departure_time", "marketing_carrier", "num_stops")
    return summaries.select("*", *[f"cheapest.{name}" for name in offer_fields]).drop(
        "cheapest"
    )


def price_changes(prices: DataFrame) -> DataFrame:
    """Return each change from a flight's previous price, regardless of the gap between fetches."""
    price_delta = (F.col("price") - F.col("previous_price")).cast("double")
    return (
        with_previous_price(daily_prices(prices))
        .filter(F.col("price") != F.col("previous_price"))
        .select(
            *FLIGHT_KEY,
            "fetch_date",
            "previous_date",
            "previous_price",
            "price",
            (100 * price_delta / F.col("previous_price")).alias("change_percent"),
        )
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per flight and run of equal prices.

    ``valid_to`` is exclusive and null for the latest period. Each period is derived from its first
    row and that of the next period, so all steps share one shuffle.
    """
    flight_window = Window.partitionBy(*FLIGHT_KEY)
    ordered_window = flight_window.orderBy("fetch_date")
    period_starts = (
        with_previous_price(daily_prices(prices))
        .withColumns(
            {
                "day": F.row_number().over(ordered_window),
                "days": F.count("*").over(flight_window).cast("int"),
                "last_date": F.max("fetch_date").over(flight_window),
            }
        )
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    )
    next_start = F.coalesce(F.lead("day").over(ordered_window), F.col("days") + 1)
    return period_starts.select(
        *FLIGHT_KEY,
        F.col("fetch_date").alias("valid_from"),
        F.lead("fetch_date").over(ordered_window).alias("valid_to"),
        F.coalesce(F.lead("previous_date").over(ordered_window), "last_date").alias(
            "last_seen"
        ),
        "price",
        (next_start - F.col("day")).alias("observations"),
    )


def rolling_fare_stats(prices: DataFrame) -> DataFrame:
    """Return each trip's daily lowest fares with their trailing seven-day mean, min and max."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy(epoch_days("fetch_date"))
    week_window = trip_window.rangeBetween(1 - DAYS_PER_WEEK, 0)
    return (
        daily_lows(prices)
        .withColumns(
            {
                "week_days": F.count("*").over(week_window).cast("int"),
                "week_mean": F.avg("lowest_price").over(week_window),
                "week_min": F.min("lowest_price").over(week_window),
                "week_max": F.max("lowest_price").over(week_window),
            }
        )
        .withColumn("ratio_to_mean", F.col("lowest_price") / F.col("week_mean"))
    )


def offer_churn(prices: DataFrame) -> DataFrame:
    """Count each trip's flights that were kept, added, withdrawn or relisted since its last fetch.

    Flights are pre-aggregated by the date they were last listed, which avoids joining or
    collecting lists of flights.
    """
    last_listed = F.lag("fetch_date").over(
        Window.partitionBy(*FLIGHT_KEY).orderBy("fetch_date")
    )
    distinct_listings = prices.select(*FLIGHT_KEY, "fetch_date").distinct()
    listings = distinct_listings.withColumn("last_listed", last_listed)
    counts = with_travel_date(listings).groupBy(*SEARCH_KEY, "last_listed").count()

    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("fetch_date")
    earlier_dates_window = (
        Window.partitionBy(*TRIP_KEY)
        .orderBy(epoch_days("fetch_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    per_fetch = (
        counts.withColumn(
            "previous_date", F.max("fetch_date").over(earlier_dates_window)
        )
        .groupBy(*SEARCH_KEY, "previous_date")
        .agg(
            F.sum("count").alias("listed"),
            _sum_where("count", F.col("last_listed") == F.col("previous_date")).alias(
                "kept"
            ),
            _sum_where("count", F.col("last_listed") < F.col("previous_date")).alias(
                "returned"
            ),
        )
    )
    return per_fetch.select(
        *SEARCH_KEY,
        "previous_date",
        "kept",
        (F.col("listed") - F.col("kept")).alias("added"),
        (F.lag("listed").over(trip_window) - F.col("kept")).alias("withdrawn"),
        "returned",
    ).dropna(subset="previous_date")


def chained_fare_index(prices: DataFrame) -> DataFrame:
    """Compute a chain-linked fare index (base 100) per origin from matched flights.

    Each link is the geometric mean of the price ratios of flights priced on both a fetch date and
    the origin's previous one. Flights entering or leaving the watch list do not affect the index.
    """
    ratio = F.col("price") / F.col("previous_price")
    is_plausible = ratio.between(1 / MAX_PLAUSIBLE_FACTOR, MAX_PLAUSIBLE_FACTOR)
    log_ratio_sums = (
        with_previous_price(daily_prices(prices))
        .groupBy("origin", "fetch_date", "previous_date")
        .agg(
            F.count_if(is_plausible).alias("flights"),
            F.sum(F.when(is_plausible, F.log(ratio))).alias("log_sum"),
        )
    )
    window = Window.partitionBy("origin").orderBy(epoch_days("fetch_date"))
    prev_fetch_date = F.max("fetch_date").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    match_count = _sum_where("flights", F.col("is_matched"))
    mean_log = F.try_divide(_sum_where("log_sum", F.col("is_matched")), match_count)
    links = (
        log_ratio_sums.withColumn(
            "is_matched", F.col("previous_date") == prev_fetch_date
        )
        .groupBy("origin", "fetch_date")
        .agg(
            match_count.alias("matched_flights"),
            F.coalesce(mean_log, F.lit(0.0)).alias("link"),
        )
    )
    return links.select(
        "origin",
        "fetch_date",
        "matched_flights",
        F.exp("link").alias("link_ratio"),
        (100 * F.exp(F.sum("link").over(window))).alias("fare_index"),
    )


def _sum_where(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
