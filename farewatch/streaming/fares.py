"""Incrementally maintained fare views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from farewatch.functions.documents import entry_count, parse_document
from farewatch.functions.numbers import parse_price
from farewatch.functions.times import date_of
from farewatch.operators.fares import (
    FLIGHT_KEY,
    ROUTE_KEY,
    SEARCH_KEY,
    TRIP_KEY,
    daily_lows,
    daily_prices,
    with_travel_date,
)
from farewatch.operators.frames import aggregate_sorted, with_columns_evaluated_once
from farewatch.schemas import BIGINT, TIMESTAMP_NTZ, DATE, INT, PRICES, TEXT, struct_of
from farewatch.streaming.job import DailyAggregationJob, IncrementalAggregationJob
from farewatch.streaming.reply_log import ReplyLog

ALERT_PERCENT = 10

_QUOTES_SCHEMA = struct_of(
    data=struct_of(itineraries=ArrayType(struct_of(price=struct_of(formatted=TEXT))))
)


class LatestFares(DailyAggregationJob):
    """Track each flight's latest, previous and all-time lowest daily price from price table rows.

    A flight's state row stores one price per fetch date, so any date can be retracted later.
    """

    source_schema = PRICES
    keys = FLIGHT_KEY
    date_column = "travel_date"

    def contributions(self, batch: DataFrame) -> DataFrame:
        return with_travel_date(daily_prices(batch))

    def reopen(self, state: DataFrame) -> DataFrame:
        return state.select(*FLIGHT_KEY, "travel_date", F.inline("days"))

    def combine(self, contributions: DataFrame) -> DataFrame:
        latest_first = F.sort_array(
            F.collect_list(F.struct("fetch_date", "price")), asc=False
        )
        flights = aggregate_sorted(
            contributions.repartition(*FLIGHT_KEY),
            [*FLIGHT_KEY, "travel_date"],
            latest_first.alias("days"),
            *self.fetch_span(),
        )

        # A date present in both the state and the batch appears twice; its lower price sorts last.
        def is_lowest_for_date(entry: Column, index: Column) -> Column:
            next_entry = F.get("days", index + 1)
            return next_entry.isNull() | ~next_entry["fetch_date"].eqNullSafe(
                entry["fetch_date"]
            )

        return flights.withColumn("days", F.filter("days", is_lowest_for_date))

    def result(self) -> DataFrame:
        latest = F.get("days", 0)
        previous = F.get("days", 1)
        flights = self.table().current().filter(F.isnotnull("days"))
        return flights.select(
            *FLIGHT_KEY,
            latest["fetch_date"].alias("fetch_date"),
            latest["price"].alias("price"),
            previous["fetch_date"].alias("previous_date"),
            previous["price"].alias("previous_price"),
            F.array_min("days.price").alias("lowest_ever"),
        )


class PriceDropAlerts(DailyAggregationJob):
    """Flag the days on which a trip's lowest fare fell at least 10% below its previous minimum.

    A trip's state row stores its daily lows and active alerts, so late-arriving data for an earlier
    day can add, update or retract alerts.
    """

    source_schema = PRICES
    keys = TRIP_KEY
    date_column = "travel_date"

    def contributions(self, batch: DataFrame) -> DataFrame:
        return daily_lows(batch).withColumnRenamed("lowest_price", "price")

    def reopen(self, state: DataFrame) -> DataFrame:
        return state.select(*TRIP_KEY, F.inline("lows"))

    def combine(self, contributions: DataFrame) -> DataFrame:
        prior_days_window = (
            Window.partitionBy(*TRIP_KEY)
            .orderBy("fetch_date")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        price = F.col("price").cast("bigint")
        previous_low = F.col("previous_low").cast("bigint")
        alert = F.when(
            100 * price <= (100 - ALERT_PERCENT) * previous_low,
            F.struct("fetch_date", "price", "previous_low"),
        )
        return (
            contributions.repartition(*TRIP_KEY)
            .groupBy(*SEARCH_KEY)
            .agg(F.min("price").alias("price"))
            .withColumn("previous_low", F.min("price").over(prior_days_window))
            .groupBy(*TRIP_KEY)
            .agg(
                F.collect_list(F.struct("fetch_date", "price")).alias("lows"),
                F.collect_list(alert).alias("alerts"),
                *self.fetch_span(),
            )
        )

    def result(self) -> DataFrame:
        price_drop = (F.col("previous_low") - F.col("price")).cast("double")
        alerts = self.table().current().select(*TRIP_KEY, F.inline("alerts"))
        return alerts.withColumn(
            "drop_percent", 100 * price_drop / F.col("previous_low")
        )


class HourlyLowestFares(IncrementalAggregationJob):
    """Track the lowest quoted fare per searched route and hour from the API reply stream.

    Each body is reduced to an itinerary count and a minimum price before deduplication, and replies
    are pre-aggregated per search and hour before the route lookup join.
    """

    source_schema = struct_of(
        search_id=BIGINT, received_at=TIMESTAMP_NTZ, itineraries=INT, price=INT
    )
    keys = (*ROUTE_KEY, "hour_start")
    date_column = "day"

    def __init__(self, spark: SparkSession, root: str, searches: DataFrame):
        super().__init__(spark, root)
        self._routes = searches.select(
            "search_id",
            F.col("from_entity_id").alias("origin"),
            F.col("to_entity_id").alias("destination"),
        ).dropna()

    def prepare(self, source: DataFrame) -> DataFrame:
        document = parse_document("body", _QUOTES_SCHEMA)
        parsed = with_columns_evaluated_once(
            source.filter(F.col("http_status") == 200), document=document
        )
        prices = F.transform("document.data.itineraries.price.formatted", parse_price)
        return (
            parsed.filter(F.col("document").isNotNull())
            .select("reply_id", "search_id", "received_at", prices.alias("prices"))
            .select(
                "reply_id",
                "search_id",
                "received_at",
                entry_count("prices").alias("itineraries"),
                F.array_min(F.array_remove("prices", 0)).alias("price"),
                date_of("received_at").alias("day"),
            )
        )

    def contributions(self, batch: DataFrame) -> DataFrame:
        return (
            batch.groupBy("search_id", F.window("received_at", "1 hour"))
            .agg(
                F.count("*").alias("replies"),
                F.sum("itineraries").alias("itineraries"),
                F.min("price").alias("lowest_price"),
            )
            .join(self._routes, "search_id")
            .withColumns(
                {"hour_start": F.col("window.start"), "day": date_of("window.start")}
            )
            .drop("search_id", "window")
        )

    def reopen(self, state: DataFrame) -> DataFrame:
        return state

    def combine(self, contributions: DataFrame) -> DataFrame:
        return contributions.groupBy(*self.keys, "day").agg(
            F.sum("replies").alias("replies"),
            F.sum("itineraries").alias("itineraries"),
            F.min("lowest_price").alias("lowest_price"),
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        reply_log = ReplyLog(
            self.spark, f"{self.root}/replies", struct_of(reply_id=BIGINT, day=DATE)
        )
        if not reply_log.has_batch(batch_id):
            with reply_log.first_sight(batch, batch_id) as new_replies:
                super().absorb(new_replies, batch_id)

    def result(self) -> DataFrame:
        return self.table().current().drop("day")
