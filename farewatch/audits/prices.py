"""Audits of the price table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.fares import SEARCH_KEY, TRIP_KEY, with_travel_date
from farewatch.schemas import TIMESTAMP_NTZ, INT, PRICE_VALUE_COLUMNS, PRICES, TEXT

_VALUE_FIELD_TYPES = {"text": TEXT, "number": INT, "time": TIMESTAMP_NTZ}


def find_missing_fetch_days(prices: DataFrame) -> DataFrame:
    """Find gaps in each trip's daily time series, with one row per run of missing days.

    ``outage_days`` counts the days on which no data was loaded for any trip. On the remaining
    days, this trip's fetch was missed while other data was loaded.
    """
    previous_date = F.lag("fetch_date").over(
        Window.partitionBy(*TRIP_KEY).orderBy("fetch_date")
    )
    gaps = (
        with_travel_date(prices)
        .select(*SEARCH_KEY)
        .distinct()
        .withColumn("previous_date", previous_date)
        .withColumn("missing_days", F.datediff("fetch_date", "previous_date") - 1)
        .filter(F.col("missing_days") > 0)
    )
    # The array has only one element per calendar day with data.
    loaded_days = (
        prices.select("fetch_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("fetch_date")))
    )
    loaded_days_in_gap = (
        F.array_position("loaded_days", F.col("fetch_date"))
        - F.array_position("loaded_days", F.col("previous_date"))
        - 1
    )
    return gaps.withColumn("loaded_days", loaded_days.scalar()).select(
        *TRIP_KEY,
        F.date_add("previous_date", 1).alias("gap_start"),
        F.date_sub("fetch_date", 1).alias("gap_end"),
        "missing_days",
        (F.col("missing_days") - loaded_days_in_gap).cast("int").alias("outage_days"),
    )


def profile_columns(prices: DataFrame) -> DataFrame:
    """Return the null count, exact distinct count and max string length per fetch date and column.

    ``null_jump`` flags a null rate more than twice that of all other dates combined.
    """
    typed_structs = [
        _to_typed_struct(name) for name in PRICE_VALUE_COLUMNS if name != "fetch_date"
    ]
    value_counts = (
        prices.select("fetch_date", *typed_structs)
        .unpivot("fetch_date", None, "column_name", "cell")
        .select("fetch_date", "column_name", "cell.*")
        .groupBy("fetch_date", "column_name", *_VALUE_FIELD_TYPES)
        .count()
    )
    is_null = F.col("text").isNull() & F.col("number").isNull() & F.col("time").isNull()
    profile = value_counts.groupBy("fetch_date", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count")).otherwise(0)).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.max(F.length("text")).alias("max_length"),
    )
    column_window = Window.partitionBy("column_name")
    rows, nulls = (
        F.col(name).cast("decimal(19, 0)") for name in ("row_count", "null_count")
    )
    other_rows = F.sum("row_count").over(column_window) - F.col("row_count")
    other_nulls = F.sum("null_count").over(column_window) - F.col("null_count")
    return profile.withColumn(
        "null_jump", nulls * other_rows > rows * (2 * other_nulls)
    )


def _to_typed_struct(col_name: str) -> Column:
    """Wrap a column in a struct with one field per type, so mixed types unpivot without a cast."""
    fields = [
        (
            F.col(col_name)
            if PRICES[col_name].dataType == data_type
            else F.lit(None).cast(data_type)
        ).alias(field_name)
        for field_name, data_type in _VALUE_FIELD_TYPES.items()
    ]
    return F.struct(*fields).alias(col_name)
