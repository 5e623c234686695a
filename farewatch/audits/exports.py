"""Audits of exported and staged offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.numbers import parse_integer, parse_price
from farewatch.functions.times import parse_date, parse_time
from farewatch.operators.fares import FLIGHT_KEY
from farewatch.operators.frames import with_columns_evaluated_once
from farewatch.sources.offer_csv import COLUMNS, parse_export_lines
from farewatch.sources.table import distinct_dates, date_filter

_CSV_TYPES = ("int", "bigint", "date", "timestamp", "string")


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-null values, per file and column.

    ``leading_zeros`` counts values that an integer cast would alter, such as flight number 0573.
    """
    fields = (
        parse_export_lines(lines)
        .filter(~F.col("malformed"))
        .unpivot("file_name", COLUMNS, "column_name", "text")
    )
    type_index = (
        F.when(F.col("text").isNull(), None)
        .when(parse_integer("text").isNotNull(), _CSV_TYPES.index("int"))
        .when(parse_integer("text", "bigint").isNotNull(), _CSV_TYPES.index("bigint"))
        .when(parse_date("text").isNotNull(), _CSV_TYPES.index("date"))
        .when(parse_time("text").isNotNull(), _CSV_TYPES.index("timestamp"))
        .otherwise(_CSV_TYPES.index("string"))
    )
    narrowest, widest = F.min("kind"), F.max("kind")
    has_common_type = (narrowest == widest) | (widest == _CSV_TYPES.index("bigint"))
    inferred_type = F.when(has_common_type, F.lit(list(_CSV_TYPES))[widest]).otherwise(
        "string"
    )
    return (
        fields.withColumn("kind", type_index)
        .groupBy("file_name", "column_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.count("text").alias("filled"),
            F.count_if(F.col("text").rlike(r"\A0[0-9]+\z")).alias("leading_zeros"),
        )
    )


def profile_price_formats(staged: DataFrame) -> DataFrame:
    """Return row counts and the parsed price range for each price format (digits masked as 9).

    Prices in a format flagged ``has_decimals`` are loaded 10 or 100 times too high.
    """
    price_format = F.translate("formatted_price", "012345678", "9" * 9)
    return (
        staged.select(
            price_format.alias("shape"), parse_price("formatted_price").alias("price")
        )
        .groupBy("shape")
        .agg(
            F.count("*").alias("row_count"),
            F.count("price").alias("cleaned_rows"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn(
            "has_decimals", F.col("shape").rlike(r"[.,]9{1,2}[^9]*\z").eqNullSafe(True)
        )
    )


def reconcile(staged: DataFrame, prices: DataFrame) -> DataFrame:
    """Reconcile staged offers with the price table for each staged fetch date.

    Counts flights found on only one side and flights whose minimum prices match or differ. Uses a
    union and aggregation instead of a join, and reads only the staged dates from the price table.
    """
    parsed = with_columns_evaluated_once(
        staged,
        fetch_date=parse_date("fetch_date"),
        departure_time=parse_time("departure"),
        price=parse_price("formatted_price"),
    )
    staged_rows = parsed.filter(
        "flight_number != '' AND origin != '' AND destination != ''"
    )
    staged_rows = staged_rows.dropna(subset=["fetch_date", "departure_time"])
    staged_dates = distinct_dates(
        staged.select("fetch_date").distinct(), parse_date("fetch_date")
    )
    loaded_rows = prices.filter(date_filter("fetch_date", staged_dates))

    is_staged = F.col("is_staged")
    flights = (
        staged_rows.select(
            "fetch_date", *FLIGHT_KEY, "price", F.lit(True).alias("is_staged")
        )
        .union(loaded_rows.select("fetch_date", *FLIGHT_KEY, "price", F.lit(False)))
        .groupBy("fetch_date", *FLIGHT_KEY)
        .agg(
            F.bool_or(is_staged).alias("staged"),
            F.bool_or(~is_staged).alias("loaded"),
            F.min(F.when(is_staged, F.col("price")))
            .eqNullSafe(F.min(F.when(~is_staged, F.col("price"))))
            .alias("agrees"),
        )
    )
    in_both = F.col("staged") & F.col("loaded")
    return (
        flights.groupBy("fetch_date")
        .agg(
            F.count_if(~F.col("loaded")).alias("only_staged"),
            F.count_if(~F.col("staged")).alias("only_loaded"),
            F.count_if(in_both & F.col("agrees")).alias("same_price"),
            F.count_if(in_both & ~F.col("agrees")).alias("other_price"),
        )
        .filter(F.col("only_staged") + F.col("same_price") + F.col("other_price") > 0)
    )
