"""Validate offers against the price table's constraints so one bad row cannot fail a load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.functions.numbers import parse_integer, parse_price
from farewatch.functions.times import parse_date, parse_time
from farewatch.operators.frames import with_columns_evaluated_once
from farewatch.schemas import OFFER_SUMMARY, STAGED_OFFERS


@dataclass(frozen=True)
class ColumnRule:
    """Parsing and validation rule that maps a staged string column to a price table column.

    Empty strings are treated as null, and values are not trimmed.
    """

    source: str
    target: str
    required: bool = False
    max_length: int | None = None
    parse: Callable[[str], Column] | None = None

    def value(self) -> Column:
        """Return the typed value, or null if the string is empty or cannot be parsed."""
        if self.parse:
            return self.parse(self.source)
        return F.when(F.col(self.source) != "", F.col(self.source))

    def fault(self) -> Column:
        """Return the error code: ``missing``, ``too_long``, ``unparsable``, or null if valid.

        The row must already have the ``typed`` struct.
        """
        raw_value = F.col(self.source)
        error_code = F.when(
            raw_value.isNull() | (raw_value == ""), "missing" if self.required else None
        )
        if self.parse:
            return error_code.when(F.col(f"typed.{self.target}").isNull(), "unparsable")
        return error_code.when(F.length(raw_value) > self.max_length, "too_long")


# The price table's columns with their not-null and length constraints, in table order.
COLUMN_RULES = (
    ColumnRule("fetch_date", "fetch_date", required=True, parse=parse_date),
    ColumnRule("flight_number", "flight_number", required=True, max_length=50),
    ColumnRule("origin", "origin", required=True, max_length=10),
    ColumnRule("destination", "destination", required=True, max_length=10),
    ColumnRule("formatted_price", "price", parse=parse_price),
    ColumnRule("departure", "departure_time", required=True, parse=parse_time),
    ColumnRule("duration", "duration", parse=parse_integer),
    ColumnRule("marketing_carrier", "marketing_carrier", max_length=100),
    ColumnRule("operating_carrier", "operating_carrier", max_length=100),
    ColumnRule("layover", "layover", max_length=50),
    ColumnRule("num_stops", "num_stops", parse=parse_integer),
)


def to_staged_offers(
    summary_df: DataFrame, row_id: Column, *extra_cols: str
) -> DataFrame:
    """Convert typed or untyped summary rows to staged offers: add ``row_id``, rename, cast to string."""
    name_pairs = zip(OFFER_SUMMARY.names, STAGED_OFFERS.names[1:], strict=True)
    string_cols = [
        F.col(source).cast("string").alias(target) for source, target in name_pairs
    ]
    return summary_df.select(row_id.alias("row_id"), *string_cols, *extra_cols)


def validate_offers(staged_df: DataFrame) -> DataFrame:
    """Add the parsed price table values as the struct ``typed``, and an ``is_valid`` flag."""
    typed = F.struct(*[rule.value().alias(rule.target) for rule in COLUMN_RULES])
    is_valid = F.coalesce(*[rule.fault() for rule in COLUMN_RULES]).isNull()
    return with_columns_evaluated_once(staged_df, typed=typed).withColumn(
        "is_valid", is_valid
    )


def select_valid_offers(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with their ``row_id``, using the price table's column names and types."""
    return validated_df.filter("is_valid").select("row_id", "typed.*")


def rejected_offers(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and their validation errors in ``faults``.

    ``faults`` holds ``column_name``, ``reason`` and ``raw_value`` for each invalid column. A line
    that the CSV reader flagged as ``malformed`` has that as its only error.
    """
    check_results = F.array(
        *[_validation_error(rule.source, rule.fault()) for rule in COLUMN_RULES]
    )
    errors = F.filter(check_results, lambda result: result["reason"].isNotNull())
    if "malformed" in validated_df.columns:
        malformed_error = F.array(_validation_error("line_text", F.lit("malformed")))
        errors = F.when(F.col("malformed"), malformed_error).otherwise(errors)
    return (
        validated_df.filter(~F.col("is_valid"))
        .withColumn("faults", errors)
        .drop("typed", "is_valid")
    )


def _validation_error(col_name: str, reason: Column) -> Column:
    return F.struct(
        F.lit(col_name).alias("column_name"),
        reason.alias("reason"),
        F.col(col_name).alias("raw_value"),
    )
