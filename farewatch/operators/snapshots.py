"""Identify and parse snapshots among the objects in a landing zone.

A snapshot is a ``.json`` object in a folder named after its fetch date. It is readable if its
body is a single JSON object, even if that object is a stored error response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from farewatch.functions.documents import (
    JSON_WHITESPACE,
    is_json_object,
    parse_document,
)
from farewatch.functions.keys import has_snapshot_name, key_fetch_date
from farewatch.operators.frames import with_columns_evaluated_once
from farewatch.schemas import VARIANT, BOOLEAN, TEXT, struct_of, search_result_schema

# Schema used to parse JSON documents for the nested history.
NESTED_FIELDS = struct_of(message=VARIANT, data=search_result_schema())

# Fields present only on some days. The API has returned seatsLeft as both a number and a string.
_DRIFTING_ITINERARY = struct_of(
    price=struct_of(formatted=TEXT, bagsIncluded=BOOLEAN), seatsLeft=TEXT
)
_DRIFTING_FIELDS = struct_of(
    cached=BOOLEAN,
    servedBy=TEXT,
    data=struct_of(itineraries=ArrayType(_DRIFTING_ITINERARY)),
)


def tag_snapshots(objects_df: DataFrame) -> DataFrame:
    """Add ``fetch_date``, parsed from each object's folder name, or null if it is not a date."""
    return objects_df.withColumn("fetch_date", key_fetch_date("object_key"))


def inspect_objects(
    objects_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Add ``fetch_date``, a ``fault`` error code, and the fields parsed with ``schema``.

    ``fault`` is null for readable snapshots. Otherwise it is the first that applies of
    ``not_json_name``, ``bad_folder``, ``empty`` and ``malformed``. Objects read from files may
    have a ``read_fault``, which takes precedence over all of these.
    """
    has_valid_name = has_snapshot_name("object_key")
    has_fetch_date = F.col("fetch_date").isNotNull()
    document = (
        parse_document("body", schema)
        if schema
        else F.when(is_json_object("body"), True)
    )
    error_code = (
        F.when(~has_valid_name, "not_json_name")
        .when(~has_fetch_date, "bad_folder")
        .when(F.col("document").isNotNull(), None)
        .when(F.ltrim("body", F.lit(JSON_WHITESPACE)) == "", "empty")
        .otherwise("malformed")
    )
    if "read_fault" in objects_df.columns:
        error_code = F.coalesce("read_fault", error_code)
    is_snapshot = has_valid_name & has_fetch_date
    parsed_df = with_columns_evaluated_once(
        tag_snapshots(objects_df), document=F.when(is_snapshot, document)
    )
    document_cols = ["document.*"] if schema else []
    return parsed_df.select("*", error_code.alias("fault"), *document_cols).drop(
        "document"
    )


def readable_snapshots(
    objects_df: DataFrame, schema: StructType | None = None
) -> DataFrame:
    """Return the readable snapshots with ``fetch_date`` and the top-level fields of ``schema``."""
    return (
        inspect_objects(objects_df, schema)
        .filter(F.col("fault").isNull())
        .drop("fault")
    )


def union_drifted_snapshots(objects_df: DataFrame) -> DataFrame:
    """Combine the itineraries of all fetch dates, including fields present only on some days.

    Fields are resolved by name in each document, so a single scan covers all dates and the query
    plan does not grow with the number of dates.
    """
    itinerary = F.posexplode("data.itineraries").alias("itinerary_pos", "itinerary")
    return (
        readable_snapshots(objects_df, _DRIFTING_FIELDS)
        .select("*", itinerary)
        .select(
            "object_key",
            "itinerary_pos",
            "fetch_date",
            F.col("itinerary.price.formatted").alias("formatted_price"),
            F.col("itinerary.price.bagsIncluded").alias("bags_included"),
            F.col("itinerary.seatsLeft").alias("seats_left"),
            "cached",
            F.col("servedBy").alias("served_by"),
        )
    )
