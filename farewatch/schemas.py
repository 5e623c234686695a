"""Explicit schemas for the search document and every table the jobs read."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
VARIANT = VariantType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SEGMENT = struct_of(
    flightNumber=TEXT,
    departure=TEXT,
    arrival=TEXT,
    marketingCarrier=struct_of(name=TEXT),
    operatingCarrier=struct_of(name=TEXT),
    origin=struct_of(displayCode=TEXT),
    destination=struct_of(displayCode=TEXT),
)


def search_result_schema(*segment_fields: str) -> StructType:
    """Return the schema of a search document's ``data``, optionally limited to ``segment_fields``.

    Spark's nested schema pruning does not work through three levels of arrays, so jobs that need
    only a few fields read with a narrower schema.
    """
    segment = StructType([SEGMENT[name] for name in segment_fields or SEGMENT.names])
    leg = struct_of(
        departure=TEXT,
        arrival=TEXT,
        durationInMinutes=BIGINT,
        segments=ArrayType(segment),
    )
    itinerary = struct_of(price=struct_of(formatted=TEXT), legs=ArrayType(leg))
    return struct_of(itineraries=ArrayType(itinerary))


def snapshot_history(*segment_fields: str) -> StructType:
    """Return the history schema (one row per search document); see :func:`search_result_schema`."""
    return struct_of(
        snapshot_id=BIGINT,
        fetch_date=DATE,
        route=TEXT,
        depart_date=DATE,
        message=TEXT,
        data=search_result_schema(*segment_fields),
    )


FARE_SEARCHES = struct_of(
    search_id=BIGINT,
    requested_at=TIMESTAMP_NTZ,
    from_entity_id=TEXT,
    to_entity_id=TEXT,
    depart_date=TEXT,
    market=TEXT,
    locale=TEXT,
    currency=TEXT,
    stops=TEXT,
    cabin_class=TEXT,
    adults=TEXT,
    sort_order=TEXT,
)

API_REPLIES = struct_of(
    reply_id=BIGINT,
    search_id=BIGINT,
    received_at=TIMESTAMP_NTZ,
    http_status=INT,
    body=TEXT,
)

# Request parameters as sent, and the Retry-After response header, for each recorded attempt.
REPLY_DETAILS = struct_of(
    reply_id=BIGINT,
    fetch_date=DATE,
    **dict.fromkeys(FARE_SEARCHES.names[2:], TEXT),
    retry_after=TEXT,
)

LANDED_FILES = struct_of(object_key=TEXT, modified_at=TIMESTAMP_NTZ, body=TEXT)

OFFER_CSV_LINES = struct_of(line_id=BIGINT, file_name=TEXT, line_text=TEXT)

# Columns of the offer summary and its CSV export, in header order.
OFFER_SUMMARY = struct_of(
    fetch_date=DATE,
    flightNumber=TEXT,
    formattedPrice=TEXT,
    departure=TEXT,
    duration=BIGINT,
    marketingCarrier=TEXT,
    operatingCarrier=TEXT,
    origin=TEXT,
    destination=TEXT,
    layover=TEXT,
    numStops=INT,
)

# Offers staged for loading: a row ID, then the summary columns as strings in the same order.
STAGED_OFFERS = struct_of(
    row_id=BIGINT,
    fetch_date=TEXT,
    flight_number=TEXT,
    formatted_price=TEXT,
    departure=TEXT,
    duration=TEXT,
    marketing_carrier=TEXT,
    operating_carrier=TEXT,
    origin=TEXT,
    destination=TEXT,
    layover=TEXT,
    num_stops=TEXT,
)

# The twelve columns of the price table.
PRICES = struct_of(
    id=BIGINT,
    fetch_date=DATE,
    flight_number=TEXT,
    origin=TEXT,
    destination=TEXT,
    price=INT,
    departure_time=TIMESTAMP_NTZ,
    duration=INT,
    marketing_carrier=TEXT,
    operating_carrier=TEXT,
    layover=TEXT,
    num_stops=INT,
)
PRICE_VALUE_COLUMNS = [name for name in PRICES.names if name != "id"]

TABLES = {
    "fare_searches": FARE_SEARCHES,
    "api_replies": API_REPLIES,
    "reply_details": REPLY_DETAILS,
    "landed_files": LANDED_FILES,
    "snapshot_history": snapshot_history(),
    "offer_csv_lines": OFFER_CSV_LINES,
    "staged_offers": STAGED_OFFERS,
    "price_history": PRICES,
}
