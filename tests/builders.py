"""Test data builders for rows and search documents. Airports, carriers and fares are fictional."""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from itertools import pairwise

FIRST_DAY = date(2024, 3, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=offset)


def segment(
    origin,
    destination,
    flight_number="0573",
    seller="Aurora",
    operator="Aurora",
    **times,
):
    """Build a flight segment; ``times`` holds its segment-level departure and arrival."""
    return {
        "flightNumber": flight_number,
        "marketingCarrier": {"name": seller},
        "operatingCarrier": {"name": operator},
        "origin": {"displayCode": origin},
        "destination": {"displayCode": destination},
        **times,
    }


def leg(
    airports="AAA ZZZ",
    departure="2024-04-01T04:00:00",
    arrival="2024-04-01T15:50:00",
    **fields,
):
    """Build a leg from a space-separated list of airport codes."""
    segments = [segment(*airport_pair) for airport_pair in pairwise(airports.split())]
    return {
        "departure": departure,
        "arrival": arrival,
        "durationInMinutes": 710,
        "segments": segments,
        **fields,
    }


def itinerary(*legs, price="₹ 23,410"):
    """Build an itinerary from the given legs, defaulting to one direct leg."""
    return {"price": {"formatted": price}, "legs": list(legs) or [leg()]}


def snapshot(snapshot_id, *itineraries, **columns):
    """Build a snapshot history row."""
    data = {"itineraries": list(itineraries)}
    return {
        "snapshot_id": snapshot_id,
        "fetch_date": FIRST_DAY,
        "data": data,
        **columns,
    }


def document(*itineraries, **fields):
    """Build a search document as a JSON string."""
    return json.dumps({**fields, "data": {"itineraries": list(itineraries)}})


def landed(key, body, modified_at=datetime(2024, 3, 1, 12)):
    """Build a landing zone object; ``key`` is relative to the route prefix."""
    return {
        "object_key": f"flight_prices/AAA-ZZZ/{key}",
        "modified_at": modified_at,
        "body": body,
    }


def search(search_id, **columns):
    """Build a valid search request row."""
    return {
        "search_id": search_id,
        "requested_at": datetime(2024, 3, 1, 6),
        "from_entity_id": "AAA",
        "to_entity_id": "ZZZ",
        "depart_date": "2024-04-01",
        **columns,
    }


def reply(reply_id, search_id, body, status=200, at=datetime(2024, 3, 1, 6, 1)):
    """Build the HTTP response row for one search attempt."""
    return {
        "reply_id": reply_id,
        "search_id": search_id,
        "received_at": at,
        "http_status": status,
        "body": body,
    }


def staged(row_id, **columns):
    """Build a valid staged offer row."""
    return {
        "row_id": row_id,
        "fetch_date": "2024-03-01",
        "flight_number": "0573",
        "formatted_price": "₹ 23,410",
        "departure": "2024-04-01T04:00:00",
        "duration": "710",
        "marketing_carrier": "Aurora",
        "operating_carrier": "Aurora",
        "origin": "AAA",
        "destination": "ZZZ",
        "layover": "",
        "num_stops": "0",
        **columns,
    }


def loaded(row_id, **columns):
    """Build a price table row. The defaults match a :func:`staged` row after loading."""
    return {
        "id": row_id,
        "fetch_date": FIRST_DAY,
        "flight_number": "0573",
        "origin": "AAA",
        "destination": "ZZZ",
        "price": 23410,
        "departure_time": datetime(2024, 4, 1, 4),
        "duration": 710,
        "marketing_carrier": "Aurora",
        "operating_carrier": "Aurora",
        "layover": None,
        "num_stops": 0,
        **columns,
    }
