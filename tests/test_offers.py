"""Tests for flattening and summarizing offers, using handwritten itineraries."""

from __future__ import annotations

import json

import pytest

from farewatch.operators import connections, offers, queries
from farewatch.operators.flatten import flatten_segments
from farewatch.operators.frames import preview, union_by_name
from tests.builders import itinerary, leg, search, segment, snapshot
from tests.support import frame, read_rows, to_sorted_tuples

ROUTING_COLUMNS = ("origin", "destination", "layover", "numStops")


@pytest.fixture
def history(spark):
    """Return a function that builds a snapshot history DataFrame from the given snapshots."""
    return lambda *snapshots: frame(spark, "snapshot_history", list(snapshots))


@pytest.mark.parametrize(
    ("airports", "layover", "stops"),
    [("A Z", "", 0), ("A C B Z", "C, B", 2), ("A B C B Z", "B, C", 2)],
)
def test_stops_are_distinct_intermediate_airports(history, airports, layover, stops):
    history_df = history(snapshot(1, itinerary(leg(airports))))
    for summarize in (offers.summarize_offers, offers.summarize_legs):
        assert to_sorted_tuples(summarize(history_df), *ROUTING_COLUMNS) == [
            ("A", "Z", layover, stops)
        ]


def test_legs_with_same_price_and_departure_merge_in_history_order(history):
    history_df = history(
        snapshot(2, itinerary(leg("A B Y"))), snapshot(1, itinerary(leg("A C Z")))
    )
    assert to_sorted_tuples(offers.summarize_offers(history_df), *ROUTING_COLUMNS) == [
        ("A", "Y", "C, Z, B", 3)
    ]
    assert to_sorted_tuples(offers.summarize_legs(history_df), "layover") == [
        ("B",),
        ("C",),
    ]


def test_each_leg_has_full_itinerary_price(history):
    round_trip = itinerary(
        leg(), leg("ZZZ AAA", departure="2024-04-08T09:00:00"), price="₹ 900"
    )
    summary_df = offers.summarize_offers(history(snapshot(1, round_trip)))
    assert to_sorted_tuples(summary_df, "origin", "formattedPrice") == [
        ("AAA", "₹ 900"),
        ("ZZZ", "₹ 900"),
    ]


def test_nulls_in_first_or_last_segment_are_not_filled_from_other_segments(history):
    segments = [segment("AAA", "BBB", seller=None), segment("BBB", "ZZZ"), None]
    summary_df = offers.summarize_offers(
        history(snapshot(1, itinerary(leg(segments=segments))))
    )
    assert to_sorted_tuples(summary_df, "marketingCarrier", *ROUTING_COLUMNS) == [
        (None, "AAA", None, "BBB, ZZZ", 2)
    ]


def test_null_and_empty_arrays_produce_no_rows(history):
    history_df = history(
        snapshot(1, data=None),
        snapshot(2),
        snapshot(3, None, {"legs": None}, {"legs": []}),
        snapshot(4, itinerary(None, leg(segments=None), leg(segments=[]))),
    )
    assert flatten_segments(history_df).collect() == []
    assert offers.summarize_offers(history_df).collect() == []


def test_group_offers_deduplicates_airport_visits_across_legs(history):
    history_df = history(
        *[snapshot(n, itinerary(leg("AAA BBB ZZZ"))) for n in range(500)]
    )
    [offer] = offers.group_offers(offers.airport_visits(history_df)).collect()
    assert len(offer.visits) == 2


def test_connection_layovers_and_next_departure_gaps(history):
    segments = [
        segment("AAA", "BBB", "1", arrival="2024-04-01T06:30:00"),
        segment("BBX", "ZZZ", "2", departure="2024-04-01T08:05:00"),
    ]
    history_df = history(
        snapshot(1, *[itinerary(leg(segments=segments), price=p) for p in "12"])
    )
    layovers_df = connections.connection_layovers(history_df)
    assert (
        to_sorted_tuples(layovers_df, "changes_airport", "layover_minutes")
        == [(True, 95.0)] * 2
    )
    gaps_df = connections.next_departure_gaps(history_df).filter("flightNumber = '1'")
    assert to_sorted_tuples(gaps_df, "itinerary_pos", "layover_duration") == [
        (0, -710.0),
        (1, None),
    ]


def test_filter_and_preview_summary(history):
    legs = [
        leg(),
        leg("AAA B C D ZZZ"),
        leg("BBB ZZZ"),
        leg(departure="2024-04-02T04:00:00"),
    ]
    itineraries = [
        itinerary(flight_leg, price=str(i)) for i, flight_leg in enumerate(legs)
    ]
    summary_df = offers.summarize_offers(history(snapshot(1, *itineraries)))
    filtered_df = offers.filter_summary(
        summary_df, "AAA", "ZZZ", "2024-04-01", max_stops=2
    )
    assert to_sorted_tuples(filtered_df, "formattedPrice") == [("0",)]
    assert offers.filter_summary(summary_df).count() == 4
    assert to_sorted_tuples(
        preview(summary_df, 2, ["formattedPrice"]), "formattedPrice"
    ) == [("0",), ("1",)]


def test_union_by_name_fills_missing_columns_and_nested_fields(spark):
    base_df = spark.sql("SELECT 1 AS id, named_struct('a', 1) AS data")
    evolved_df = spark.sql(
        "SELECT named_struct('b', 2, 'a', 3) AS data, true AS cached, 2 AS id"
    )
    union_df = union_by_name([base_df, evolved_df, base_df])
    expected = [(1, 1, None, None), (1, 1, None, None), (2, 3, 2, True)]
    assert to_sorted_tuples(union_df, "id", "data.a", "data.b", "cached") == expected


def test_compact_replies_preserves_all_schema_fields(spark, sample_dir):
    def drop_null_and_undeclared_fields(value):
        if isinstance(value, list):
            return [drop_null_and_undeclared_fields(item) for item in value]
        if not isinstance(value, dict):
            return value
        drift_fields = {"cached", "servedBy", "errors", "seatsLeft", "bagsIncluded"}
        return {
            k: drop_null_and_undeclared_fields(v)
            for k, v in value.items()
            if v is not None and k not in drift_fields
        }

    def try_parse_json(body):
        try:
            return json.loads(body or "")
        except ValueError:
            return None

    compacted_by_id = dict(
        queries.compact_replies(spark, sample_dir).select("reply_id", "body").collect()
    )
    for row in read_rows(sample_dir, "api_replies"):
        assert try_parse_json(
            compacted_by_id[row["reply_id"]]
        ) == drop_null_and_undeclared_fields(try_parse_json(row["body"]))
