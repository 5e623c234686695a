"""Tests for column expressions on hand-picked values. The malformed JSON is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from farewatch.functions import documents, keys, numbers, times
from farewatch.schemas import VARIANT, TEXT, struct_of, search_result_schema


@pytest.fixture
def apply(spark):
    """Return a function that maps each input string to an expression's result on column ``text``."""

    def evaluate(expression, texts):
        df = spark.createDataFrame([(text,) for text in texts], "text string")
        return dict(df.select("text", expression).collect())

    return evaluate


def test_parse_price_keeps_only_ascii_digits(apply):
    expected = {
        "₹ 23,410": 23410,
        "₹ 1,05,000": 105000,
        "$12.50": 1250,
        "-5": 5,
        "0" * 30 + "7": 7,
        "2147483647": 2147483647,
        "2147483648": None,
        "₹ ४३,५८८": None,
        "n/a": None,
        "": None,
        None: None,
    }
    assert apply(numbers.parse_price("text"), expected) == expected


def test_parse_integer_accepts_only_digits_with_optional_minus(apply):
    expected = {"-0": 0, "007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["+1", " 1", "1\n", "1.0", "1e3", "NaN", "2147483648", "", "-"]
    )
    assert apply(numbers.parse_integer("text"), expected) == expected


def test_date_and_time_parsing_is_strict(apply):
    expected_dates = {"2024-02-29": date(2024, 2, 29)}
    expected_dates |= dict.fromkeys(
        ["2023-02-29", "2024-3-1", "2024", "2024-03-01\n", "2024-03-01T00"]
    )
    assert apply(times.parse_date("text"), expected_dates) == expected_dates

    expected_times = {"2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30)}
    expected_times |= dict.fromkeys(
        ["2024-03-10T24:00:00", "2024-03-10 02:30:00", "2024-03-10T02:30:00Z"]
    )
    assert apply(times.parse_time("text"), expected_times) == expected_times


def test_minutes_between_uses_wall_clock_time_across_dst_transition(apply):
    start = times.parse_time(F.lit("2024-03-10T01:00:00"))
    expected = {
        "2024-03-10T03:00:30": 120.5,
        "2024-03-10T00:00:00": -60.0,
        "open": None,
    }
    assert (
        apply(times.minutes_between(start, times.parse_time("text")), expected)
        == expected
    )


def test_to_utc_ntz_ignores_session_time_zone(apply):
    expected = {"2024-11-03 06:30:00.25Z": datetime(2024, 11, 3, 6, 30, 0, 250_000)}
    assert (
        apply(times.to_utc_ntz(F.col("text").cast("timestamp")), expected) == expected
    )


def test_fetch_date_round_trips_through_landing_key(apply):
    fetch_date = times.format_fetch_date(times.parse_time("text"))
    key = keys.landing_key(fetch_date, F.lit("2024-04-01"))
    timestamp = "2024-03-01T23:59:59"
    assert apply(key, [timestamp]) == {
        timestamp: "flight_prices/2024-03-01/2024-04-01.json"
    }
    assert apply(keys.key_fetch_date(key), [timestamp]) == {timestamp: date(2024, 3, 1)}


def test_key_folder_returns_segment_before_last_slash(apply):
    expected = {"a/b/c.json": "b", "b/": "b", "/c.json": "", "c.json": None}
    assert apply(keys.key_folder("text"), expected) == expected


def test_document_must_be_single_well_formed_json_object(apply):
    valid = [
        "{}",
        ' {"a": [1, {}]}\r\n',
        '{"a": 1, "a": 2}',
        '{"seal": "own", "frame": 1}',
    ]
    invalid = [
        None,
        "",
        "[]",
        "null",
        "5",
        '{"a": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{}]}",
        "{'a': 1}",
    ]
    invalid += [
        '{"a": NaN}',
        '{"a": 1,}',
        '{"message": "\\q"}',
        '{"message": "a\tb"}',
        '{"a": ',
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert apply(documents.is_json_object("text"), expected) == expected
    parsed = documents.parse_document("text", struct_of(message=TEXT))
    assert apply(parsed.isNotNull(), expected) == expected


def test_type_mismatch_preserves_sibling_values(apply):
    legs = [{"departure": "kept", "durationInMinutes": "soon"}]
    body = json.dumps({"data": {"itineraries": [7, {"price": "free", "legs": legs}]}})
    compacted = apply(
        documents.compact_json("text", struct_of(data=search_result_schema())), [body]
    )[body]
    assert json.loads(compacted)["data"]["itineraries"] == [
        None,
        {"legs": [{"departure": "kept"}]},
    ]


def test_variant_string_or_null_does_not_coerce_numbers(apply):
    message = documents.parse_document("text", struct_of(message=VARIANT))["message"]
    expected = {
        '{"message": "7"}': "7",
        '{"message": 7}': None,
        '{"message": null}': None,
    }
    assert apply(documents.variant_string_or_null(message), expected) == expected


def test_append_json_fields_preserves_existing_fields(apply):
    bodies = ["{}", "{\n\t}\n", '{\r\n "é": "a\\nb}", "n": 1.50, "inner": {}\n}']
    lines = apply(
        documents.append_json_fields("text", F.lit("new").alias("tag")), bodies
    )
    for body, line in lines.items():
        assert json.loads(line) == {**json.loads(body), "tag": "new"}
        assert len(line.splitlines()) == 1
    assert "1.50" in lines[bodies[-1]]
