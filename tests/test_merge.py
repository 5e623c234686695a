"""Tests for merging landed objects into the snapshot history. Malformed bodies are synthetic."""

from __future__ import annotations

import json

import pytest

from farewatch.audits.landing import report_empty_snapshots, find_unusable_objects
from farewatch.operators.offers import summarize_offers
from farewatch.sources.landing import read_landing
from farewatch.sources.table import Table
from tests.builders import document, itinerary, landed
from tests.support import frame, to_sorted_tuples

LANDED_OBJECTS = [
    landed("2024-03-01/a.json", document(itinerary(), cached=True)),
    landed(
        "2024-03-02/b.json",
        '{\n "servedBy": "x",\n "data": {"itineraries": [], "new": [1]}}',
    ),
    landed("2024-03-02/cut.json", '{"data": {"itin'),
    landed("2024-03-02/blank.json", " \n"),
    landed("2024-03-02/c.json.tmp", "{}"),
    landed("old copy/d.json", "{}"),
]


def test_read_landing_matches_landed_files_table(spark, tmp_path):
    root = tmp_path / "landing area"
    for row in LANDED_OBJECTS:
        (root / row["object_key"]).parent.mkdir(parents=True, exist_ok=True)
        (root / row["object_key"]).write_text(row["body"])
    expected = to_sorted_tuples(
        frame(spark, "landed_files", LANDED_OBJECTS), "object_key", "body"
    )
    assert (
        to_sorted_tuples(read_landing(spark, str(root)), "object_key", "body")
        == expected
    )


def test_quarantine_preserves_raw_bodies(spark):
    unusable_df = find_unusable_objects(frame(spark, "landed_files", LANDED_OBJECTS))
    assert to_sorted_tuples(unusable_df, "body") == sorted(
        [(row["body"],) for row in LANDED_OBJECTS[2:]], key=repr
    )
