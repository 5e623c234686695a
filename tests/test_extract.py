"""Tests for calling the search API and landing its responses. Keys, URLs and responses are synthetic."""

from __future__ import annotations

import contextlib
import json
import math

import pytest
from farewatch.sources.datasets import read_table
from farewatch.sources.landing import LandingArea
from tests.builders import search
from tests.support import to_sorted_tuples

OBJECT_KEY = "flight_prices/AAA-ZZZ/2024-03-01/2024-04-01.json"
OTHER_OBJECT_KEY = "flight_prices/AAA-YYY/2024-03-01/2024-04-01.json"
URL = "https://search.invalid/one-way"


def count_written_objects(spark, root):
    """Count all objects written to a landing area, including superseded versions."""
    return (
        spark.read.option("recursiveFileLookup", True).parquet(f"{root}/data").count()
    )


def test_bucket_count_grows_with_partition_and_upsert_rewrites_one_bucket(
    spark, tmp_path
):
    landing = LandingArea(spark, str(tmp_path), bucket_objects=20)

    def store_and_count_writes(id_range, body):
        count_before = count_written_objects(spark, tmp_path) if landing.exists else 0
        responses_df = spark.range(
            id_range.start, id_range.stop, numPartitions=1
        ).selectExpr(
            "concat('T', id, '/2024-03-01/a.json') AS object_key",
            f"'{body}' AS body",
            "DATE '2024-03-01' AS fetch_date",
            "id AS search_id",
        )
        landing.store(responses_df)
        return count_written_objects(spark, tmp_path) - count_before

    assert store_and_count_writes(range(50), "old") == 50
    assert store_and_count_writes(range(50, 200), "old") == 150
    assert 1 < store_and_count_writes(range(7, 8), "new") < 40
    assert 1 < store_and_count_writes(range(99, 100), "new") < 40
    bodies = dict(to_sorted_tuples(landing.objects(), "search_id", "body"))
    assert bodies == {**dict.fromkeys(range(200), "old"), 7: "new", 99: "new"}
    assert landing.objects().count() == 200
