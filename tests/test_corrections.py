"""Tests for propagating corrected responses to downstream tables. Malformed bodies are synthetic."""

from __future__ import annotations

import random
from datetime import datetime

import pytest
from farewatch.sources.journal import CommitLog
from farewatch.streaming.corrections import SnapshotCorrections
from tests.builders import day, document, itinerary, landed, leg, search, snapshot
from tests.support import frame, to_sorted_tuples

SEARCH_PARAMS = {"route": "AAA-ZZZ", "depart_date": day(31)}
EVENING_LEG = leg(departure="2024-04-01T20:00:00")


def answer(price, hour=12, fetch_date="2024-03-02"):
    body = document(itinerary(price=price))
    return landed(f"{fetch_date}/2024-04-01.json", body, datetime(2024, 3, 5, hour))


def read_output_tables(job):
    return (
        to_sorted_tuples(
            job.history().read(), "fetch_date", "data.itineraries.price.formatted"
        ),
        to_sorted_tuples(job.summary().read(), "fetch_date", "formattedPrice"),
        to_sorted_tuples(job.prices().read(), "fetch_date", "price"),
        to_sorted_tuples(job.result(), "price", "previous_price", "lowest_ever"),
        to_sorted_tuples(job.alerts.result(), "fetch_date", "price"),
    )


def list_commit_files(root):
    return sorted(root.rglob("_versions/*.json"))


@pytest.fixture
def job(spark, tmp_path):
    """Seed a job whose second day has a duplicated snapshot with a price drop and an evening flight."""
    second_day_itineraries = [
        itinerary(price="500"),
        itinerary(EVENING_LEG, price="700"),
    ]
    history = [snapshot(1, itinerary(price="1000"), **SEARCH_PARAMS)]
    history += [
        snapshot(n, *second_day_itineraries, fetch_date=day(1), **SEARCH_PARAMS)
        for n in (2, 3)
    ]
    corrections_job = SnapshotCorrections(spark, str(tmp_path))
    corrections_job.seed(frame(spark, "snapshot_history", history))
    return corrections_job


EXPECTED_CORRECTED_TABLES = (
    [(day(0), ["1000"]), (day(1), ["2000"])],
    [(day(0), "1000"), (day(1), "2000")],
    [(day(0), 1000), (day(1), 2000)],
    [(2000, 1000, 1000)],
    [],
)


def test_only_newer_well_formed_responses_replace_downstream_rows(spark, tmp_path, job):
    assert read_output_tables(job)[3:] == (
        [(500, 1000, 500), (700, None, 700)],
        [(day(1), 500)],
    )
    first_day_files = job.prices().read(["2024-03-01"]).inputFiles()
    invalid_files = [
        landed("2024-03-01/2024-04-01.json", "{"),
        landed("2024-03-01/soon.json", "{}"),
    ]
    batch_df = frame(
        spark,
        "landed_files",
        [answer("300", 11), *[answer("2000")] * 2, *invalid_files],
    )
    job.absorb(batch_df, 0)
    assert read_output_tables(job) == EXPECTED_CORRECTED_TABLES
    assert job.prices().read(["2024-03-01"]).inputFiles() == first_day_files
    quarantined_df = spark.read.parquet(f"{job.root}/set_aside")
    assert to_sorted_tuples(quarantined_df, "fault", "body") == [
        ("bad_key", "{}"),
        ("malformed", "{"),
    ]

    commits_before = list_commit_files(tmp_path)
    job.seed(frame(spark, "snapshot_history", []))
    job.absorb(batch_df, 0)
    assert list_commit_files(tmp_path) == commits_before

    job.absorb(
        frame(spark, "landed_files", [answer("1", 10), answer("n/a", 1, "2024-03-01")]),
        1,
    )
    assert read_output_tables(job)[2:] == ([(day(1), 2000)], [(2000, None, 2000)], [])
    rejected_df = spark.read.parquet(f"{job.root}/rejected_offers")
    assert to_sorted_tuples(rejected_df, "formatted_price") == [("n/a",)]


def test_batch_recovers_from_crash_after_each_table_commit(spark, job, monkeypatch):
    original_write = CommitLog.write
    interrupted_tables = set()

    def write_and_crash(commit_log, entry):
        original_write(commit_log, entry)
        if (table_uri := commit_log._folder.uri()) not in interrupted_tables:
            interrupted_tables.add(table_uri)
            raise InterruptedError

    monkeypatch.setattr(CommitLog, "write", write_and_crash)
    batch_df = frame(spark, "landed_files", [answer("2000")])
    for _ in range(5):
        with pytest.raises(InterruptedError):
            job.absorb(batch_df, 0)
    job.absorb(batch_df, 0)
    assert read_output_tables(job) == EXPECTED_CORRECTED_TABLES
