"""Tests for streaming jobs with out-of-order data, many micro-batches, crashes and restarts."""

from __future__ import annotations

import random
import uuid
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from farewatch import cli
from farewatch.sources.datasets import read_table, stream_table
from farewatch.sources.snapshot_store import SnapshotStore
from farewatch.streaming.fares import HourlyLowestFares, LatestFares, PriceDropAlerts
from farewatch.streaming.ingest import OfferSummary, PriceLoad, SnapshotMerge
from farewatch.streaming.reply_log import ReplyLog
from farewatch.streaming.service_health import FailureBursts, UnansweredSearches
from tests.builders import (
    day,
    document,
    itinerary,
    landed,
    loaded,
    reply,
    search,
    staged,
)
from tests.support import make_arrow_table, frame, to_sorted_tuples

JOBS = {
    "stream_merge_snapshots": (SnapshotMerge, ["landed_files"]),
    "stream_summarize_offers": (OfferSummary, ["snapshot_history"]),
    "stream_load_prices": (PriceLoad, ["staged_offers"]),
    "stream_latest_fares": (LatestFares, ["price_history"]),
    "stream_price_drop_alerts": (PriceDropAlerts, ["price_history"]),
    "stream_hourly_lowest_fares": (HourlyLowestFares, ["api_replies"]),
    "stream_unanswered_searches": (
        UnansweredSearches,
        ["fare_searches", "api_replies"],
    ),
    "stream_failure_bursts": (FailureBursts, ["api_replies"]),
}


class FileStreamSource:
    """A streaming source directory that receives rows one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder

    def deliver(self, name, rows):
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def streams(self, *names):
        return [stream_table(self.spark, str(self.folder), name, 1) for name in names]

    def feed(self, job, **tables):
        """Write rows to each source of ``job``, process all available data and return the result."""
        for name, rows in tables.items():
            self.deliver(name, rows)
        return job.catch_up(*self.streams(*tables))


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


def test_stream_command_resumes_from_checkpoint(spark, root, inbox):
    for n in (1, 2):
        inbox.deliver("price_history", [loaded(n, fetch_date=day(n), price=n)])
        cli.main(
            [
                "stream",
                "stream_latest_fares",
                "--data",
                str(inbox.folder),
                "--root",
                root,
            ]
        )
    job = LatestFares(spark, root)
    assert to_sorted_tuples(job.result(), "price", "previous_price") == [(2, 1)]
    assert job.table().notes["batch"] == 1


def test_late_row_retracts_alert(spark, root, inbox):
    job = PriceDropAlerts(spark, root)
    rows = [
        loaded(1, fetch_date=day(1), price=100),
        loaded(2, fetch_date=day(2), price=90),
    ]
    assert to_sorted_tuples(
        inbox.feed(job, price_history=rows), "price", "drop_percent"
    ) == [(90, 10.0)]
    assert (
        inbox.feed(
            job, price_history=[loaded(3, fetch_date=day(0), price=99)]
        ).collect()
        == []
    )


def test_late_reply_merges_two_bursts(spark, root, inbox):
    def process_failures(*minute_offsets):
        start = datetime(2024, 2, 29, 23, 55)
        failures = [
            reply(n, 7, None, 502, start + timedelta(minutes=n)) for n in minute_offsets
        ]
        bursts_df = inbox.feed(FailureBursts(spark, root), api_replies=failures)
        return to_sorted_tuples(bursts_df, "failures", "searches")

    assert process_failures(0, 10) == [(1, 1)] * 2
    assert process_failures(5) == [(3, 1)]
    assert process_failures() == [(3, 1)]


def test_reply_matches_search_out_of_order_and_across_midnight(spark, root, inbox):
    requested_at = datetime(2024, 2, 29, 23, 50)
    replied_at = datetime(2024, 3, 1, 0, 5)
    searches = [search(search_id, requested_at=requested_at) for search_id in (1, 2)]
    job = UnansweredSearches(spark, root)
    inbox.feed(job, fare_searches=[], api_replies=[reply(1, 1, "{}", at=replied_at)])
    assert to_sorted_tuples(
        inbox.feed(job, fare_searches=searches, api_replies=[]), "search_id"
    ) == [(2,)]
    late_replies = [reply(2, 2, "{}", at=replied_at)]
    assert inbox.feed(job, fare_searches=[], api_replies=late_replies).collect() == []


def test_hourly_fares_deduplicate_replies_and_ignore_unknown_searches(
    spark, root, inbox
):
    def process_replies(searches, *replies):
        job = HourlyLowestFares(spark, root, frame(spark, "fare_searches", searches))
        return to_sorted_tuples(
            inbox.feed(job, api_replies=list(replies)), "replies", "lowest_price"
        )

    expensive, cheap = (
        document(itinerary(price=price)) for price in ("₹ 900", "₹ 500")
    )
    assert process_replies([], reply(1, 9, cheap)) == []
    assert process_replies(
        [search(1)], reply(2, 1, expensive), reply(2, 1, expensive)
    ) == [(1, 900)]
    assert process_replies([search(1)], reply(3, 9, cheap)) == [(1, 900)]
    assert process_replies([search(1)], reply(2, 1, expensive), reply(4, 1, cheap)) == [
        (2, 500)
    ]


def test_invalid_object_is_quarantined_unchanged(spark, root, inbox):
    # The malformed body is synthetic test data.
    inbox.feed(SnapshotMerge(spark, root), landed_files=[landed("x/y.json", "<a>\n")])
    quarantine_df = SnapshotStore(spark, root).quarantine.read()
    assert to_sorted_tuples(quarantine_df, "reason", "body") == [
        ("bad_folder", "<a>\n")
    ]


def test_rejected_offer_is_stored_with_validation_error(spark, root, inbox):
    inbox.feed(PriceLoad(spark, root), staged_offers=[staged(1, duration="NaN")])
    [rejected] = spark.read.parquet(f"{root}/rejected_offers").collect()
    assert rejected.faults == [("duration", "unparsable", "NaN")]


def sum_stage_metric(spark, metric, action):
    """Run ``action`` and sum ``metric``, such as ``inputRecords``, over the stages it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
    )


@pytest.mark.parametrize(
    "kind", [FailureBursts, HourlyLowestFares, LatestFares, PriceDropAlerts]
)
def test_shuffle_per_batch_does_not_grow_with_state(spark, root, kind):
    searches = [search(n, to_entity_id=f"T{n}") for n in range(3000)]
    extra_args = (
        [frame(spark, "fare_searches", searches)] if kind is HourlyLowestFares else []
    )
    job = kind(spark, root, *extra_args)
    shuffle_records = []
    for batch_id in range(10):
        ids = range(300 * batch_id, 300 * batch_id + 300)
        if kind in (LatestFares, PriceDropAlerts):
            batch_df = frame(
                spark, "price_history", [loaded(n, destination=f"T{n}") for n in ids]
            )
        else:
            status, start = 502 if kind is FailureBursts else 200, datetime(2024, 3, 1)
            replies = [
                reply(n, n, "{}", status, start + timedelta(seconds=n)) for n in ids
            ]
            batch_df = frame(spark, "api_replies", replies)
        process_batch = partial(job.absorb, job.prepare(batch_df), batch_id)
        shuffle_records.append(
            sum_stage_metric(spark, "shuffleWriteRecords", process_batch)
        )
    assert 0 < max(shuffle_records[2:]) <= 1.1 * shuffle_records[1]
    if kind is FailureBursts:
        assert to_sorted_tuples(job.result(), "failures", "searches") == [(3000, 3000)]


@pytest.mark.parametrize("kind", [LatestFares, PriceDropAlerts])
def test_restate_prunes_state_of_flights_not_tracked_on_that_date(spark, root, kind):
    def make_restatement(prices_by_day, num_trips, **columns):
        rows = [
            loaded(0, destination=f"T{trip}", fetch_date=day(n), price=price, **columns)
            for trip in range(num_trips)
            for n, price in prices_by_day.items()
        ]
        return frame(spark, "price_history", rows), [str(day(n)) for n in prices_by_day]

    job = kind(spark, root)
    july = datetime(2024, 7, 1)
    job.restate(*make_restatement({0: 900, 1: 500}, 2000), 0)
    for batch_id, prices in enumerate([{60: 900, 61: 700}, {61: 600}], 1):
        restate = partial(
            job.restate, *make_restatement(prices, 1, departure_time=july), batch_id
        )
        assert sum_stage_metric(spark, "inputRecords", restate) < 200
    assert to_sorted_tuples(job.result().groupBy("price").count()) == [
        (500, 2000),
        (600, 1),
    ]


def test_failure_bursts_are_idempotent_after_crash_between_table_writes(
    spark, root, monkeypatch
):
    def process_batch(batch_id, *replies):
        job = FailureBursts(spark, root)
        job.absorb(job.prepare(frame(spark, "api_replies", list(replies))), batch_id)
        return to_sorted_tuples(job.result(), "failures", "searches")

    def simulate_crash(*args, **kwargs):
        raise InterruptedError

    process_batch(0, reply(1, 1, None, 502))
    second_batch = [
        reply(1, 1, None, 502),
        reply(2, 1, None, 502),
        reply(3, 2, None, 502),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ReplyLog, "append", simulate_crash)
        process_batch(1, *second_batch)
    assert (
        process_batch(1, *second_batch) == process_batch(2, *second_batch) == [(3, 2)]
    )
