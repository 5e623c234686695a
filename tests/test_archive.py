"""Tests for archiving departed flights from the price table."""

from __future__ import annotations

from datetime import datetime

import pytest

from farewatch import cli
from farewatch.plans.archive import PriceArchive, archive_departed
from farewatch.plans.load import append_offers
from farewatch.sources.price_table import PriceTable
from tests.builders import day, loaded, staged
from tests.support import frame, to_sorted_tuples

ROWS = [
    loaded(1, departure_time=datetime(2024, 3, 10, 23, 59, 59)),
    loaded(2, departure_time=datetime(2024, 3, 11)),
    loaded(3, fetch_date=day(1)),
    loaded(9, fetch_date=day(2), departure_time=datetime(2024, 3, 5), price=None),
]


@pytest.fixture
def stores(spark, tmp_path):
    """Seed a price table with four rows and return a function that opens it and its archive."""

    def open_stores():
        return PriceTable(spark, f"{tmp_path}/prices"), PriceArchive(
            spark, f"{tmp_path}/archive"
        )

    open_stores()[0].append(frame(spark, "price_history", ROWS))
    return open_stores


def read_live_and_archived_rows(table, archive):
    return to_sorted_tuples(table.read(), "id"), to_sorted_tuples(
        archive.read(), "id", "cutoff"
    )


def test_rewrites_only_affected_partitions_and_does_not_reuse_ids(
    spark, tmp_path, stores
):
    unchanged_files = stores()[0].read([str(day(1))]).inputFiles()
    path_args = ["--table", f"{tmp_path}/prices", "--archive", f"{tmp_path}/archive"]
    cli.main(["archive", *path_args, "--cutoff", "2024-03-11"])
    table, archive = stores()
    assert archive_departed(table, archive, day(10)) == []
    assert read_live_and_archived_rows(table, archive) == (
        [(2,), (3,)],
        [(1, day(10)), (9, day(10))],
    )
    assert table.read([str(day(1))]).inputFiles() == unchanged_files
    appended_df = append_offers(
        frame(spark, "staged_offers", [staged(1)]), table, f"{tmp_path}/rejects"
    )
    assert to_sorted_tuples(appended_df, "id") == [(10,)]


def test_rerun_after_crash_with_different_cutoff_creates_no_duplicates(
    stores, monkeypatch
):
    def simulate_crash(*args, **kwargs):
        raise InterruptedError

    archive_departed(*stores(), day(5))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PriceTable, "replace", simulate_crash)
        archive_departed(*stores(), day(11))
    archive_departed(*stores(), day(10))
    assert read_live_and_archived_rows(*stores()) == (
        [(2,), (3,)],
        [(1, day(10)), (9, day(5))],
    )
