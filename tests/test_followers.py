"""Tests for views and reports that track changes to a catalog table from any writer."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from farewatch import cli
from farewatch.plans.catalog_load import compact_catalog
from farewatch.reports.shopping import stop_savings
from farewatch.sources.catalog import CatalogTable, DatePartitionedTable
from farewatch.sources.changes import stream_changed_dates
from farewatch.sources.journal import CommitLog
from farewatch.sources.table import date_filter
from farewatch.streaming.fares import LatestFares
from farewatch.streaming.reports import DAILY_REPORTS, DailyReport
from tests.builders import day, loaded
from tests.support import frame, to_sorted_tuples


@pytest.fixture
def prices(spark, tmp_path):
    """Create a catalog table with one flight priced at 100, 50 and 70 on three fetch dates."""
    table = CatalogTable(spark, f"prices_{uuid.uuid4().hex}", str(tmp_path / "prices"))
    table.ensure_table()
    table.append(rows(spark, (1, 0, 100), (2, 1, 50), (3, 2, 70)))
    return table


def rows(spark, *values):
    """Build a price history DataFrame from (id, day offset, price) tuples."""
    records = [
        loaded(row_id, fetch_date=day(n), price=price) for row_id, n, price in values
    ]
    return frame(spark, "price_history", records)


def daily_report(spark, tmp_path, name="daily_lowest_fares"):
    table_name = f"report_{uuid.uuid4().hex}"
    return DailyReport(spark, str(tmp_path / "report"), DAILY_REPORTS[name], table_name)


def test_latest_fares_reflect_sql_writes_and_files_from_other_sessions(
    spark, tmp_path, prices
):
    def refresh_fares():
        root = str(tmp_path / "fares")
        cli.main(["follow", "latest_fares", "--catalog", prices.name, "--root", root])
        return to_sorted_tuples(
            LatestFares(spark, root).result(), "price", "previous_price", "lowest_ever"
        )

    assert refresh_fares() == [(70, 50, 50)]
    spark.sql(
        f"INSERT OVERWRITE {prices.name} PARTITION (fetch_date = DATE '{day(1)}') (id) VALUES (4)"
    )
    # Without a metastore, this session's catalog is unaware of writes from other processes.
    external_df = rows(spark.newSession(), (5, 3, 90), (6, 0, 60))
    external_df.write.partitionBy("fetch_date").parquet(
        str(tmp_path / "prices"), mode="append"
    )
    assert refresh_fares() == [(90, 70, 60)]


def test_overwritten_partition_is_emitted_only_if_values_change(
    spark, tmp_path, prices
):
    def overwrite_and_get_changed_dates(*overrides):
        records = [
            loaded(n, fetch_date=day(n), **row) for n, row in enumerate(overrides)
        ]
        prices.replace(frame(spark, "price_history", records))
        stream_changed_dates(prices, str(tmp_path / "notices"))
        return CommitLog(spark, str(tmp_path / "notices")).entry["changed"]

    early, late = (
        {"departure_time": datetime(2024, 4, 1, microsecond=n)} for n in (1, 2)
    )
    overwrite_and_get_changed_dates({"price": 7, "duration": None}, early, early)
    assert overwrite_and_get_changed_dates(
        {"price": None, "duration": 7}, early, late
    ) == [str(day(0)), str(day(2))]


def test_report_rewrites_only_changed_partitions_after_failure(
    spark, tmp_path, prices, monkeypatch
):
    prices.append(rows(spark, (4, 0, 110)))
    report = daily_report(spark, tmp_path)
    initial_df = report.follow(prices)
    assert to_sorted_tuples(initial_df, "median_price") == [(105.0,), (50.0,), (70.0,)]
    [unchanged_file] = [
        file for file in initial_df.inputFiles() if f"={day(0)}/" in file
    ]

    assert compact_catalog(prices) == [str(day(0))]
    prices.replace(rows(spark, (5, 1, 55), (6, 2, None), (7, 3, 80)))
    original_replace = DatePartitionedTable.replace

    def fail_after_partial_write(table, df, dates):
        original_replace(table, df.filter(date_filter("fetch_date", [str(day(3))])))
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DatePartitionedTable, "replace", fail_after_partial_write)
        report.follow(prices)
    spark.sql(f"DROP TABLE {report.table.name}")
    cli_args = [
        "--catalog",
        prices.name,
        "--root",
        report.root,
        "--name",
        report.table.name,
    ]
    cli.main(["follow", "daily_lowest_fares", *cli_args])
    stored_df = spark.sql(f"SELECT fetch_date, median_price FROM {report.table.name}")
    assert to_sorted_tuples(stored_df) == [
        (day(0), 105.0),
        (day(1), 55.0),
        (day(3), 80.0),
    ]
    assert unchanged_file in stored_df.inputFiles()


def test_daily_report_rejects_aggregation_across_fetch_dates(spark, tmp_path):
    with pytest.raises(ValueError, match="fetch_date"):
        DailyReport(spark, str(tmp_path), stop_savings, "stop_savings")
