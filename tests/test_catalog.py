"""Tests for the price table in the Spark catalog, verified through Spark SQL."""

from __future__ import annotations

import uuid

import pytest

from farewatch import cli
from farewatch.plans.catalog_load import compact_catalog, load_to_catalog
from farewatch.sources.catalog import CatalogTable
from farewatch.streaming.ingest import CatalogLoad
from tests.builders import day, staged
from tests.support import frame, to_sorted_tuples, write_tables
from tests.test_streaming import FileStreamSource


@pytest.fixture
def name():
    return f"prices_{uuid.uuid4().hex}"


@pytest.fixture
def load(spark, tmp_path, name):
    """Return a function that loads (day, price) offers and returns all (id, day, price) rows."""

    def load_offers(mode, *offers, **options):
        rows = [
            staged(index, fetch_date=str(day(day_offset)), formatted_price=str(price))
            for index, (day_offset, price) in enumerate(offers)
        ]
        rejects_path = str(tmp_path / "rejects")
        load_to_catalog(
            frame(spark, "staged_offers", rows), rejects_path, name, mode, **options
        )
        return to_sorted_tuples(
            spark.sql(f"SELECT id, day(fetch_date) - 1, price FROM {name}")
        )

    return load_offers


def test_load_modes_append_skip_and_overwrite_with_increasing_ids(
    spark, tmp_path, name, load
):
    assert load("new-dates", (0, 10), (1, 11)) == [(1, 0, 10), (2, 1, 11)]
    assert load("new-dates", (2, 12), (1, 99)) == [(1, 0, 10), (2, 1, 11), (3, 2, 12)]
    assert load("append", (2, 12))[-2:] == [(3, 2, 12), (4, 2, 12)]
    unchanged_files = {
        file for file in spark.table(name).inputFiles() if str(day(2)) not in file
    }

    assert load("reload", (2, 20), (1, "n/a")) == [(1, 0, 10), (2, 1, 11), (5, 2, 20)]
    assert unchanged_files < set(spark.table(name).inputFiles())
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "rejects")), "formatted_price"
    ) == [("n/a",)]
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"
    )


def get_partition_files(spark, name, day_offset=None):
    partition_suffix = "" if day_offset is None else f"={day(day_offset)}/"
    return {file for file in spark.table(name).inputFiles() if partition_suffix in file}


def test_missing_mode_backfills_partial_partition_idempotently(spark, name, load):
    load("append", (0, 10), (1, 11))
    offers = [(1, 12), (1, 12), (1, 11), (0, 10)]
    assert load("missing", *offers) == [(1, 0, 10), (2, 1, 11), (3, 1, 12)]
    files = get_partition_files(spark, name)
    load("missing", *offers)
    assert get_partition_files(spark, name) == files


def test_upsert_preserves_ids_and_unmatched_rows_and_rewrites_only_changed_partitions(
    spark, name, load
):
    load("append", (0, 10), (1, 11), (1, 12), (2, 13))
    spark.sql(
        f"INSERT INTO {name} (id, fetch_date, price) VALUES (5, DATE '{day(1)}', 14)"
    )
    unchanged_files = get_partition_files(spark, name, 0) | get_partition_files(
        spark, name, 2
    )
    offers = [(3, 30), (0, 10), (1, 98), (1, 21), (2, 99)]
    result = load("upsert", *offers, only=[str(day(n)) for n in (0, 1, 3)])
    assert result == [
        (1, 0, 10),
        (2, 1, 21),
        (3, 1, 21),
        (4, 2, 13),
        (5, 1, 14),
        (6, 3, 30),
    ]
    assert len(unchanged_files) == 2 and unchanged_files < get_partition_files(
        spark, name
    )


def test_dedupe_removes_duplicates_and_later_sessions_do_not_reuse_ids(
    spark, name, load
):
    load("append", (0, 10), (1, 11), (1, 12), (1, 11))
    [unchanged_file] = get_partition_files(spark, name, 0)
    cli.main(["dedupe-catalog", "--name", name])
    spark.sql(f"DROP TABLE {name}")
    assert load("append", (2, 13)) == [(1, 0, 10), (2, 1, 11), (3, 1, 12), (5, 2, 13)]
    assert unchanged_file in get_partition_files(spark, name)


def test_next_writer_recovers_upsert_interrupted_during_commit(
    spark, name, load, monkeypatch
):
    load("append", (0, 10), (1, 11))
    spark.sql(
        f"INSERT INTO {name} (id, fetch_date, price) VALUES (3, DATE '{day(1)}', 14)"
    )
    original_replace = CatalogTable.replace

    def truncate_partitions_and_crash(table, df, dates):
        original_replace(table, df.limit(0), dates)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogTable, "replace", truncate_partitions_and_crash)
        load("upsert", (1, 21))
    table = CatalogTable(spark, name)
    table.ensure_table()
    assert to_sorted_tuples(table.read(), "price") == [(10,)]
    assert load("append", (1, 22)) == [(1, 0, 10), (2, 1, 21), (3, 1, 14), (4, 1, 22)]

    rows = to_sorted_tuples(table.read())
    unchanged_files = get_partition_files(spark, name, 0)
    cli.main(["compact-catalog", "--name", name])
    assert (
        to_sorted_tuples(table.read()) == rows
        and get_partition_files(spark, name, 0) == unchanged_files
    )
    assert (
        len(get_partition_files(spark, name, 1)) == 1 and compact_catalog(table) == []
    )


def test_streaming_load_deduplicates_offers_and_compacts_small_files(
    spark, tmp_path, name
):
    source = FileStreamSource(spark, tmp_path / "inbox")

    def run_batch(*prices):
        job = CatalogLoad(
            spark, str(tmp_path / "job"), CatalogTable(spark, name), compact_every=2
        )
        offers = [
            staged(index, formatted_price=price) for index, price in enumerate(prices)
        ]
        source.feed(job, staged_offers=offers)
        return to_sorted_tuples(spark.sql(f"SELECT id, price FROM {name}"))

    assert run_batch("10", "10", "n/a") == [(1, 10)]
    assert run_batch("11", "10") == [(1, 10), (2, 11)]
    assert len(get_partition_files(spark, name)) == 1


def test_data_survives_drop_table_and_new_ids_exceed_externally_written_ids(
    spark, tmp_path, name, load
):
    location = str(tmp_path / "it's 100% here")
    load("append", (0, 10), location=location)
    spark.sql(f"INSERT INTO {name} (id, fetch_date) VALUES (70, DATE '{day(5)}')")
    # Simulate a new session without a metastore, which starts with an empty catalog.
    spark.sql(f"DROP TABLE {name}")
    result = load("new-dates", (1, 11), (0, 99), location=location)
    assert result == [(1, 0, 10), (70, 5, None), (71, 1, 11)]
    assert spark.read.parquet(location).count() == 3
    table = CatalogTable(spark, name, location)
    assert sorted(table.date_versions()) == [str(day(n)) for n in (0, 1, 5)]
    with pytest.raises(ValueError, match="lies at"):
        CatalogTable(spark, name, str(tmp_path / "elsewhere")).ensure_table()


def test_rejects_incompatible_existing_table_and_unsafe_table_name(spark, name, load):
    frame(spark, "price_history", [{"id": 1}]).write.saveAsTable(name)
    with pytest.raises(ValueError, match="partitioned by fetch_date"):
        load("reload", (0, 10))
    assert spark.table(name).count() == 1
    with pytest.raises(ValueError, match="plain table name"):
        CatalogTable(spark, "prices; DROP TABLE prices")


def test_cli_loads_default_table(spark, tmp_path):
    write_tables(
        tmp_path, staged_offers=[staged(1), staged(2, fetch_date="2024-03-02")]
    )
    path_args = [
        "--offers",
        f"{tmp_path}/staged_offers.parquet",
        "--rejects",
        f"{tmp_path}/rejects",
    ]
    cli.main(["load-catalog", *path_args, "--only", "2024-03-02"])
    assert to_sorted_tuples(
        spark.sql("SELECT fetch_date, price FROM flight_prices")
    ) == [(day(1), 23410)]
