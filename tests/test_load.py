"""Tests for loading offers into the price table and a SQL database."""

from __future__ import annotations

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from farewatch.operators.validation import validate_offers, select_valid_offers
from farewatch.plans import load
from farewatch.schemas import PRICE_VALUE_COLUMNS
from farewatch.sources.database import Database, embedded_database
from farewatch.sources.journal import CommitLog
from farewatch.sources.price_table import PriceTable
from tests.builders import day, loaded, staged
from tests.support import frame, to_sorted_tuples

OFFERS = [
    staged(1),
    staged(2),
    staged(3, formatted_price="₹ 5"),
    staged(4, fetch_date="2024-03-03"),
    staged(5, origin=None, layover="X" * 51),
]
LOAD_FUNCTIONS = [
    load.append_offers,
    load.append_missing_offers,
    load.append_new_fetch_dates,
    load.reload_fetch_dates,
    load.replace_all_offers,
    load.upsert_offers,
]


@pytest.fixture
def table(spark, tmp_path):
    """Return a function that opens a price table seeded with one row on each of two fetch dates."""
    root = str(tmp_path / "prices")
    seed_df = frame(spark, "price_history", [loaded(10), loaded(70, fetch_date=day(1))])
    PriceTable(spark, root).append(seed_df, last_id=70)
    return lambda: PriceTable(spark, root)


@pytest.fixture
def run(spark, tmp_path, table):
    """Return a function that runs a load job against the seeded price table."""
    rejects_path = str(tmp_path / "rejects")
    return lambda job, offers=OFFERS: job(
        frame(spark, "staged_offers", offers), table(), rejects_path
    )


@pytest.mark.parametrize("job", LOAD_FUNCTIONS)
def test_load_persists_rejects_and_can_be_rerun(spark, tmp_path, table, run, job):
    run(job)
    [rejected_row] = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert rejected_row.row_id == 5
    assert {(error.column_name, error.reason) for error in rejected_row.faults} == {
        ("origin", "missing"),
        ("layover", "too_long"),
    }
    first_run_rows = to_sorted_tuples(table().read(), *PRICE_VALUE_COLUMNS)
    run(job)
    rerun_df = table().read()
    assert rerun_df.select("id").distinct().count() == rerun_df.count()
    if job is load.append_offers:
        assert rerun_df.count() == len(first_run_rows) + 4
    else:
        assert to_sorted_tuples(rerun_df, *PRICE_VALUE_COLUMNS) == first_run_rows


def test_rejects_accumulate_across_loads_without_duplicates(spark, tmp_path, run):
    for offers in (OFFERS, [staged(6, duration="NaN")], OFFERS[::-1], [staged(7)], []):
        run(load.append_offers, offers)
    rejected_df = spark.read.parquet(str(tmp_path / "rejects")).orderBy("reported_at")
    assert [row.row_id for row in rejected_df.collect()] == [5, 6]
    assert not list((tmp_path / "rejects").glob("_draft*"))


@pytest.mark.parametrize(
    "job",
    [
        *LOAD_FUNCTIONS,
        lambda offers, table, rejects_path: load.deduplicate_table(table),
    ],
)
def test_failure_before_commit_leaves_table_unchanged(table, run, monkeypatch, job):
    def fail_commit(commit_log, entry):
        raise InterruptedError

    before = to_sorted_tuples(table().read())
    monkeypatch.setattr(CommitLog, "write", fail_commit)
    with pytest.raises(InterruptedError):
        run(job)
    assert to_sorted_tuples(table().read()) == before


@pytest.mark.parametrize("row_ids", [[-5, 0, 9], [-(2**63), 0, 2**63 - 1]])
def test_ids_increase_monotonically_across_loads_in_row_order(table, run, row_ids):
    ids = [10, 70]
    for _ in range(2):
        appended_df = run(
            load.append_offers, [staged(row_id) for row_id in reversed(row_ids)]
        )
        ids += [row.id for row in appended_df.orderBy("row_id").collect()]
    assert (
        ids
        == sorted(set(ids))
        == [row.id for row in table().read().orderBy("id").collect()]
    )


@pytest.mark.parametrize("job", [load.reload_fetch_dates, load.upsert_offers])
def test_unaffected_partitions_are_not_rewritten(table, run, job):
    files = table().read([str(day(1))]).inputFiles()
    run(job)
    assert table().read([str(day(1))]).inputFiles() == files


def test_upsert_preserves_ids_and_is_idempotent(run):
    assert to_sorted_tuples(run(load.upsert_offers), "price", "change_kind") == [
        (23410, "inserted"),
        (23410, "unchanged"),
        (5, "updated"),
    ]
    rerun_df = run(load.upsert_offers)
    assert to_sorted_tuples(rerun_df.filter("price = 5"), "id") == [(10,)]
    assert to_sorted_tuples(rerun_df, "change_kind") == [("unchanged",)] * 3


def test_upsert_rewrites_only_changed_partitions(table, run):
    run(load.upsert_offers)
    before = table().folders
    run(load.upsert_offers)
    assert table().folders == before
    run(
        load.upsert_offers,
        [*OFFERS, staged(6, fetch_date="2024-03-03", formatted_price=None)],
    )
    assert [date for date in before if table().folders[date] != before[date]] == [
        "2024-03-03"
    ]
    assert to_sorted_tuples(table().read(["2024-03-03"]), "price") == [(None,)]


@pytest.mark.parametrize("price", [5, 23410])
def test_upsert_reconciles_conflicting_rows_for_same_flight(run, price):
    run(load.append_offers, [staged(1, formatted_price="5")])
    upserted_df = run(load.upsert_offers, [staged(1, formatted_price=str(price))])
    assert to_sorted_tuples(
        upserted_df.filter(f"fetch_date = '{day(0)}'"), "price", "change_kind"
    ) == [
        (price, "unchanged"),
        (price, "updated"),
    ]


def test_deduplicate_keeps_lowest_id(table, run):
    run(load.append_offers, [staged(1), staged(2)])
    assert to_sorted_tuples(load.deduplicate_table(table()), "id", "copies") == [
        (10, 3),
        (70, 1),
    ]
    assert to_sorted_tuples(load.deduplicate_table(table()), "id", "copies") == [
        (10, 1),
        (70, 1),
    ]
    assert len(table().read().columns) == 12


def test_database_insert_deduplicates_rows_from_task_retries(spark):
    offers_df = select_valid_offers(
        validate_offers(frame(spark, "staged_offers", [staged(1), staged(2)]))
    )
    with embedded_database(spark) as database:
        database.insert(offers_df.union(offers_df))
        assert database.read(spark).count() == 2


def test_database_insert_is_atomic(spark):
    offers_df = select_valid_offers(
        validate_offers(frame(spark, "staged_offers", OFFERS))
    )
    with embedded_database(spark) as database:
        database.ensure_table(spark)
        connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
        connection.createStatement().execute(
            f"ALTER TABLE {database.table} ADD CHECK (price > 5)"
        )
        connection.close()
        with pytest.raises(Py4JJavaError, match="check constraint"):
            database.insert(offers_df)
        assert database.read(spark).count() == 0

        database.insert(offers_df.filter("price > 5"))
        before = to_sorted_tuples(database.read(spark))
        with pytest.raises(Py4JJavaError, match="check constraint"):
            database.insert(offers_df, replacing=database.fetch_dates(spark))
        assert to_sorted_tuples(database.read(spark)) == before != []


def test_database_hides_credentials_and_validates_table_name():
    # These are dummy credentials.
    assert "secret" not in repr(
        Database("jdbc:x://host?password=secret", {"password": "secret"})
    )
    with pytest.raises(ValueError, match="table name"):
        Database("jdbc:x://host", table="prices; DROP TABLE prices")


def test_sync_compares_values_only_for_partitions_with_equal_row_counts(
    spark, tmp_path
):
    class FirstDayUnreadableTable(PriceTable):
        def read(self, dates=None):
            raise_on_first_day = F.when(
                F.col("fetch_date") == day(0), F.raise_error("compared")
            )
            return (
                super()
                .read(dates)
                .withColumn("price", raise_on_first_day.otherwise(F.col("price")))
            )

    def run_sync(table_cls, *offers):
        rows = [
            staged(row_id, fetch_date=str(day(n)), formatted_price=str(price))
            for row_id, (n, price) in enumerate(offers)
        ]
        table = table_cls(spark, str(tmp_path / "prices"))
        load.sync_fetch_dates(
            frame(spark, "staged_offers", rows), table, str(tmp_path / "x")
        )
        return to_sorted_tuples(
            PriceTable(spark, table.root).read(), "fetch_date", "price", "id"
        )

    before = run_sync(PriceTable, (0, 1), (1, 2), (2, 3))
    after = run_sync(FirstDayUnreadableTable, (0, 1), (0, 1), (1, 9), (2, 3))
    assert [row[:2] for row in after] == [
        (day(0), 1),
        (day(0), 1),
        (day(1), 9),
        (day(2), 3),
    ]
    assert set(before) & set(after) == {before[2]}
