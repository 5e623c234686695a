"""Load job: validate staged offers and write the valid ones to the price table.

Every load reads and validates its offers once and materializes the results. It appends rejected
rows, with their validation errors, to a table specified by the caller. It then updates the price
table in a single commit, reading only the fetch dates present in the offers.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.fares import FLIGHT_KEY, deduplicate_prices
from farewatch.operators.frames import null_safe_join, union_by_name
from farewatch.operators.validation import (
    to_staged_offers,
    validate_offers,
    rejected_offers,
    select_valid_offers,
)
from farewatch.schemas import PRICE_VALUE_COLUMNS, PRICES
from farewatch.session import materialize_with_metrics
from farewatch.sources.catalog import CatalogTable
from farewatch.sources.database import Database
from farewatch.sources.offer_csv import parse_export_lines
from farewatch.sources.price_table import PriceTable
from farewatch.sources.set_aside import append_report
from farewatch.sources.table import distinct_dates, date_filter

MATCH_KEY = ["fetch_date", *FLIGHT_KEY]
UPDATABLE_COLUMNS = [name for name in PRICE_VALUE_COLUMNS if name not in MATCH_KEY]

# Spark starts the row ids of each input split at a multiple of 2^33.
_RUN_BITS = 33


@dataclass(frozen=True)
class ValidOffers:
    """The materialized, typed offers that passed validation, and their fetch dates."""

    rows: DataFrame
    fetch_dates: list[str]

    def of_dates(self, dates: Collection[str]) -> ValidOffers:
        """Return the offers filtered to the given fetch dates."""
        selected_dates = [date for date in self.fetch_dates if date in dates]
        return ValidOffers(
            self.rows.filter(date_filter("fetch_date", selected_dates)), selected_dates
        )

    def with_ids(self, df: DataFrame, after_id: int) -> DataFrame:
        """Assign ids above ``after_id``, in ``row_id`` order, to a subset of these offers.

        Row ids form runs, such as one per input split. Each run is offset to follow the previous
        one and keeps its internal gaps, so only one row per run is sorted and the offers need not
        be shuffled.
        """
        run_id = F.shiftright("row_id", _RUN_BITS).alias("run")
        run_length = F.col("last") - F.col("first") + 1
        first_id = (
            F.sum(run_length).over(Window.orderBy("run")) - run_length + (after_id + 1)
        )
        offsets_df = (
            self.rows.groupBy(run_id)
            .agg(F.min("row_id").alias("first"), F.max("row_id").alias("last"))
            .select("run", "first", first_id.alias("first_id"))
        )
        new_id = F.col("row_id") - F.col("first") + F.col("first_id")
        return (
            df.select("*", run_id)
            .join(offsets_df, "run")
            .select(*df.columns, new_id.alias("id"))
        )


def validate_and_write_rejects(staged: DataFrame, rejects_path: str) -> ValidOffers:
    """Validate offers in one pass, append invalid ones to ``rejects_path``, and return the rest.

    That pass is materialized, so row ids stay stable even if they are nondeterministic.
    """
    is_valid = F.col("is_valid")
    raw_cols = [
        F.when(~is_valid, F.col(name)).alias(name)
        for name in staged.columns
        if name != "row_id"
    ]
    validated_df = validate_offers(staged).select(
        "row_id", *raw_cols, "typed", is_valid
    )
    valid_date = F.when(is_valid, F.col("typed.fetch_date"))
    materialized_df, fetch_dates = materialize_with_fetch_dates(
        validated_df, "checked", valid_date
    )
    append_report(rejected_offers(materialized_df), rejects_path)
    return ValidOffers(select_valid_offers(materialized_df), fetch_dates)


def stage_export_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the lines of a CSV export into staged offers, using ``line_id`` as the row id."""
    parsed_df = parse_export_lines(lines_df)
    return to_staged_offers(
        parsed_df, F.col("line_id"), "file_name", "line_text", "malformed"
    )


def append_offers(staged: DataFrame, table: PriceTable, rejects_path: str) -> DataFrame:
    """Append every valid offer, even if already loaded. Return the new rows with ``row_id``."""
    offers = validate_and_write_rejects(staged, rejects_path)
    return _commit(table, offers, offers.rows)


def append_missing_offers(
    staged: DataFrame, table: PriceTable, rejects_path: str
) -> DataFrame:
    """Idempotently append the valid offers that are not already in the table.

    Offers are compared on all eleven value columns. Duplicates are appended once, with their
    lowest ``row_id``. Return the new rows with ``row_id``.
    """
    offers = validate_and_write_rejects(staged, rejects_path)
    return _commit(table, offers, missing_offers(offers, table))


def missing_offers(offers: ValidOffers, table: PriceTable | CatalogTable) -> DataFrame:
    """Return the distinct offers not already in the table, each with its lowest ``row_id``."""
    deduplicated_df = offers.rows.groupBy(*PRICE_VALUE_COLUMNS).agg(
        F.min("row_id").alias("row_id")
    )
    existing_df = table.read(offers.fetch_dates).select(*PRICE_VALUE_COLUMNS).distinct()
    return null_safe_join(deduplicated_df, existing_df, PRICE_VALUE_COLUMNS, "anti")


def append_new_fetch_dates(
    staged: DataFrame, table: PriceTable, rejects_path: str
) -> DataFrame:
    """Append the valid offers for fetch dates that have no rows yet.

    Return ``valid_rows``, ``appended_rows`` and ``table_rows`` for each staged fetch date.
    """
    offers = validate_and_write_rejects(staged, rejects_path)
    new_dates = set(offers.fetch_dates) - table.fetch_dates
    appended_df = _commit(
        table, offers, offers.rows.filter(date_filter("fetch_date", new_dates))
    )
    return _count_per_date(
        valid_rows=offers.rows,
        appended_rows=appended_df,
        table_rows=table.read(offers.fetch_dates),
    ).drop("price_sum")


def reload_fetch_dates(
    staged: DataFrame, table: PriceTable, rejects_path: str
) -> DataFrame:
    """Overwrite each fetch date that has a valid offer, leaving other dates' files untouched.

    Return a ``replaced`` flag, ``rows_before``, ``rows_after`` and the resulting ``price_sum`` for
    each fetch date in the table.
    """
    offers = validate_and_write_rejects(staged, rejects_path)
    before_df = table.read()
    _commit(table, offers, offers.rows, replacing=offers.fetch_dates)
    return _count_per_date(rows_before=before_df, rows_after=table.read()).select(
        "fetch_date",
        date_filter("fetch_date", offers.fetch_dates).alias("replaced"),
        "rows_before",
        "rows_after",
        "price_sum",
    )


def sync_fetch_dates(
    staged: DataFrame,
    target: PriceTable | CatalogTable | Database,
    rejects_path: str,
    fetch_dates: Collection[str] = (),
) -> None:
    """Sync the offers' fetch dates, plus any extra ``fetch_dates``, to exactly the valid offers.

    A date whose offers have not changed keeps its rows and ids, so the sync is idempotent. A date
    with no valid offers is cleared. Changes are committed atomically, except in a catalog table.
    """
    spark = staged.sparkSession
    offers = validate_and_write_rejects(staged, rejects_path)
    if isinstance(target, CatalogTable):
        target.open_for_writing()
    is_database = isinstance(target, Database)
    loaded_dates = target.fetch_dates(spark) if is_database else target.fetch_dates
    loaded_dates &= {*offers.fetch_dates, *fetch_dates}
    changed_dates = []
    if loaded_dates:
        existing_df = (
            target.read(spark, loaded_dates)
            if is_database
            else target.read(loaded_dates)
        )
        changed_dates = _find_changed_dates(
            offers.rows.filter(date_filter("fetch_date", loaded_dates)), existing_df
        )
    dates_to_write = {*offers.fetch_dates} - loaded_dates | {*changed_dates}
    output_df = offers.rows.filter(date_filter("fetch_date", dates_to_write))
    if is_database:
        target.insert(output_df, replacing=changed_dates)
    else:
        target.replace(
            offers.with_ids(output_df, target.last_id).select(*PRICES.names),
            changed_dates,
        )


def replace_all_offers(
    staged: DataFrame, table: PriceTable, rejects_path: str
) -> DataFrame:
    """Overwrite the whole table with the valid offers. Return them with ``row_id``."""
    offers = validate_and_write_rejects(staged, rejects_path)
    return _commit(table, offers, offers.rows, replacing=None)


def upsert_offers(staged: DataFrame, table: PriceTable, rejects_path: str) -> DataFrame:
    """Upsert the valid offers, matching on flight and fetch date.

    If several offers share a key, the one with the highest ``row_id`` wins, including its null
    values. Only fetch dates with changes are rewritten. Return the whole table with each row's
    ``change_kind``: inserted, updated or unchanged.
    """
    offers = validate_and_write_rejects(staged, rejects_path)
    merged_df, fetch_dates = build_upsert_partitions(offers, table, table.last_id)
    unchanged_df = table.read(table.fetch_dates - set(fetch_dates))
    table.replace(merged_df, fetch_dates)
    return table.read_last_write().unionByName(
        _tag_change_kind(unchanged_df, "unchanged")
    )


def build_upsert_partitions(
    offers: ValidOffers, table: PriceTable | CatalogTable, after_id: int
) -> tuple[DataFrame, list[str]]:
    """Return all rows of the partitions an upsert changes, with ``change_kind``, and their dates."""
    changes_df = _changed_flights(offers.rows, table.read(offers.fetch_dates))
    changes_df, fetch_dates = materialize_with_fetch_dates(
        changes_df, "changes", F.col("fetch_date")
    )

    old_values = F.struct(*UPDATABLE_COLUMNS)
    change_kind = F.when(F.col("new") != old_values, "updated").otherwise("unchanged")
    updated_df = (
        null_safe_join(
            table.read(fetch_dates), changes_df.filter("NOT is_new"), MATCH_KEY, "left"
        )
        .withColumns(
            {"values": F.coalesce("new", old_values), "change_kind": change_kind}
        )
        .select(*_columns_with_change_kind("values"))
    )
    inserted_df = offers.with_ids(changes_df.filter("is_new"), after_id)
    inserted_df = _tag_change_kind(inserted_df, "inserted").select(
        *_columns_with_change_kind("new")
    )
    return updated_df.unionByName(inserted_df), fetch_dates


def deduplicate_table(table: PriceTable) -> DataFrame:
    """Rewrite the table without duplicates, keeping the lowest id of each duplicate group.

    Return the remaining rows, each with the size of its group in ``copies``.
    """
    table.replace(deduplicate_prices(table.read()))
    return table.read_last_write()


def publish_offers(
    staged: DataFrame, database: Database, rejects_path: str, skip_loaded: bool = False
) -> None:
    """Insert the valid offers into a SQL database in one transaction; the database assigns ids.

    With ``skip_loaded``, fetch dates that already have rows in the database are skipped.
    """
    loaded_dates = database.fetch_dates(staged.sparkSession) if skip_loaded else ()
    valid_df = validate_and_write_rejects(staged, rejects_path).rows
    database.insert(valid_df.filter(~date_filter("fetch_date", loaded_dates)))


def materialize_with_fetch_dates(
    df: DataFrame, label: str, date_col: Column
) -> tuple[DataFrame, list[str]]:
    """Materialize ``df`` and return it with the distinct ``date_col`` values seen in that pass."""
    dates_metric = F.concat_ws(" ", F.collect_set(date_col).cast("array<string>"))
    materialized_df, metrics = materialize_with_metrics(df, label, dates=dates_metric)
    return materialized_df, sorted(metrics.get("dates", "").split())


def _changed_flights(offers_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the ``new`` values for each key that ``is_new`` or has a differing existing row.

    Both sides are aggregated to one row per flight and fetch date first, to avoid join skew.
    """
    values = F.struct(*UPDATABLE_COLUMNS)
    latest_df = (
        offers_df.groupBy(*MATCH_KEY)
        .agg(F.max(F.struct("row_id", values.alias("new"))).alias("latest"))
        .select(*MATCH_KEY, "latest.*")
    )
    bounds_df = existing_df.groupBy(*MATCH_KEY).agg(
        F.min(values).alias("low"), F.max(values).alias("high")
    )
    return (
        latest_df.join(bounds_df, MATCH_KEY, "left")
        .filter("NOT (new <=> low AND new <=> high)")
        .select(*latest_df.columns, F.isnull("low").alias("is_new"))
    )


def _find_changed_dates(offers_df: DataFrame, existing_df: DataFrame) -> list[str]:
    """Return the fetch dates where the offers and existing rows differ, counting duplicates.

    Row counts are compared first, so only dates with equal counts need a comparison by value.
    """
    signed_df = union_by_name(
        df.select(*PRICE_VALUE_COLUMNS, F.lit(sign).alias("sign"))
        for df, sign in ((offers_df, 1), (existing_df, -1))
    )
    count_diff = F.sum("sign").alias("surplus")
    date_diffs_df = signed_df.groupBy("fetch_date").agg(count_diff)
    diff_by_date = dict(
        date_diffs_df.select(F.col("fetch_date").cast("string"), "surplus").collect()
    )
    count_mismatch_dates = {date for date, diff in diff_by_date.items() if diff}
    same_count_df = signed_df.filter(
        date_filter("fetch_date", diff_by_date.keys() - count_mismatch_dates)
    )
    value_diffs_df = same_count_df.groupBy(*PRICE_VALUE_COLUMNS).agg(count_diff)
    return sorted(
        [
            *count_mismatch_dates,
            *distinct_dates(value_diffs_df.filter("surplus != 0"), "fetch_date"),
        ]
    )


def _commit(
    table: PriceTable,
    offers: ValidOffers,
    df: DataFrame,
    replacing: Collection[str] | None = (),
) -> DataFrame:
    with_ids_df = offers.with_ids(df, table.last_id)
    table.replace(with_ids_df.select("row_id", *PRICES.names), replacing)
    return table.read_last_write()


def _tag_change_kind(df: DataFrame, change_kind: str) -> DataFrame:
    return df.withColumn("change_kind", F.lit(change_kind))


def _columns_with_change_kind(struct_name: str) -> list[str]:
    columns = [
        f"{struct_name}.{name}" if name in UPDATABLE_COLUMNS else name
        for name in PRICES.names
    ]
    return [*columns, "change_kind"]


def _count_per_date(**dfs: DataFrame) -> DataFrame:
    """Return a row count per fetch date for each named DataFrame, and the last one's ``price_sum``."""
    combined_df = union_by_name(
        df.select("fetch_date", "price", F.lit(name).alias("source"))
        for name, df in dfs.items()
    )
    counts = [F.count_if(F.col("source") == name).alias(name) for name in dfs]
    last_source_price = F.when(F.col("source") == list(dfs)[-1], F.col("price"))
    return combined_df.groupBy("fetch_date").agg(
        *counts, F.sum(last_source_price).alias("price_sum")
    )
