"""Propagate corrected search responses to all downstream tables.

    landed objects ─▶ history ─▶ offer summary ─▶ price table ─▶ current fares, alerts

Offers never span fetch dates, so corrections are applied per fetch date. Each batch upserts its
documents into the history and records the dates it changed. The summary and price table recompute
only those dates. Fares and alerts aggregate across dates, so they retract those dates'
contributions to each flight and trip and apply the corrected prices instead.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewatch.functions.documents import variant_string_or_null
from farewatch.functions.keys import LANDING_PREFIX
from farewatch.functions.times import parse_date
from farewatch.operators.offers import summarize_for_loading
from farewatch.operators.ordering import with_surrogate_ids
from farewatch.operators.snapshots import NESTED_FIELDS, inspect_objects
from farewatch.operators.validation import to_staged_offers
from farewatch.plans.load import sync_fetch_dates
from farewatch.schemas import (
    BIGINT,
    TIMESTAMP_NTZ,
    OFFER_SUMMARY,
    struct_of,
    snapshot_history,
)
from farewatch.session import materialize
from farewatch.sources.price_table import PriceTable
from farewatch.sources.set_aside import append_report
from farewatch.sources.table import IdTrackingTable, Table, distinct_dates
from farewatch.streaming.fares import LatestFares, PriceDropAlerts
from farewatch.streaming.job import StreamOrChangeFeedJob

_SEARCH_KEY = ["fetch_date", "route", "depart_date"]
_RESPONSE_KEY_PATTERN = rf"\A{LANDING_PREFIX}/([^/]*)/[^/]+/([^/]+)\.json\z"
# Orders responses to the same search by recency. Null for documents from the initial seed.
_VERSION_SCHEMA = struct_of(
    version=struct_of(modified_at=TIMESTAMP_NTZ, body_hash=BIGINT)
)
_SEED_STEP = 0


class _HistoryTable(IdTrackingTable):
    id_column = "snapshot_id"


class SnapshotCorrections(StreamOrChangeFeedJob):
    """Maintain five tables that, after each batch, match a full rebuild from the corrected history.

    A response replaces all documents with the same route, fetch date and departure date, unless one
    of them landed later. Invalid objects delete nothing and are quarantined in ``root/set_aside``;
    offers that fail price table validation are written to ``root/rejected_offers``.

    The tables are written sequentially, and each records its last committed step. A batch replayed
    after a restart therefore resumes at the first table that has not committed it.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.fares = LatestFares(spark, f"{self.root}/fares")
        self.alerts = PriceDropAlerts(spark, f"{self.root}/alerts")

    def history(self) -> IdTrackingTable:
        """Return the history table of nested snapshot documents."""
        schema = StructType([*snapshot_history(), *_VERSION_SCHEMA])
        return _HistoryTable(self.spark, f"{self.root}/history", schema, "fetch_date")

    def summary(self) -> Table:
        """Return the offer summary table, built in order of route, departure date and snapshot ID."""
        return Table(self.spark, f"{self.root}/summary", OFFER_SUMMARY, "fetch_date")

    def prices(self) -> PriceTable:
        """Return the price table. A fetch date's IDs are stable until its offers change."""
        return PriceTable(self.spark, f"{self.root}/prices")

    def result(self) -> DataFrame:
        """Return each flight's current, previous and lowest price."""
        return self.fares.result().drop("previous_date")

    def seed(self, documents: DataFrame) -> None:
        """Backfill the five tables from an existing history, unless the job has already started."""
        history = self.history()
        if not history.exists:
            null_version = F.lit(None).cast(_VERSION_SCHEMA["version"].dataType)
            seed_rows = documents.withColumn("version", null_version).select(
                *history.schema.names
            )
            history.append(seed_rows, step=_SEED_STEP)
        if history.notes["step"] == _SEED_STEP:
            self._carry_on(history, list(history.folders), _SEED_STEP)

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        history, step = self.history(), batch_id + 1
        if history.notes.get("step", _SEED_STEP) < step:
            self._replace_documents(history, self._answers(batch), step)
        self._carry_on(history, history.notes["changed"], history.notes["step"])

    def restate(
        self, rows: DataFrame, fetch_dates: Collection[str], batch_id: int
    ) -> None:
        self.absorb(rows, batch_id)

    def _answers(self, objects: DataFrame) -> DataFrame:
        """Parse the objects once, quarantine invalid ones, and return the valid search responses."""
        route, stem = (
            F.regexp_extract("object_key", _RESPONSE_KEY_PATTERN, group)
            for group in (1, 2)
        )
        error_reason = F.coalesce("fault", F.when(F.isnull("depart_date"), "bad_key"))
        parsed = (
            inspect_objects(objects, NESTED_FIELDS)
            .withColumns({"route": route, "depart_date": parse_date(stem)})
            .withColumns(
                {
                    "fault": error_reason,
                    "message": variant_string_or_null("message"),
                    "version": F.struct(
                        "modified_at", F.xxhash64("body").alias("body_hash")
                    ),
                    "body": F.when(error_reason.isNotNull(), F.col("body")),
                }
            )
        )
        with_row_ids = parsed.withColumn("answer", F.monotonically_increasing_id())
        parsed = materialize(with_row_ids, "corrections")
        invalid = parsed.filter(F.isnotnull("fault"))
        quarantine_columns = ["object_key", "modified_at", "fault", "body"]
        append_report(invalid.select(*quarantine_columns), f"{self.root}/set_aside")
        return parsed.filter(F.isnull("fault"))

    def _replace_documents(
        self, history: IdTrackingTable, responses: DataFrame, step: int
    ) -> None:
        """Upsert the latest response for each search into the history.

        The latest responses are selected on key columns alone, so full documents are shuffled only
        for the write. The row ID in ``answer`` breaks ties between duplicates.
        """
        existing = history.read(distinct_dates(responses, "fetch_date"))
        existing_versions = existing.groupBy(*_SEARCH_KEY).agg(
            F.max("version").alias("held")
        )
        upsert_keys = (
            responses.groupBy(*_SEARCH_KEY)
            .agg(F.max(F.struct("version", "answer")).alias("latest"))
            .select(*_SEARCH_KEY, "latest.*")
            .join(existing_versions, _SEARCH_KEY, "left")
            .filter("held IS NULL OR held < version")
        )
        upsert_keys = with_surrogate_ids(
            upsert_keys.drop("held", "version"), _SEARCH_KEY, history.last_id + 1
        )
        upsert_keys = materialize(upsert_keys, "winning-answers")
        changed_dates = distinct_dates(upsert_keys, "fetch_date")
        upserts = responses.join(upsert_keys.select("answer", "id"), "answer")
        upserts = upserts.withColumnRenamed("id", "snapshot_id").select(
            *history.schema.names
        )
        unchanged = history.read(changed_dates).join(upsert_keys, _SEARCH_KEY, "anti")
        history.replace(
            upserts.unionByName(unchanged),
            changed_dates,
            step=step,
            changed=changed_dates,
        )

    def _carry_on(
        self, history: Table, fetch_dates: Collection[str], step: int
    ) -> None:
        if not fetch_dates or self.alerts.table().has_batch(step):
            return
        summary, prices = self.summary(), self.prices()
        if summary.notes.get("step", -1) < step:
            sort_key = F.struct("route", "depart_date", "snapshot_id")
            documents = history.read(fetch_dates).withColumn("document_order", sort_key)
            offers = summarize_for_loading(documents, "document_order")
            summary.replace(offers, fetch_dates, step=step)
        staged = to_staged_offers(
            summary.read(fetch_dates), F.monotonically_increasing_id()
        )
        sync_fetch_dates(staged, prices, f"{self.root}/rejected_offers", fetch_dates)
        corrected_prices = prices.read(fetch_dates)
        for view in (self.fares, self.alerts):
            view.restate(corrected_prices, fetch_dates, step)
