"""Streaming jobs that merge snapshots, summarize offers and load prices."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.functions.documents import entry_count, itinerary_list
from farewatch.operators.offers import (
    OFFER_KEY,
    SUMMARY_SEGMENT_FIELDS,
    airport_visits,
    group_offers,
    project_summary,
)
from farewatch.plans.catalog_load import compact_catalog, load_to_catalog
from farewatch.plans.load import append_missing_offers
from farewatch.schemas import snapshot_history
from farewatch.sources.catalog import CatalogTable
from farewatch.sources.price_table import PriceTable
from farewatch.sources.snapshot_store import SnapshotStore
from farewatch.sources.table import MOST_STREAM_WRITES
from farewatch.streaming.job import (
    DailyAggregationJob,
    StreamOrChangeFeedJob,
    StreamJob,
)


class SnapshotMerge(StreamOrChangeFeedJob):
    """Merge landed objects into the history, quarantining those that are not valid snapshots.

    An object that lands again with the same key replaces the earlier version.
    """

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        store = SnapshotStore(self.spark, self.root)
        store.add(batch, run=batch_id + 1)
        store.history.compact_if_crowded()

    def restate(
        self, rows: DataFrame, fetch_dates: Collection[str], batch_id: int
    ) -> None:
        """Process only new and updated objects, since keys are never deleted from a landing area."""
        self.absorb(
            SnapshotStore(self.spark, self.root).unseen(rows, fetch_dates), batch_id
        )

    def result(self) -> DataFrame:
        """Return each key seen with a ``merged`` flag and, if merged, its date and itinerary count."""
        store = SnapshotStore(self.spark, self.root)
        merged = store.history.read().select(
            "object_key",
            F.lit(True).alias("merged"),
            "fetch_date",
            entry_count(itinerary_list("body")).alias("itineraries"),
        )
        quarantined = store.quarantine.read().join(
            store.history.read(), "object_key", "anti"
        )
        unmerged = quarantined.select(
            "object_key", F.lit(False).alias("merged")
        ).distinct()
        return merged.unionByName(unmerged, allowMissingColumns=True)


class OfferSummary(DailyAggregationJob):
    """Maintain the offer summary from streamed history rows. A late snapshot updates its offers."""

    source_schema = snapshot_history(*SUMMARY_SEGMENT_FIELDS)
    keys = OFFER_KEY
    date_column = "fetch_date"

    def contributions(self, batch: DataFrame) -> DataFrame:
        return airport_visits(batch)

    def reopen(self, state: DataFrame) -> DataFrame:
        return state.select(*OFFER_KEY, F.inline("visits"))

    def combine(self, contributions: DataFrame) -> DataFrame:
        return group_offers(contributions)

    def result(self) -> DataFrame:
        return project_summary(self.table().current().filter(F.isnotnull("visits")))


class PriceLoad(StreamJob):
    """Append staged offers to the price table, skipping those already loaded at any earlier time.

    Offers are deduplicated against the table itself, so batch loads may also write to it between
    micro-batches. Rejected offers are written to ``root/rejected_offers``.
    """

    def __init__(self, spark: SparkSession, root: str, table_root: str | None = None):
        super().__init__(spark, root)
        self.table_root = table_root or f"{self.root}/prices"
        PriceTable(spark, self.table_root).create()

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        table = PriceTable(self.spark, self.table_root)
        append_missing_offers(batch, table, f"{self.root}/rejected_offers")
        table.compact_if_crowded()

    def result(self) -> DataFrame:
        return PriceTable(self.spark, self.table_root).read()


class CatalogLoad(StreamJob):
    """Like :class:`PriceLoad`, but for a catalog table that SQL can query while the stream runs.

    A batch appends only missing rows, so replaying it also completes a partial commit that moved only
    some of its files. Every ``compact_every`` batches, partitions with many small files are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: CatalogTable,
        compact_every: int = MOST_STREAM_WRITES,
    ):
        super().__init__(spark, root)
        self.table = table
        self._compact_every = compact_every
        table.ensure_table()

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        load_to_catalog(
            batch, f"{self.root}/rejected_offers", self.table.name, "missing"
        )
        # A micro-batch writes in its own session, leaving this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.table.name)
        if (batch_id + 1) % self._compact_every == 0:
            compact_catalog(self.table, most_files=max(1, self._compact_every // 2))

    def result(self) -> DataFrame:
        return self.table.read()
