"""Base classes for streaming jobs: startup, checkpoint recovery and incremental table updates."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from farewatch.operators.frames import null_safe_join
from farewatch.session import cached, empty_dataframe
from farewatch.sources.changes import SourceTable, stream_changed_dates
from farewatch.sources.revised_table import MergeOnReadTable
from farewatch.sources.table import Table, distinct_dates, date_filter


class ResumableJob(ABC):
    """A streaming job that stores its checkpoint and tables under the directory ``root``.

    When restarted with the same directory, it resumes from the checkpoint. Spark then replays the
    in-flight batch, so batch processing must be idempotent.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def _start(
        self, stream: DataFrame, batch_fn: Callable, interval: str | None = None
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(batch_fn)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )


class StreamJob(ResumableJob):
    """A job that processes rows in micro-batches as they arrive."""

    def start(self, *sources: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger a batch every ``interval`` (e.g. ``"1 minute"``), or if unset run until caught up."""
        return self._start(self.prepare(*sources), self.absorb, interval)

    def catch_up(self, *sources: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*sources).awaitTermination()
        return self.result()

    def prepare(self, source: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to ``absorb``."""
        return source

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""


class ChangeFeedJob(ResumableJob):
    """A job that consumes the change feed of a table whose fetch dates other jobs append and correct."""

    def follow(self, table: SourceTable) -> DataFrame:
        """Process the fetch dates that changed since the last call, and return the result."""

        def process_batch(changes: DataFrame, batch_id: int) -> None:
            if fetch_dates := distinct_dates(changes, "fetch_date"):
                self.restate(table.read(fetch_dates), fetch_dates, batch_id)

        self._start(
            stream_changed_dates(table, f"{self.root}/notices"), process_batch
        ).awaitTermination()
        return self.result()

    @abstractmethod
    def restate(
        self, rows: DataFrame, fetch_dates: Collection[str], batch_id: int
    ) -> None:
        """Replace all earlier input for ``fetch_dates`` with ``rows``."""


class StreamOrChangeFeedJob(StreamJob, ChangeFeedJob):
    """A job that can consume either a stream of rows or a table's change feed."""


class IncrementalAggregationJob(StreamJob):
    """A streaming aggregation that incrementally updates one state row per key.

    A batch scans only the stored dates it affects, and shuffles and writes only its own keys.
    The state is a regular table, so Spark can join and aggregate it despite key skew.
    """

    source_schema: StructType
    keys: Sequence[str]
    date_column: str

    @abstractmethod
    def contributions(self, batch: DataFrame) -> DataFrame:
        """Map a batch's rows to their contributions to each key's aggregate."""

    @abstractmethod
    def reopen(self, state: DataFrame) -> DataFrame:
        """Convert stored state rows back into contributions."""

    @abstractmethod
    def combine(self, contributions: DataFrame) -> DataFrame:
        """Aggregate contributions into one state row per key."""

    def table(self) -> MergeOnReadTable:
        """Return the state table."""
        schema = self.combine(
            self.contributions(empty_dataframe(self.spark, self.source_schema))
        ).schema
        return MergeOnReadTable(
            self.spark, f"{self.root}/table", schema, self.keys, self.date_column
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        table = self.table()
        if table.has_batch(batch_id):
            return
        if not table.folders:
            table.revise(self.combine(self.contributions(batch)), batch_id)
            return
        with cached(self.contributions(batch)) as incoming:
            existing = self.reopen(table.current_of(incoming))
            table.revise(self.combine(incoming.unionByName(existing)), batch_id)


class DailyAggregationJob(IncrementalAggregationJob, StreamOrChangeFeedJob):
    """An aggregation whose contributions retain their ``fetch_date``, so a date can be retracted.

    A key with no remaining contributions gets a tombstone row of nulls, which results exclude.
    """

    @staticmethod
    def fetch_span() -> list[Column]:
        """Return min/max fetch date aggregates, which ``combine`` must add if a key spans dates."""
        return [
            F.min("fetch_date").alias("first_fetch"),
            F.max("fetch_date").alias("last_fetch"),
        ]

    def restate(
        self, rows: DataFrame, fetch_dates: Collection[str], batch_id: int
    ) -> None:
        """Recompute only the keys affected by ``fetch_dates``.

        Parquet min/max statistics on the fetch date range let the scan skip flights that were not
        tracked on those dates. For a date later than all stored ones, the entire state is skipped.
        """
        table = self.table()
        if table.has_batch(batch_id) or not table.folders:
            self.absorb(rows, batch_id)
            return
        keys = list(dict.fromkeys([*self.keys, self.date_column]))
        is_retracted = date_filter("fetch_date", fetch_dates)
        retracted = self.reopen(self._watched_on(table, fetch_dates)).filter(
            is_retracted
        )
        with (
            cached(self.contributions(rows)) as incoming,
            cached(
                incoming.select(*keys).union(retracted.select(*keys)).distinct()
            ) as affected_keys,
        ):
            retained = self.reopen(table.current_of(affected_keys)).filter(
                ~is_retracted
            )
            recomputed = self.combine(incoming.unionByName(retained))
            table.revise(
                null_safe_join(affected_keys, recomputed, keys, "left"), batch_id
            )

    def _watched_on(self, table: Table, fetch_dates: Collection[str]) -> DataFrame:
        """Return the state rows that may include contributions from ``fetch_dates``."""
        if "fetch_date" in table.schema.names:
            return table.read().filter(date_filter("fetch_date", fetch_dates))
        min_date, max_date = (
            F.lit(fn(fetch_dates, default=None)).cast("date") for fn in (min, max)
        )
        return table.read().filter(
            (F.col("last_fetch") >= min_date) & (F.col("first_fetch") <= max_date)
        )
