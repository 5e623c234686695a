"""Parquet tables with atomic commits.

Spark's built-in append and overwrite expose partial data if a job fails while committing. Instead,
each write goes to a new folder, ``data/<write>/period=<date>/``, and becomes visible only when a
commit log entry lists the table's current folders. Nothing is overwritten or deleted, so a failed
job leaves the table unchanged and a reader keeps seeing the version it opened.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Collection
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewatch.session import empty_dataframe
from farewatch.sources.files import Folder
from farewatch.sources.journal import CommitLog

# Streaming jobs compact a partition once it consists of more than this many writes.
MOST_STREAM_WRITES = 24

_COMMIT_LOG_FOLDER = "_versions"
_PERIOD_PREFIX = "period="


def distinct_dates(df: DataFrame, date_column: Column | str) -> list[str]:
    """Collect the distinct non-null dates as ``yyyy-MM-dd``. Low cardinality makes this safe."""
    dates_df = (
        df.select(date_column)
        .toDF("date")
        .distinct()
        .dropna()
        .select(F.col("date").cast("string"))
    )
    return sorted(row.date for row in dates_df.collect())


def date_filter(date_column: str, dates: Collection[str]) -> Column:
    """Build a predicate for the given dates that Spark can push down to Parquet."""
    literals = ", ".join(f"DATE '{date}'" for date in sorted(dates))
    return F.expr(f"`{date_column}` IN ({literals})") if dates else F.lit(False)


class Table:
    """A table stored under ``root``, partitioned by the day or month of ``date_column``.

    Supports one writer at a time; a concurrent writer fails with ``ConcurrentWriteError``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        date_column: str,
        granularity: Literal["day", "month"] = "day",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.date_column = date_column
        self._by_month = granularity == "month"
        self._journal = CommitLog(spark, f"{self.root}/{_COMMIT_LOG_FOLDER}")
        self._last_write: tuple[list[str], StructType] = ([], schema)

    @property
    def exists(self) -> bool:
        """Whether the table has been created or written to."""
        return self._journal.number > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata that writers committed atomically with their rows."""
        return self._journal.entry.get("notes", {})

    @property
    def folders(self) -> dict[str, list[str]]:
        """The data folders of each partition, keyed by the first day of its period."""
        return self._journal.entry.get("folders", {})

    def date_versions(self) -> dict[str, str]:
        """Return a hash per date that changes on every write to that date. For daily tables."""
        hashes = defaultdict(hashlib.sha256)
        for period, folders in sorted(self.folders.items()):
            hashes[period[: len("yyyy-MM-dd")]].update(" ".join(folders).encode())
        return {date: hasher.hexdigest()[:16] for date, hasher in hashes.items()}

    def create(self, **notes: Any) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self._journal.write({"folders": {}, "notes": notes})

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``dates`` with partition pruning."""
        if dates is None:
            return self.read_periods(self.folders)
        return self.read_periods(self.periods_of(dates)).filter(
            date_filter(self.date_column, dates)
        )

    def periods_of(self, dates: Collection[str]) -> set[str]:
        """Return the partitions that the given dates belong to."""
        return {date[:-2] + "01" if self._by_month else date for date in dates}

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read all rows in the given partitions."""
        folders = [
            folder for period in periods for folder in self.folders.get(period, [])
        ]
        return self._scan(folders, self.schema)

    def read_last_write(self) -> DataFrame:
        """Read the rows last written by this instance, including columns outside the schema."""
        return self._scan(*self._last_write)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table."""
        self.replace(rows, periods=(), **notes)

    def replace(
        self, rows: DataFrame, periods: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Atomically drop the given partitions (all by default) and append ``rows``."""
        self._commit(self._write(rows), rows.schema, periods, notes)

    def compact(self, max_writes: int = 1) -> list[str]:
        """Compact the partitions with more than ``max_writes`` writes and return their names.

        This merges the small files left by frequent appends without changing the data.
        """
        fragmented = sorted(
            name for name, writes in self.folders.items() if len(writes) > max_writes
        )
        if fragmented:
            self.replace(self._compacted(fragmented), fragmented)
        return fragmented

    def compact_if_crowded(self) -> None:
        """Run :meth:`compact` with a threshold suited to a stream that reads every micro-batch."""
        self.compact(MOST_STREAM_WRITES)

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by replaced partitions and aborted writes.

        They are safe to delete when no job is writing and readers of older versions have finished.
        """
        referenced = {folder for folders in self.folders.values() for folder in folders}
        all_folders = (
            f"data/{write_id}/{name}"
            for write_id in Folder(self.spark, f"{self.root}/data").names()
            for name in Folder(self.spark, f"{self.root}/data/{write_id}").names()
            if name != "_SUCCESS"
        )
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def _compacted(self, periods: Collection[str]) -> DataFrame:
        return self.read_periods(periods)

    def _commit(
        self,
        new_folders: dict[str, str],
        schema: StructType,
        dropped_periods: Collection[str] | None,
        notes: dict[str, Any],
    ) -> None:
        folders = {
            period: list(names)
            for period, names in self.folders.items()
            if dropped_periods is not None and period not in dropped_periods
        }
        for period, folder in new_folders.items():
            folders.setdefault(period, []).append(folder)
        self._journal.write({"folders": folders, "notes": {**self.notes, **notes}})
        self._last_write = (list(new_folders.values()), schema)

    def _period(self) -> Column:
        return (
            F.trunc(self.date_column, "month")
            if self._by_month
            else F.col(self.date_column)
        )

    def _write(self, rows: DataFrame) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        (
            rows.withColumn("period", self._period())
            .hint("rebalance", "period")
            .sortWithinPartitions("period", self.date_column)
            .write.partitionBy("period")
            .parquet(f"{self.root}/{folder}")
        )
        return {
            name.removeprefix(_PERIOD_PREFIX): f"{folder}/{name}"
            for name in Folder(self.spark, f"{self.root}/{folder}").names()
            if name.startswith(_PERIOD_PREFIX)
        }

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)


class IdTrackingTable(Table):
    """A table that tracks the high-water mark of its ``id_column``."""

    id_column = "id"

    @property
    def last_id(self) -> int:
        """The highest ID the table has ever contained, or 0 if none."""
        return self.notes.get("last_id", 0)

    def replace(
        self, rows: DataFrame, periods: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Drop the given partitions (all by default), append ``rows`` and update ``last_id``."""
        observation = Observation()
        new_folders = self._write(
            rows.observe(observation, F.max(self.id_column).alias("last_id"))
        )
        last_id = (
            max(self.last_id, observation.get["last_id"])
            if new_folders
            else self.last_id
        )
        self._commit(new_folders, rows.schema, periods, {**notes, "last_id": last_id})
