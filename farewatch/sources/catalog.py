"""Price and report tables registered in the Spark catalog and queryable by name in SQL."""

from __future__ import annotations

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewatch.operators.frames import checksum
from farewatch.schemas import BIGINT, PRICES, TEXT, struct_of
from farewatch.session import new_shared_path, empty_dataframe, setting, store
from farewatch.sources.database import DEFAULT_TABLE
from farewatch.sources.files import Folder
from farewatch.sources.journal import CommitLog
from farewatch.sources.table import distinct_dates, date_filter

_TABLE_NAME = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
_FILE_DATE_PATTERN = r"/fetch_date=(\d{4}-\d\d-\d\d)/[^/]+\z"
_FILE_LISTING_SCHEMA = struct_of(
    fetch_date=TEXT, path=TEXT, size_bytes=BIGINT, modified_micros=BIGINT
)


class DatePartitionedTable:
    """A Parquet catalog table with the given ``name`` and ``schema``, partitioned by fetch date.

    Data is stored at ``location``, which defaults to a folder under the database's directory. The
    files hold all table state, so no persistent metastore is needed: a later session recovers the
    rows by recreating the table. Concurrent writers are not supported.

    Spark commits a write only after all tasks finish, so executor loss leaves no partial output.
    The commit itself moves files one at a time, so a job killed mid-commit must be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        schema: StructType,
        location: str | None = None,
    ):
        if not _TABLE_NAME.fullmatch(name):
            raise ValueError(f"Not a plain table name: {name!r}")
        self.spark = spark
        self.name = name
        self.schema = schema.toNullable()
        self._location = location

    def ensure_table(self) -> None:
        """Create the table if missing. Raise if its schema, partitioning or location differs."""
        if not self.spark.catalog.tableExists(self.name):
            folder = Folder(self.spark, self._location or self._default_location())
            location = re.sub(r"['\\]", r"\\\g<0>", folder.uri())
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema.toDDL()}) USING parquet"
                f" PARTITIONED BY (fetch_date) LOCATION '{location}'"
            )
            if folder.names():
                self.spark.catalog.recoverPartitions(self.name)
        elif (
            self._location and Folder(self.spark, self._location).uri() != self.location
        ):
            raise ValueError(
                f"{self.name} lies at {self.location}, not at {self._location}."
            )
        columns = self.spark.catalog.listColumns(self.name)
        actual = {
            (column.name, column.dataType, column.isPartition) for column in columns
        }
        expected = {
            (f.name, f.dataType.simpleString(), f.name == "fetch_date")
            for f in self.schema
        }
        if actual != expected:
            raise ValueError(
                f"{self.name} has other columns, or is not partitioned by fetch_date."
            )

    @property
    def location(self) -> str:
        """The table location registered in the catalog."""
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        [path] = [row.data_type for row in table_info if row.col_name == "Location"]
        return Folder(self.spark, path).uri()

    @property
    def fetch_dates(self) -> set[str]:
        """The fetch dates of all partitions, including emptied ones, read from metadata only."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {row.partition.removeprefix("fetch_date=") for row in partitions}

    def files(self) -> DataFrame:
        """List each data file's fetch date, path, size and modification time without opening it."""
        location = self.location
        if not Folder(self.spark, location).last_name("fetch_date=*"):
            return empty_dataframe(self.spark, _FILE_LISTING_SCHEMA)
        listing = self.spark.read.load(location, "binaryFile", recursiveFileLookup=True)
        fetch_date = F.regexp_extract("path", _FILE_DATE_PATTERN, 1)
        files = listing.select(
            fetch_date, "path", "length", F.unix_micros("modificationTime")
        )
        return files.toDF(*_FILE_LISTING_SCHEMA.names).filter(F.col("fetch_date") != "")

    def date_versions(self) -> dict[str, str]:
        """Return a version per fetch date that changes whenever any writer changes its files.

        Also refreshes the table so that writes from other sessions become visible.
        """
        self.ensure_table()
        files = self.files()
        versions = dict(
            files.groupBy("fetch_date").agg(checksum(files).cast("string")).collect()
        )
        if versions.keys() - self.fetch_dates:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)
        return versions

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally pruning to the partitions for the given fetch dates."""
        rows = self.spark.sql(f"SELECT {', '.join(self.schema.names)} FROM {self.name}")
        return rows if dates is None else rows.filter(date_filter("fetch_date", dates))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._insert(rows, overwrite=False)

    def replace(self, rows: DataFrame, dates: Collection[str] = ()) -> None:
        """Overwrite the partitions present in ``rows`` and truncate any others in ``dates``."""
        dates_to_clear = (
            set(dates) - set(distinct_dates(rows, "fetch_date")) if dates else ()
        )
        with setting(self.spark, _OVERWRITE_MODE, "dynamic"):
            self._insert(rows, overwrite=True)
        nulls = ", ".join(["NULL"] * (len(self.schema) - 1))
        for day in map(date.fromisoformat, dates_to_clear):
            partition = f"{self.name} PARTITION (fetch_date = DATE '{day}')"
            self.spark.sql(f"INSERT OVERWRITE {partition} SELECT {nulls} WHERE false")

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        aligned_rows = rows.select(*self.spark.table(self.name).columns)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        aligned_rows.hint("rebalance", "fetch_date").write.insertInto(
            self.name, overwrite
        )

    def _default_location(self) -> str:
        database, _, table = self.name.rpartition(".")
        catalog = self.spark.catalog
        uri = catalog.getDatabase(database or catalog.currentDatabase()).locationUri
        return f"{uri.rstrip('/')}/{table.lower()}"


class CatalogTable(DatePartitionedTable):
    """The twelve-column price table.

    Load metadata is kept in a commit log inside the table's folder, under a name that Spark's
    readers ignore. Without a metastore, table properties would not persist across sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str = DEFAULT_TABLE,
        location: str | None = None,
    ):
        super().__init__(spark, name, PRICES, location)

    def open_for_writing(self) -> None:
        """Create the table if missing and complete any interrupted :meth:`rewrite`."""
        self.ensure_table()
        self._finish_rewrite(self._notes())

    @property
    def last_id(self) -> int:
        """The highest ID, including rows inserted by other writers; 0 before the first insert.

        The value is saved as a high-water mark, so the next call can skip older files using
        Parquet statistics, and IDs of deleted rows are not reused in this or any later session.
        """
        commit_log = self._notes()
        high_water_mark = commit_log.entry.get("last_id", 0)
        [new_max_id] = (
            self.read().filter(F.col("id") > high_water_mark).agg(F.max("id")).first()
        )
        if new_max_id is not None:
            commit_log.write({**commit_log.entry, "last_id": new_max_id})
        return new_max_id or high_water_mark

    def rewrite(self, rows: DataFrame, dates: Collection[str]) -> None:
        """Overwrite the partitions for ``dates`` with ``rows`` derived from this same table.

        Spark deletes a partition's old files before moving in the new ones, so a job killed in
        between could not recompute the rows. They are therefore staged in the shared folder first,
        which lets the next writer complete the rewrite.
        """
        if not dates:
            return
        path = new_shared_path(self.spark, "rewritten-dates")
        commit_log = self._notes()
        store(rows.select(*PRICES.names), path)
        commit_log.write(
            {**commit_log.entry, "rewrite": {"rows": path, "dates": sorted(dates)}}
        )
        self._finish_rewrite(commit_log)

    def _finish_rewrite(self, commit_log: CommitLog) -> None:
        if pending := commit_log.entry.get("rewrite"):
            self.replace(
                self.spark.read.schema(PRICES).parquet(pending["rows"]),
                pending["dates"],
            )
            commit_log.write({**commit_log.entry, "rewrite": None})

    def _notes(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/_notes")
