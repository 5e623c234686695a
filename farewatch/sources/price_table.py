"""The twelve-column price table, partitioned by fetch date."""

from __future__ import annotations

from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.schemas import PRICES
from farewatch.sources.files import Folder
from farewatch.sources.table import IdTrackingTable, date_filter


class PriceTable(IdTrackingTable):
    """The price table at ``root``. Tracks the highest ID it has ever contained."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, PRICES, "fetch_date")

    @classmethod
    def copy_of(cls, spark: SparkSession, source_path: str, root: str) -> PriceTable:
        """Create a shallow clone of the Parquet table at ``source_path``.

        No data is copied: the new table reads each fetch date from the source files until that
        date is replaced, and never modifies them. The source must not change in the meantime.
        """
        table = cls(spark, root)
        if table.exists:
            raise FileExistsError(f"{root} already holds a price table")
        max_ids_by_date = (
            spark.read.schema(PRICES)
            .parquet(source_path)
            .groupBy("fetch_date")
            .agg(F.max("id").alias("last_id"))
            .select(F.col("fetch_date").cast("string"), "last_id")
            .collect()
        )
        table.create(
            source=Folder(spark, source_path).uri(),
            source_dates=sorted(row.fetch_date for row in max_ids_by_date),
            last_id=max((row.last_id for row in max_ids_by_date), default=0),
        )
        return table

    @property
    def fetch_dates(self) -> set[str]:
        """The fetch dates that have rows, determined from metadata alone."""
        return {*self.folders, *self._source_dates}

    def date_versions(self) -> dict[str, str]:
        versions = super().date_versions()
        return versions | {
            date: f"source {versions.get(date, '')}" for date in self._source_dates
        }

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the given fetch dates."""
        table_df = super().read(dates)
        source_dates = [
            date for date in self._source_dates if dates is None or date in dates
        ]
        if not source_dates:
            return table_df
        source_df = self.spark.read.schema(PRICES).parquet(self.notes["source"])
        return source_df.filter(date_filter("fetch_date", source_dates)).unionByName(
            table_df
        )

    def replace(
        self, rows: DataFrame, periods: Collection[str] | None = None, **notes: Any
    ) -> None:
        """Drop the given fetch dates (all by default) and append ``rows``."""
        retained_dates = (
            []
            if periods is None
            else [d for d in self._source_dates if d not in periods]
        )
        super().replace(rows, periods, source_dates=retained_dates, **notes)

    def _compacted(self, periods: Collection[str]) -> DataFrame:
        return self.read(periods)

    @property
    def _source_dates(self) -> list[str]:
        return self.notes.get("source_dates", [])
