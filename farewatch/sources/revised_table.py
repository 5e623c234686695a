"""A keyed merge-on-read table that a stream upserts into by appending new row versions."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farewatch.operators.frames import aggregate_sorted, null_safe_join
from farewatch.schemas import BIGINT
from farewatch.sources.table import Table, distinct_dates


class MergeOnReadTable(Table):
    """A table with one current row per key. A key's ``date_column`` value must never change."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        date_column: str,
    ):
        storage_schema = StructType([*schema, StructField("batch", BIGINT)])
        super().__init__(spark, root, storage_schema, date_column, "month")
        self._keys = list(dict.fromkeys([*keys, date_column]))
        self._columns = schema.names

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch has already been committed."""
        return self.notes.get("batch", -1) >= batch_id

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._compacted(self.folders).select(*self._columns)

    def current_of(self, df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``df``, which should be cached or materialized.

        Only the dates in ``df`` are read, and other keys are filtered out before the shuffle.
        """
        versions_df = self.read(distinct_dates(df, self.date_column))
        matched_df = null_safe_join(
            versions_df, df.select(*self._keys).distinct(), self._keys, "semi"
        )
        return self._newest(matched_df).select(*self._columns)

    def revise(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have one row per key. Idempotent per ``batch_id``."""
        if self.has_batch(batch_id):
            return
        versions_df = df.select(
            *self._columns, F.lit(batch_id).cast("bigint").alias("batch")
        )
        self.append(versions_df, batch=batch_id)
        self.compact_if_crowded()

    def _compacted(self, periods: Collection[str]) -> DataFrame:
        """Read the given months, keeping only the latest version of each key."""
        # A month with a single write has no duplicate keys, so it needs no shuffle.
        updated_months = {
            month for month in periods if len(self.folders.get(month, [])) > 1
        }
        df = self.read_periods(set(periods) - updated_months)
        return (
            df.unionByName(self._newest(self.read_periods(updated_months)))
            if updated_months
            else df
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self._keys]
        latest = F.max_by(F.struct(*value_columns), "batch").alias("newest")
        return aggregate_sorted(versions_df, self._keys, latest).select(
            *self._keys, "newest.*"
        )
