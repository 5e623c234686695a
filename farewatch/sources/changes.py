"""A change feed that tells streaming jobs which fetch dates of a table to reprocess.

Jobs update the landing area, the history and the price table in place, so a stream of new rows
could not tell which rows they replace. Instead, a stream consumes *change events* that list fetch
dates, and reads those dates from the table itself. No rows are copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from farewatch.sources.catalog import DatePartitionedTable
from farewatch.sources.journal import CommitLog
from farewatch.sources.table import Table

# By default, Spark ignores files more than a week older than the newest file it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

SourceTable = Table | DatePartitionedTable


def stream_changed_dates(table: SourceTable, folder: str) -> DataFrame:
    """Log any changes since the last event in ``folder`` and return a stream of all change events.

    The stream emits a ``fetch_date`` for every date that was added, modified or emptied. Only
    dates whose files changed are read, and those rewritten with identical data are skipped.
    """
    change_log = CommitLog(table.spark, folder)
    old_versions, old_sums = (
        change_log.entry.get(name, {}) for name in ("versions", "checksums")
    )
    versions = table.date_versions()
    if versions != old_versions or not change_log.number:
        rewritten_dates = {date for date, _ in versions.items() - old_versions.items()}
        sums = {date: old_sums.get(date) for date in versions.keys() - rewritten_dates}
        sums |= _checksums(table.read(rewritten_dates))
        changed = sorted(
            date for date in old_sums | sums if old_sums.get(date) != sums.get(date)
        )
        change_log.write({"changed": changed, "versions": versions, "checksums": sums})
    reader = table.spark.readStream.schema("changed array<string>").options(
        **NO_FILE_AGE_LIMIT
    )
    return reader.json(folder).select(F.explode("changed").alias("fetch_date"))


def _checksums(df: DataFrame) -> dict[str, str]:
    """Compute a checksum of all values for each fetch date, independent of row order."""
    row_hash = F.xxhash64(
        *[expr for field in df.schema for expr in _hash_inputs(field)]
    )
    sums = df.groupBy("fetch_date").agg(
        F.sum(row_hash.cast("decimal(28, 0)")).alias("sum")
    )
    return dict(
        sums.select([F.col(name).cast("string") for name in sums.columns]).collect()
    )


def _hash_inputs(field: StructField) -> list[Column]:
    """Return the expressions to hash for ``field``.

    Spark's hash functions skip nulls, so a null flag is included. Only nested values need to be
    serialized to JSON.
    """
    value = F.col(field.name)
    is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
    return [value.isNull(), F.to_json(value) if is_nested else value]
