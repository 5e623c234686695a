"""Deduplicate streamed replies using a table instead of Spark's state store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewatch.session import cached
from farewatch.sources.table import Table, distinct_dates


class ReplyLog(Table):
    """A log with one row per processed reply, including its ``reply_id`` and ``day`` received."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        super().__init__(spark, root, schema, "day", "month")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch has been fully processed."""
        return self.notes.get("batch", -1) >= batch_id

    @contextmanager
    def first_sight(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the new, deduplicated replies in ``batch`` and log them when the block completes.

        A batch replayed after a failure inside the block therefore yields the same replies.
        Duplicates are identical in every column, so partial aggregation drops them before the
        shuffle, and only the batch's own days need to be checked for earlier copies.
        """
        with cached(batch.distinct()) as replies:
            logged_ids = self.read(distinct_dates(replies, "day")).select("reply_id")
            duplicate_ids = logged_ids.join(
                replies.select("reply_id"), "reply_id", "semi"
            )
            with cached(replies.join(duplicate_ids, "reply_id", "anti")) as new_replies:
                yield new_replies
                self.append(new_replies.select(*self.schema.names), batch=batch_id)
        self.compact_if_crowded()

    def of_searches(self, replies: DataFrame, days: list[str]) -> DataFrame:
        """Return the rows logged on ``days`` whose ``search_id`` appears in ``replies``."""
        min_id, max_id = replies.agg(F.min("search_id"), F.max("search_id")).first()
        # Search IDs increase over time, so this range filter lets the scan skip older files.
        candidates = self.read(days).filter(
            F.col("search_id").between(F.lit(min_id), F.lit(max_id))
        )
        return candidates.join(replies.select("search_id"), "search_id", "semi")
