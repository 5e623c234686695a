"""Reports materialized as catalog tables and synced with the price table, for dashboards and SQL."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from farewatch.reports.shopping import best_tradeoff_offers, cheapest_destinations
from farewatch.reports.trends import daily_lowest_fares
from farewatch.schemas import PRICES
from farewatch.session import materialize, empty_dataframe
from farewatch.sources.catalog import DatePartitionedTable
from farewatch.streaming.job import ChangeFeedJob

Report = Callable[[DataFrame], DataFrame]

DAILY_REPORTS: dict[str, Report] = {
    "daily_lowest_fares": daily_lowest_fares,
    "cheapest_destinations": cheapest_destinations,
    "best_tradeoff_offers": best_tradeoff_offers,
}


class DailyReport(ChangeFeedJob):
    """Materialize a price ``report`` as the catalog table ``name``, stored under ``root``.

    Each report row must have a ``fetch_date`` and depend only on that date's prices. A load or
    correction then recomputes only the affected dates and overwrites their partitions. This also
    works for medians and rankings, which do not support retraction, and makes replaying a batch
    after a restart idempotent.
    """

    def __init__(self, spark: SparkSession, root: str, report: Report, name: str):
        super().__init__(spark, root)
        schema = report(empty_dataframe(spark, PRICES)).schema
        if "fetch_date" not in schema.names:
            raise ValueError("A daily report must have the column fetch_date.")
        self._report = report
        self.table = DatePartitionedTable(spark, name, schema, f"{self.root}/table")
        self.table.ensure_table()

    def restate(
        self, rows: DataFrame, fetch_dates: Collection[str], batch_id: int
    ) -> None:
        self.table.replace(materialize(self._report(rows), "daily-report"), fetch_dates)

    def result(self) -> DataFrame:
        return self.table.read()
