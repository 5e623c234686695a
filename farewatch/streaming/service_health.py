"""Streaming health monitors for the search service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.documents import is_successful_response
from farewatch.functions.times import epoch_seconds, date_of
from farewatch.operators.frames import null_safe_join
from farewatch.schemas import BIGINT, BOOLEAN, TIMESTAMP_NTZ, DATE, INT, struct_of
from farewatch.session import cached
from farewatch.sources.revised_table import MergeOnReadTable
from farewatch.sources.table import Table, distinct_dates
from farewatch.streaming.job import StreamJob
from farewatch.streaming.reply_log import ReplyLog

REPLY_TIMEOUT = "INTERVAL 15 MINUTES"
BURST_GAP_SECONDS = 5 * 60


class UnansweredSearches(StreamJob):
    """Find searches with no successful reply within 15 minutes, from the search and reply streams.

    Both streams are logged without their bodies. A batch re-evaluates only the searches it references
    and reads only its own and adjacent days from the log. A reply may arrive before its search.
    """

    _EVENTS = struct_of(
        search_id=BIGINT,
        at=TIMESTAMP_NTZ,
        reply_id=BIGINT,
        http_status=INT,
        is_good=BOOLEAN,
        day=DATE,
    )
    _VERDICTS = struct_of(
        search_id=BIGINT,
        requested_at=TIMESTAMP_NTZ,
        attempts=BIGINT,
        last_status=INT,
        is_open=BOOLEAN,
        day=DATE,
    )

    def prepare(self, searches: DataFrame, replies: DataFrame) -> DataFrame:
        search_events = searches.select("search_id", F.col("requested_at").alias("at"))
        reply_events = replies.select(
            "search_id",
            F.col("received_at").alias("at"),
            "reply_id",
            "http_status",
            is_successful_response("http_status", "body").alias("is_good"),
        )
        events = search_events.unionByName(reply_events, allowMissingColumns=True)
        return events.withColumn("day", date_of("at"))

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        event_log = Table(
            self.spark, f"{self.root}/events", self._EVENTS, "day", "month"
        )
        with cached(batch.distinct()) as events:
            _append_batch_once(event_log, events, batch_id)
            is_search = F.col("reply_id").isNull()
            searches = (
                event_log.read(_days_around(events, -1, 0))
                .filter(is_search)
                .join(events.select("search_id").distinct(), "search_id", "semi")
                .select("search_id", F.col("at").alias("requested_at"), "day")
                .distinct()
            )
            replies = (
                event_log.read(_days_around(events, -1, 1))
                .filter(~is_search)
                .drop("day")
                .distinct()
            )
            self._verdicts().revise(_evaluate_searches(searches, replies), batch_id)

    def result(self) -> DataFrame:
        return self._verdicts().current().filter("is_open").drop("is_open", "day")

    def _verdicts(self) -> MergeOnReadTable:
        root = f"{self.root}/searches"
        return MergeOnReadTable(self.spark, root, self._VERDICTS, ["search_id"], "day")


def _append_batch_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    if table.notes.get("batch", -1) < batch_id:
        table.append(rows, batch=batch_id)
        table.compact_if_crowded()


def _days_around(events: DataFrame, start_offset: int, end_offset: int) -> list[str]:
    days = F.sequence(F.date_add("day", start_offset), F.date_add("day", end_offset))
    return distinct_dates(events, F.explode(days))


def _evaluate_searches(searches: DataFrame, replies: DataFrame) -> DataFrame:
    deadline = F.col("requested_at") + F.expr(REPLY_TIMEOUT)
    reply_stats = (
        null_safe_join(replies, searches, ["search_id"])
        .filter(F.col("at").between(F.col("requested_at"), deadline))
        .groupBy("search_id")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("http_status", F.struct("at", "reply_id")).alias("last_status"),
            (~F.bool_or("is_good")).alias("is_open"),
        )
    )
    return searches.join(reply_stats, "search_id", "left").fillna(
        {"attempts": 0, "is_open": True}
    )


class FailureBursts(StreamJob):
    """Sessionize failed replies into bursts by HTTP status, with a maximum gap of five minutes.

    Failures in the same five-minute tumbling window (slot) always belong to one burst, so each status
    is pre-aggregated by slot before sessionizing. A task therefore sees at most 288 rows per day,
    even during an outage. A batch increments a burst's failure and distinct search counts, so a
    long-running burst costs no more than a short one. Only bursts merged by a late reply are
    recounted. Bursts are partitioned by end month, and months before the batch are not rewritten.
    """

    _FAILURES = struct_of(
        reply_id=BIGINT,
        search_id=BIGINT,
        received_at=TIMESTAMP_NTZ,
        http_status=INT,
        day=DATE,
    )
    _BURSTS = struct_of(
        http_status=INT,
        burst_start=TIMESTAMP_NTZ,
        burst_end=TIMESTAMP_NTZ,
        failures=BIGINT,
        searches=BIGINT,
        day=DATE,
    )

    def prepare(self, source: DataFrame) -> DataFrame:
        failures = source.filter(~F.col("http_status").eqNullSafe(200))
        return failures.withColumn("day", date_of("received_at")).select(
            *self._FAILURES.names
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        failure_log = ReplyLog(self.spark, f"{self.root}/failures", self._FAILURES)
        if failure_log.has_batch(batch_id):
            return
        with failure_log.first_sight(batch, batch_id) as failures:
            table = self._bursts()
            if table.notes.get("batch", -1) < batch_id and (
                days := _days_around(failures, -1, 0)
            ):
                months = [
                    month
                    for month in table.folders
                    if month >= min(table.periods_of(days))
                ]
                with cached(
                    _merge_bursts(failures, table.read_periods(months))
                ) as bursts:
                    with_counts = _with_search_counts(bursts, failures, failure_log)
                    updated_bursts = with_counts.withColumn("day", date_of("burst_end"))
                    table.replace(updated_bursts, months, batch=batch_id)

    def result(self) -> DataFrame:
        return self._bursts().read().drop("day")

    def _bursts(self) -> Table:
        return Table(self.spark, f"{self.root}/bursts", self._BURSTS, "day", "month")


def _time_slot(timestamp_column: str) -> Column:
    return F.floor(epoch_seconds(timestamp_column) / BURST_GAP_SECONDS).alias("slot")


def _merge_bursts(failures: DataFrame, existing_bursts: DataFrame) -> DataFrame:
    """Merge existing bursts and slots of new failures that are at most ``BURST_GAP_SECONDS`` apart.

    In the output, the ``failures`` count is final, while ``searches`` is only the sum over the
    existing bursts that were merged in. ``parts`` is the number of those bursts.
    """
    slots = failures.groupBy("http_status", _time_slot("received_at")).agg(
        F.min("received_at").alias("burst_start"),
        F.max("received_at").alias("burst_end"),
        F.count("*").alias("failures"),
    )
    status_window = Window.partitionBy("http_status").orderBy(
        "burst_start", "burst_end"
    )
    max_previous_end = F.max("burst_end").over(
        status_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("burst_start") > max_previous_end + F.expr(
        f"INTERVAL {BURST_GAP_SECONDS} SECONDS"
    )
    return (
        slots.unionByName(existing_bursts, allowMissingColumns=True)
        .withColumn("is_apart", is_new_burst)
        .withColumn("burst", F.count_if("is_apart").over(status_window))
        .groupBy("http_status", "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("failures").alias("failures"),
            F.sum("searches").alias("searches"),
            F.count("searches").alias("parts"),
            (F.count("slot") > 0).alias("has_grown"),
        )
        .drop("burst")
    )


def _with_search_counts(
    bursts: DataFrame, failures: DataFrame, failure_log: ReplyLog
) -> DataFrame:
    """Update each burst's distinct search count from the new ``failures`` and the logged ones."""
    burst_key = ["http_status", "burst_start"]
    days = F.explode(F.sequence(date_of("burst_start"), date_of("burst_end")))
    extended = bursts.filter("has_grown AND parts = 1")
    merged = bursts.filter("parts > 1")
    logged_failures = failure_log.of_searches(failures, distinct_dates(extended, days))
    burst_searches = (
        _match_failures_to_bursts(
            failures, bursts.filter("has_grown"), is_counted=False
        )
        .union(_match_failures_to_bursts(logged_failures, extended, is_counted=True))
        .union(
            _match_failures_to_bursts(
                failure_log.read(distinct_dates(merged, days)), merged, is_counted=False
            )
        )
    )
    increments = (
        burst_searches.groupBy(*burst_key, "search_id")
        .agg(F.bool_or("is_counted").alias("is_counted"))
        .groupBy(*burst_key)
        .agg(F.count_if(~F.col("is_counted")).alias("added"))
    )
    search_count = F.expr("if(parts = 1, searches, 0) + coalesce(added, 0)").alias(
        "searches"
    )
    return null_safe_join(bursts, increments, burst_key, "left").select(
        *burst_key, "burst_end", "failures", search_count
    )


def _match_failures_to_bursts(
    failures: DataFrame, bursts: DataFrame, is_counted: bool
) -> DataFrame:
    """Join failures to bursts on status and slot. Bursts with the same status never share a slot."""
    burst_slot = F.explode(
        F.sequence(_time_slot("burst_start"), _time_slot("burst_end"))
    ).alias("slot")
    slots = bursts.select("http_status", "burst_start", burst_slot)
    matched = null_safe_join(
        failures.select("*", _time_slot("received_at")), slots, ["http_status", "slot"]
    )
    counted_flag = F.lit(is_counted).alias("is_counted")
    return matched.select("http_status", "burst_start", "search_id", counted_flag)
