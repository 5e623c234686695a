"""An incrementally loaded snapshot history, with a quarantine table for rejected objects."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewatch.functions.keys import key_fetch_date
from farewatch.functions.times import date_of
from farewatch.operators.snapshots import inspect_objects
from farewatch.schemas import BIGINT, TIMESTAMP_NTZ, DATE, TEXT, struct_of
from farewatch.session import cached, materialize, materialize_with_metrics
from farewatch.sources.table import Table, distinct_dates

HISTORY_SCHEMA = struct_of(
    object_key=TEXT, modified_at=TIMESTAMP_NTZ, fetch_date=DATE, body=TEXT, run=BIGINT
)
QUARANTINE_SCHEMA = struct_of(
    object_key=TEXT, modified_at=TIMESTAMP_NTZ, landed_on=DATE, reason=TEXT, body=TEXT
)
_VERSION_KEY = ["object_key", "modified_at"]
_SEEN_VERSION_KEY = ["seen_key", "seen_at"]


class SnapshotStore:
    """The ``history`` and ``quarantine`` tables under ``root``. Both store bodies unmodified.

    The history holds each key's latest object if it is a valid snapshot, regardless of arrival
    order. The quarantine records every object ever rejected. An object with a null body, because
    its file could not be read, supersedes nothing and does not count as seen.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.history = Table(spark, f"{root}/history", HISTORY_SCHEMA, "fetch_date")
        self.quarantine = Table(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA, "landed_on", "month"
        )

    @property
    def last_run(self) -> int:
        """The number of the last run that wrote to either table; 0 before the first."""
        return max(
            table.notes.get("run", 0) for table in (self.history, self.quarantine)
        )

    def unseen(
        self, objects_df: DataFrame, fetch_dates: Collection[str] | None = None
    ) -> DataFrame:
        """Return the objects that are newer than every seen version of their key.

        Pass their ``fetch_dates``, if known, to read only those history partitions. The ``body``
        column is optional: for a file listing without it, the new rows are fully materialized
        along with the versions they supersede.
        """
        if not self.last_run:
            return objects_df
        seen_df = self._seen(fetch_dates).toDF(*_SEEN_VERSION_KEY)
        if "body" not in objects_df.columns:
            return materialize(_filter_new_versions(objects_df, seen_df), "new-files")
        is_stale = F.expr("object_key = seen_key AND modified_at <= seen_at")
        new_keys_df, metrics = materialize_with_metrics(
            objects_df.select(*_VERSION_KEY).join(seen_df, is_stale, "anti"),
            "new-keys",
            earliest=F.min("modified_at").cast("string"),
        )
        # The timestamp filter lets the scan skip files that contain only older objects.
        earliest = F.lit(metrics.get("earliest")).cast("timestamp_ntz")
        return objects_df.filter(F.col("modified_at") >= earliest).join(
            new_keys_df, _VERSION_KEY, "semi"
        )

    def add(
        self, objects_df: DataFrame, run: int, listing_df: DataFrame | None = None
    ) -> None:
        """Merge valid snapshots into the history and append the rest to the quarantine.

        Writes to each table are idempotent per ``run``, so an interrupted run can be retried with
        the same number. If the objects were read from a listing that :meth:`unseen` just returned,
        pass it as ``listing_df`` to avoid looking up their keys in both tables again.
        """
        with cached(inspect_objects(objects_df)) as inspected_df:
            if self.history.notes.get("run", 0) < run:
                self._merge(inspected_df.filter(F.isnotnull("body")), run, listing_df)
            if self.quarantine.notes.get("run", 0) < run:
                rejected_df = inspected_df.filter(F.isnotnull("fault")).withColumns(
                    {"landed_on": date_of("modified_at"), "reason": F.col("fault")}
                )
                self.quarantine.append(
                    rejected_df.select(*QUARANTINE_SCHEMA.names), run=run
                )

    def _merge(
        self, inspected_df: DataFrame, run: int, listing_df: DataFrame | None
    ) -> None:
        """Upsert into the history, rewriting only the fetch dates that have duplicate keys."""
        valid_df = inspected_df.filter(F.isnull("fault"))
        df = valid_df.withColumn("run", F.lit(run).cast("bigint")).select(
            *HISTORY_SCHEMA.names
        )
        with cached(self._contested(inspected_df, listing_df)) as latest_df:
            dates = distinct_dates(latest_df, key_fetch_date("object_key"))
            if dates:
                df = df.unionByName(self.history.read(dates))
                deduplicated_df = (
                    df.join(latest_df, _VERSION_KEY, "semi")
                    .groupBy(*_VERSION_KEY, "fetch_date")
                    .agg(F.min(F.struct("run", "body")).alias("first"))
                    .select(*_VERSION_KEY, "fetch_date", "first.*")
                )
                df = df.join(latest_df, "object_key", "anti").unionByName(
                    deduplicated_df
                )
            self.history.replace(df, dates, run=run)

    def _contested(
        self, inspected_df: DataFrame, listing_df: DataFrame | None
    ) -> DataFrame:
        """Return the latest version of each incoming key duplicated within or across runs."""
        versions_df = inspected_df.select(*_VERSION_KEY)
        if self.last_run:
            if listing_df is None:
                seen_df = self._seen(distinct_dates(inspected_df, "fetch_date"))
            else:
                seen_df = listing_df.select(*_SEEN_VERSION_KEY).toDF(*_VERSION_KEY)
            versions_df = versions_df.unionByName(
                seen_df.join(versions_df, "object_key", "semi")
            )
        return (
            versions_df.groupBy("object_key")
            .agg(
                F.max("modified_at").alias("modified_at"),
                F.count("*").alias("versions"),
            )
            .filter("versions > 1")
            .select(*_VERSION_KEY)
        )

    def _seen(self, fetch_dates: Collection[str] | None = None) -> DataFrame:
        rejected_df = self.quarantine.read().filter(F.isnotnull("body"))
        return (
            self.history.read(fetch_dates)
            .select(*_VERSION_KEY)
            .union(rejected_df.select(*_VERSION_KEY))
        )


def _filter_new_versions(listing_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return rows newer than their key's last seen version, joined with that version if any."""
    # Unlike an aggregation, this window shares its sort with the join.
    is_last = (
        F.lead("seen_key")
        .over(Window.partitionBy("seen_key").orderBy("seen_at"))
        .isNull()
    )
    last_seen_df = (
        seen_df.withColumn("is_last", is_last).filter("is_last").drop("is_last")
    )
    is_newer = F.expr(
        "modified_at IS NOT NULL AND (seen_at IS NULL OR modified_at > seen_at)"
    )
    return listing_df.join(
        last_seen_df, F.expr("object_key = seen_key"), "left"
    ).filter(is_newer)
