"""Landing areas that store raw API responses by object key.

Responses are only a few kilobytes each, so :class:`LandingArea` stores them as table rows rather
than individual files. Each fetch date is split into *buckets*, equal ranges of the key hash, and
rewrites happen per bucket. A date's bucket count increases as it grows. Existing buckets are split
lazily, only when one of their objects is replaced.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farewatch.functions.documents import to_single_line
from farewatch.functions.times import to_utc_ntz
from farewatch.schemas import BIGINT, TIMESTAMP_NTZ, DATE, LANDED_FILES, TEXT, struct_of
from farewatch.sources.landing_folder import LandingFolder
from farewatch.sources.table import Table

MAX_OBJECTS_PER_BUCKET = 1_500

LANDED_RESPONSES = struct_of(
    object_key=TEXT,
    modified_at=TIMESTAMP_NTZ,
    body=TEXT,
    fetch_date=DATE,
    search_id=BIGINT,
    bucket=TEXT,
)
_HASH_BITS = 31


@dataclass(frozen=True)
class BucketLayout:
    """The number of ``buckets`` per fetch date. ``2024-03-01_2of8`` is the third of eight."""

    buckets: Mapping[str, int]

    def bucket(self) -> Column:
        """Return the bucket name for a row's ``fetch_date`` and ``object_key``."""
        date = F.col("fetch_date").cast("string")
        num_buckets = F.from_json(F.lit(json.dumps(self.buckets)), "map<string, int>")[
            date
        ]
        key_hash = F.shiftrightunsigned(F.xxhash64("object_key"), 64 - _HASH_BITS)
        index = F.shiftright(key_hash * num_buckets, _HASH_BITS)
        return F.format_string("%s_%dof%d", date, index, num_buckets).alias("bucket")

    def covering(self, stored_bucket: str) -> list[str]:
        """Return this layout's buckets whose hash ranges overlap a bucket from any layout."""
        date, index, stored_count = _parse_bucket(stored_bucket)
        count = self.buckets[date]
        start = index * count // stored_count
        end = -(-(index + 1) * count // stored_count)
        return [f"{date}_{i}of{count}" for i in range(start, end)]


class _BucketedTable(Table):
    def periods_of(self, dates: Collection[str]) -> set[str]:
        return {name for name in self.folders if _parse_bucket(name)[0] in dates}

    def _period(self) -> Column:
        return F.col("bucket")


class LandingArea:
    """Responses stored under ``root``, one per key, in buckets of up to ``bucket_objects`` rows."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_objects: int = MAX_OBJECTS_PER_BUCKET,
    ):
        self.table = _BucketedTable(spark, root, LANDED_RESPONSES, "fetch_date")
        self.bucket_objects = bucket_objects

    @property
    def exists(self) -> bool:
        """Whether an extract has ever run against this directory."""
        return self.table.exists

    def objects(self, fetch_dates: Collection[str] | None = None) -> DataFrame:
        """Return the stored objects, optionally filtered to ``fetch_dates``."""
        return self.table.read(fetch_dates).drop("bucket")

    def get(self, object_key: str) -> str | None:
        """Return the body stored under a key, or ``None``. Reads only that key's fetch date."""
        buckets = self.table.periods_of(object_key.split("/")[-2:-1])
        row = (
            self.table.read_periods(buckets)
            .filter(F.col("object_key") == object_key)
            .first()
        )
        return row.body if row else None

    def layout_for(
        self, keys_df: DataFrame, max_rows: int | None = None
    ) -> BucketLayout:
        """Compute a layout for the dates in ``keys_df``, sized for incoming and existing objects.

        Buckets hold about ``max_rows`` rows if that is below the configured size. A date's bucket
        count never decreases, and at least doubles when it has to grow.
        """
        bucket_size = min(max_rows or self.bucket_objects, self.bucket_objects)
        row_counts, existing = _rows_per_date(keys_df), Counter()
        for date, _, count in map(_parse_bucket, self.table.periods_of(row_counts)):
            existing[date] = max(existing[date], count)
        if existing:
            row_counts += _rows_per_date(
                self.objects(existing).join(keys_df, "object_key", "anti")
            )

        def get_bucket_count(date: str) -> int:
            needed = -(-row_counts[date] // bucket_size)
            return (
                existing[date]
                if needed <= existing[date]
                else max(needed, 2 * existing[date])
            )

        return BucketLayout({date: get_bucket_count(date) for date in row_counts})

    def store(
        self,
        responses_df: DataFrame,
        keys_df: DataFrame | None = None,
        layout: BucketLayout | None = None,
    ) -> None:
        """Upsert responses, storing one ``body`` per ``object_key``.

        A bucket is rewritten only if one of its objects is replaced. To find those buckets,
        ``keys_df`` can supply the responses' keys and fetch dates from a cheaper source. A job that
        writes a date across several calls should pass one ``layout`` that covers all of them.
        """
        keys_df = (responses_df if keys_df is None else keys_df).select(
            "object_key", "fetch_date"
        )
        layout = layout or self.layout_for(keys_df)
        new_df = responses_df.select(
            "object_key",
            to_utc_ntz(F.now()).alias("modified_at"),
            to_single_line("body").alias("body"),
            "fetch_date",
            "search_id",
        )
        affected_buckets = self._buckets_holding(keys_df, layout)
        retained_df = (
            self.table.read_periods(affected_buckets)
            .join(keys_df, "object_key", "anti")
            .drop("bucket")
        )
        self.table.replace(
            new_df.unionByName(retained_df).select("*", layout.bucket()),
            affected_buckets,
        )

    def _buckets_holding(self, keys_df: DataFrame, layout: BucketLayout) -> list[str]:
        """Return the stored buckets containing any of the keys, pruning by hash range first."""
        candidates = self.table.periods_of(layout.buckets)
        if candidates:
            targets = {
                row.bucket
                for row in keys_df.select(layout.bucket()).distinct().collect()
            }
            candidates = [
                name
                for name in candidates
                if not targets.isdisjoint(layout.covering(name))
            ]
        if not candidates:
            return []
        matched_df = self.table.read_periods(candidates).join(
            keys_df, "object_key", "semi"
        )
        buckets_df = matched_df.select(
            F.coalesce("bucket", F.col("fetch_date").cast("string"))
        )
        return [name for (name,) in buckets_df.distinct().collect()]


def landing_source(spark: SparkSession, path: str) -> DataFrame | LandingFolder:
    """Open ``path`` as a ``.parquet`` table, a :class:`LandingArea`, or else a folder of files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(LANDED_FILES).parquet(path)
    landing = LandingArea(spark, path)
    return landing.objects() if landing.exists else LandingFolder(spark, path)


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read all objects from a :func:`landing_source`."""
    source = landing_source(spark, path)
    return source.read() if isinstance(source, LandingFolder) else source


def _parse_bucket(name: str) -> tuple[str, int, int]:
    """Parse a bucket name into (fetch date, index, bucket count). A bare date means one bucket."""
    date, _, suffix = name.partition("_")
    index, count = (suffix or "0of1").split("of")
    return date, int(index), int(count)


def _rows_per_date(df: DataFrame) -> Counter:
    return Counter(
        dict(df.groupBy(F.col("fetch_date").cast("string")).count().collect())
    )
