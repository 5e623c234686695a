"""Readers for a data directory, where each input table is a file or folder ``<name>.parquet``.

If the directory contains the job-maintained landing area, nested history or price table
(``landing``, ``snapshots``, ``prices``), these take precedence over ``landed_files``,
``snapshot_history`` and ``price_history``, respectively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch import schemas
from farewatch.sources.changes import NO_FILE_AGE_LIMIT
from farewatch.sources.files import Folder
from farewatch.sources.landing import LandingArea
from farewatch.sources.nested_history import NestedHistory
from farewatch.sources.price_table import PriceTable
from farewatch.sources.table import Table

# Cap the micro-batch size so that a stream with a large backlog checkpoints regularly.
FILES_PER_BATCH = 1_000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in the data directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether ``<name>.parquet`` exists in the data directory."""
    return Folder(spark, data_dir).holds(f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the price history."""
    table = PriceTable(spark, f"{data_dir}/prices")
    return (
        table.read() if table.exists else read_table(spark, data_dir, "price_history")
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the objects in the landing area."""
    landing = LandingArea(spark, f"{data_dir}/landing")
    if landing.exists:
        return landing.objects().select(*schemas.LANDED_FILES.names)
    return read_table(spark, data_dir, "landed_files")


def read_snapshot_history(
    spark: SparkSession, data_dir: str, *segment_fields: str
) -> DataFrame:
    """Read the nested history, optionally limited to the given segment fields."""
    history = NestedHistory(spark, f"{data_dir}/snapshots", *segment_fields)
    if history.exists:
        return history.read().drop("object_key")
    schema = schemas.snapshot_history(*segment_fields)
    return spark.read.schema(schema).parquet(table_path(data_dir, "snapshot_history"))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a file stream that includes both existing and new files."""
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(table_path(data_dir, name))
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **NO_FILE_AGE_LIMIT
    )
    # A literal streaming source path must be a directory; a glob can also match a single file.
    return reader.schema(schemas.TABLES[name]).parquet(
        f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    )


def find_maintained_table(
    spark: SparkSession, data_dir: str, name: str
) -> Table | None:
    """Return the job-maintained table that supersedes the named input table, if it exists."""
    table_factories = {
        "landed_files": lambda: LandingArea(spark, f"{data_dir}/landing").table,
        "snapshot_history": lambda: NestedHistory(spark, f"{data_dir}/snapshots"),
        "price_history": lambda: PriceTable(spark, f"{data_dir}/prices"),
    }
    table = table_factories[name]()
    return table if table.exists else None
