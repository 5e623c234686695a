"""The nested history table: one typed row per search document, with a stable ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from farewatch.functions.keys import landing_key
from farewatch.schemas import TEXT, snapshot_history
from farewatch.sources.table import IdTrackingTable


class NestedHistory(IdTrackingTable):
    """The history table at ``root``, with the :func:`snapshot_history` schema plus ``object_key``."""

    id_column = "snapshot_id"

    def __init__(self, spark: SparkSession, root: str, *segment_fields: str):
        schema = StructType(
            [*snapshot_history(*segment_fields), StructField("object_key", TEXT)]
        )
        super().__init__(spark, root, schema, "fetch_date")

    def adopt(self, history_df: DataFrame) -> None:
        """Append history rows that lack an ``object_key``, using each search's landing key."""
        object_key = landing_key("fetch_date", "depart_date", "route")
        self.append(
            history_df.withColumn("object_key", object_key).select(*self.schema.names)
        )

    def ids(self) -> DataFrame:
        """Return the ``old_id`` per ``object_key``, using the lowest if it was merged repeatedly."""
        return (
            self.read().groupBy("object_key").agg(F.min("snapshot_id").alias("old_id"))
        )
