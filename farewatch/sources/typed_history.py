"""The typed history table: one nested row per snapshot, with a schema derived from the documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farewatch.schemas import DATE, TEXT, struct_of
from farewatch.sources.table import Table

LINEAGE_SCHEMA = struct_of(object_key=TEXT, fetch_date=DATE)
# This is the table's partition column, so document fields cannot use the name.
RESERVED_NAMES = ("period",)


class TypedHistory(Table):
    """The history table at ``root``, read with the schema of its latest write."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, LINEAGE_SCHEMA, "fetch_date")
        if self.exists:
            if "columns" not in self.notes:
                raise FileExistsError(
                    f"{root} holds another table than a typed history"
                )
            self.schema = StructType.fromJson(self.notes["columns"])

    def overwrite(self, documents_df: DataFrame) -> None:
        """Atomically overwrite all rows and the schema."""
        self.replace(documents_df, columns=documents_df.schema.jsonValue())
        self.schema = documents_df.schema
