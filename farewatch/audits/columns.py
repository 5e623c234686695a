"""Schema-agnostic column profiling of a typed history table, per fetch date."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from farewatch.operators.inference import json_name
from farewatch.schemas import TEXT
from farewatch.sources.typed_history import LINEAGE_SCHEMA

_LEAF_STATS_SCHEMA = (
    "struct<field_path: string, column_type: string, occurs: boolean,"
    " filled: bigint, total: double, max_text: string>"
)


def profile_columns(history: DataFrame) -> DataFrame:
    """Return each leaf field's ``column_type`` and non-null count (``filled``) per fetch date.

    ``field_path`` uses dot notation, with ``[]`` for array elements. Numeric and boolean fields get
    a ``total`` and string fields a ``max_text``. Arrays that are empty in every document are omitted.
    All fields are profiled in one scan, and each document is reduced to one row per leaf field
    before the shuffle.
    """
    documents = history.select("fetch_date", F.struct("*").alias("document"))
    data_schema = StructType(
        [field for field in history.schema if field.name not in LINEAGE_SCHEMA.names]
    )
    leaf_stats = F.array(
        *_collect_leaf_stats(F.array("document"), data_schema, [])
    ).cast(f"array<{_LEAF_STATS_SCHEMA}>")
    return (
        documents.select("fetch_date", F.inline(leaf_stats))
        .groupBy("fetch_date", "field_path", "column_type")
        .agg(
            F.sum("filled").alias("filled"),
            F.sum("total").alias("total"),
            F.max("max_text").alias("max_text"),
            F.bool_or("occurs").alias("occurs"),
        )
        .withColumn(
            "occurs", F.bool_or("occurs").over(Window.partitionBy("field_path"))
        )
        .filter("occurs")
        .drop("occurs")
    )


def _collect_leaf_stats(
    values: Column, data_type: DataType, path: list[str]
) -> Iterator[Column]:
    """Yield a statistics struct for each leaf field at or below ``path``.

    ``values`` is an array of one document's values at that path.
    """
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _collect_leaf_stats(
                values[field.name], field.dataType, [*path, f".{json_name(field)}"]
            )
    elif isinstance(data_type, ArrayType):
        yield from _collect_leaf_stats(
            F.flatten(F.array_compact(values)), data_type.elementType, [*path, "[]"]
        )
    else:
        non_null_values = F.array_compact(values)
        null = F.lit(None)
        yield F.struct(
            F.lit("".join(path).removeprefix(".")),
            F.lit(data_type.simpleString()),
            F.array_size(values) > 0,
            F.array_size(non_null_values),
            (
                null
                if data_type == TEXT
                else _sum_array(non_null_values.cast("array<double>"))
            ),
            F.array_max(non_null_values) if data_type == TEXT else null,
        ).cast(_LEAF_STATS_SCHEMA)


def _sum_array(numbers: Column) -> Column:
    def add(acc: Column, x: Column) -> Column:
        return F.coalesce(acc + x, x)

    return F.aggregate(numbers, F.lit(None).cast("double"), add)
