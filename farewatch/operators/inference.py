"""Schema inference for search documents, with no fields declared in advance.

The schema is inferred from all documents in one aggregation, in which each task emits a single
partial schema. Nulls and empty arrays stay untyped during the merge, so a day with only such
values is compatible with the types inferred from other days.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    StructField,
    StructType,
)

from farewatch.functions.documents import is_json_object
from farewatch.operators.frames import with_columns_evaluated_once
from farewatch.operators.snapshots import readable_snapshots
from farewatch.schemas import BIGINT, BOOLEAN, TEXT, struct_of
from farewatch.session import materialize, setting

_JSON_NAME = "json_name"
_QUOTED_NAME_OR_OBJECT = re.compile(r"(`[^`]*`)|OBJECT<")


def infer_document_type(snapshots: DataFrame) -> StructType:
    """Infer a common schema for the JSON objects in the snapshots' ``body`` column.

    A field is a struct or an array if its values are all objects or all arrays, and a boolean,
    bigint or double if all its values are of that type. Any other field is a string, including one
    that is always null. Field names are case-sensitive. Objects that are always empty are dropped,
    since Parquet cannot store empty structs.
    """
    spark = snapshots.sparkSession
    with (
        setting(spark, "spark.sql.caseSensitive", "true"),
        setting(spark, "spark.sql.variant.allowDuplicateKeys", "true"),
    ):
        [variant_ddl] = snapshots.agg(
            F.schema_of_variant_agg(F.try_parse_json("body"))
        ).first()
    inferred_type = DataType.fromDDL(
        _QUOTED_NAME_OR_OBJECT.sub(lambda m: m[1] or "STRUCT<", variant_ddl)
    )
    storable_type = _to_storable_type(inferred_type)
    return storable_type if isinstance(storable_type, StructType) else StructType()


def typed_documents(
    snapshots: DataFrame, schema: StructType, reserved_names: Collection[str] = ()
) -> DataFrame:
    """Parse each snapshot's ``body`` and replace it with one column per top-level field.

    Missing fields are null, and non-string values in a string column are kept as JSON text. A name
    that is in ``reserved_names`` or already in use (ignoring case) gets a numeric suffix;
    :func:`json_name` returns the original.
    """
    metadata_cols = [name for name in snapshots.columns if name != "body"]
    if not schema.fields:
        return snapshots.select(*metadata_cols)
    # Spark's default corrupt record column name could collide with a document field.
    parsed = F.from_json(
        "body", schema, {"columnNameOfCorruptRecord": uuid.uuid4().hex}
    )
    document = parsed.cast(
        _deduplicate_field_names(schema, [*metadata_cols, *reserved_names])
    )
    return with_columns_evaluated_once(snapshots, document=document).select(
        *metadata_cols, "document.*"
    )


def typed_itineraries(objects: DataFrame) -> DataFrame:
    """Return the itineraries of all readable snapshots, with one typed column per leaf field.

    Nested fields are flattened into columns such as ``price_formatted``, and arrays are replaced
    by their length. New fields from the upstream service therefore appear without a code change.
    """
    raw_schema = struct_of(data=struct_of(itineraries=ArrayType(TEXT)))
    itinerary = F.posexplode("data.itineraries").alias("itinerary_pos", "body")
    exploded = readable_snapshots(objects, raw_schema).select(
        "object_key", "fetch_date", itinerary
    )
    body = F.when(is_json_object("body"), F.col("body"))
    itineraries = materialize(exploded.withColumn("body", body), "itineraries")
    typed_df = typed_documents(itineraries, infer_document_type(itineraries))

    names, columns = zip(
        *_flatten_fields(F.col("row"), typed_df.schema, []), strict=True
    )
    deduplicated_schema = _deduplicate_field_names(
        StructType([StructField(name, TEXT) for name in names])
    )
    return (
        typed_df.select(F.struct("*").alias("row"))
        .select(*columns)
        .toDF(*deduplicated_schema.names)
    )


def json_name(field: StructField) -> str:
    """Return the original JSON name of a field produced by :func:`typed_documents`."""
    return field.metadata.get(_JSON_NAME, field.name)


def _flatten_fields(
    col: Column, data_type: DataType, path: list[str]
) -> Iterator[tuple[str, Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _flatten_fields(
                col[field.name], field.dataType, [*path, field.name]
            )
    else:
        yield "_".join(path), (
            F.array_size(col) if isinstance(data_type, ArrayType) else col
        )


def _to_storable_type(data_type: DataType) -> DataType | None:
    if isinstance(data_type, StructType):
        fields = (
            (field.name, _to_storable_type(field.dataType)) for field in data_type
        )
        return (
            StructType(
                [
                    StructField(name, field_type)
                    for name, field_type in fields
                    if field_type
                ]
            )
            or None
        )
    if isinstance(data_type, ArrayType):
        element_type = _to_storable_type(data_type.elementType)
        return element_type and ArrayType(element_type)
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if data_type in (BOOLEAN, BIGINT) else TEXT


def _deduplicate_field_names(
    data_type: DataType, reserved_names: Collection[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_deduplicate_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    used_names = {"", *map(str.lower, reserved_names)}
    renamed_schema = StructType()
    for field in data_type:
        candidates = chain(
            [field.name], (f"{field.name}_{suffix}" for suffix in count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        metadata = {} if name == field.name else {_JSON_NAME: field.name}
        renamed_schema.add(
            name, _deduplicate_field_names(field.dataType), metadata=metadata
        )
    return renamed_schema
