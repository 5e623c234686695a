"""Audits of the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.functions.documents import ITINERARY_LIST_SCHEMA, variant_string_or_null
from farewatch.functions.keys import has_snapshot_name, key_folder
from farewatch.functions.times import date_of, parse_date
from farewatch.operators.frames import union_by_name
from farewatch.operators.snapshots import inspect_objects, readable_snapshots
from farewatch.schemas import VARIANT, struct_of
from farewatch.session import materialize, materialize_with_metrics, setting
from farewatch.sources.set_aside import append_report

_SNAPSHOT_STATES = ("zero_byte", "blank", "readable", "unreadable")
# A search document is nine levels deep, so one pass usually reaches every value.
_LEVELS_PER_PASS = 10
# Maps Spark type names to JSON types. Any other Spark type is a JSON number.
_JSON_TYPES = {
    "OBJECT": "object",
    "ARRAY": "array",
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def list_fetch_dates(objects: DataFrame) -> DataFrame:
    """Return the object count, total size and late arrivals per folder name, across all routes."""
    with_folder = objects.withColumn("folder", key_folder("object_key")).dropna(
        subset="folder"
    )
    return (
        with_folder.withColumn("fetch_date", parse_date("folder"))
        .groupBy("folder", "fetch_date")
        .agg(
            F.count("*").alias("objects"),
            F.count_if(has_snapshot_name("object_key")).alias("json_objects"),
            F.sum(F.octet_length("body")).alias("total_bytes"),
            F.count_if(date_of("modified_at") > F.col("fetch_date")).alias(
                "late_objects"
            ),
            F.max("modified_at").alias("last_modified"),
        )
    )


def find_unusable_objects(objects: DataFrame) -> DataFrame:
    """Return objects that yield no search result, with the ``reason`` and the raw ``body``.

    Covers unreadable objects and documents with no itineraries array (``no_result``), for which
    the API's ``message`` is included. An empty array counts as a valid result.
    """
    no_result = F.when(F.col("data.itineraries").isNull(), "no_result")
    return (
        inspect_objects(objects, struct_of(message=VARIANT, data=ITINERARY_LIST_SCHEMA))
        .select(
            "object_key",
            F.coalesce("fault", no_result).alias("reason"),
            "fetch_date",
            F.octet_length("body").cast("bigint").alias("body_bytes"),
            variant_string_or_null("message").alias("message"),
            "body",
        )
        .dropna(subset="reason")
    )


def report_empty_snapshots(objects: DataFrame, report_path: str) -> DataFrame:
    """Count zero-byte, blank, readable and unreadable snapshots per fetch date.

    ``no_data`` flags dates with no readable snapshot. Every snapshot that is not readable is
    appended to the report at ``report_path`` with its ``reason``.
    """
    empty_state = F.when(F.col("body") == "", "zero_byte").otherwise("blank")
    state = (
        F.when(F.col("fault").isNull(), "readable")
        .when(F.col("fault") == "empty", empty_state)
        .when(has_snapshot_name("object_key") & F.isnotnull("fetch_date"), "unreadable")
    )
    states = inspect_objects(objects).select(
        "object_key", "fetch_date", state.alias("reason")
    )
    states = materialize(states.dropna(subset="reason"), "snapshot-states")
    append_report(states.filter(F.col("reason") != "readable"), report_path)
    counts = [
        F.count_if(F.col("reason") == name).alias(name) for name in _SNAPSHOT_STATES
    ]
    per_date = states.groupBy("fetch_date").agg(
        F.count("*").alias("snapshots"), *counts
    )
    return per_date.withColumn("no_data", F.col("readable") == 0)


def infer_snapshot_schema(objects: DataFrame) -> DataFrame:
    """List each field path and JSON type in the snapshots, with counts and first/last seen dates.

    A field whose type changed has one row per type. Documents are expanded level by level in the
    JVM. Each pass materializes one count per document, path and type, along with any more deeply
    nested JSON for the next pass.
    """
    pending = readable_snapshots(objects).select(
        "object_key",
        "fetch_date",
        F.lit(None).cast("string").alias("field_path"),
        F.col("body").alias("deeper"),
    )
    pass_results = []
    # If a JSON object has duplicate keys, the last value is used.
    with setting(objects.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        while True:
            counts, metrics = materialize_with_metrics(
                _count_json_values(pending), "fields", left=F.count("deeper")
            )
            pass_results.append(counts.dropna(subset=["field_path", "json_type"]))
            if not metrics.get("left"):
                break
            unexpanded = counts.dropna(subset="deeper")
            pending = unexpanded.select(
                "*", F.explode(F.sequence(F.lit(1), "occurrences"))
            )
    by_field = union_by_name(pass_results).groupBy("field_path", "json_type")
    return by_field.agg(
        F.sum("occurrences").alias("occurrences"),
        F.count_distinct("object_key").alias("documents"),
        F.min("fetch_date").alias("first_seen"),
        F.max("fetch_date").alias("last_seen"),
    )


def _count_json_values(df: DataFrame) -> DataFrame:
    """Count the values in the JSON column ``deeper`` by document, field path and type.

    Each step replaces a node with its children, and the first child keeps the parent's entry in
    ``trail``. Nodes left unexpanded at the depth limit are returned as JSON in ``deeper``.
    """

    def make_entry(json_type: Column, remaining_json: Column) -> Column:
        return F.struct(
            "field_path", json_type.alias("json_type"), remaining_json.alias("deeper")
        )

    id_cols = ["object_key", "fetch_date"]
    null_string = F.lit(None).cast("string")
    path = F.col("field_path")
    position = F.col("pos")
    key = F.col("key")
    container_type = F.when(key.isNull(), "array").otherwise("object")
    node_entry = make_entry(
        F.when(position.isNull(), _leaf_json_type()).otherwise(container_type),
        null_string,
    )
    visited_entries = (
        F.when(F.isnull("node"), F.col("trail"))
        .when(position > 0, F.array())
        .otherwise(F.concat("trail", F.array(node_entry)))
    )
    child_path = F.when(key.isNull(), F.concat(path, F.lit("[]"))).otherwise(
        F.concat_ws(".", path, key)
    )
    nodes = df.withColumns({"node": F.parse_json("deeper"), "trail": F.array()})
    child_cols = [
        child_path.alias("field_path"),
        F.col("value").alias("node"),
        visited_entries.alias("trail"),
    ]
    for _ in range(_LEVELS_PER_PASS):
        children = df.sparkSession.tvf.variant_explode_outer(F.col("node").outer())
        nodes = nodes.lateralJoin(children).select(*id_cols, *child_cols)
    unexpanded = F.when(
        F.isnotnull("node"), F.array(make_entry(null_string, F.to_json("node")))
    )
    entries = nodes.select(
        *id_cols, F.inline(F.concat("trail", F.coalesce(unexpanded, F.array())))
    )
    return entries.groupBy(*entries.columns).agg(F.count("*").alias("occurrences"))


def _leaf_json_type() -> Column:
    type_map = F.create_map(
        *[F.lit(name) for pair in _JSON_TYPES.items() for name in pair]
    )
    spark_type = F.substring_index(F.schema_of_variant("node"), "<", 1)
    return F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
