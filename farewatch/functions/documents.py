"""Expressions for the search service's JSON responses, which are subject to schema drift.

Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, each body
is wrapped in an array followed by its own checksum (the ``seal`` field), and is accepted only if
that checksum is parsed as the second element.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from farewatch.functions import ColumnOrName, column
from farewatch.schemas import BIGINT, TEXT, struct_of

JSON_WHITESPACE = " \t\r\n"

# Minimal schema needed to detect and count itineraries.
ITINERARY_LIST_SCHEMA = struct_of(itineraries=ArrayType(struct_of()))

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(body: ColumnOrName) -> Column:
    """Check that ``body`` is exactly one JSON object, without materializing its values."""
    body = column(body)
    wrapper = F.from_json(
        _wrap_with_checksum(body), _wrapper_schema(struct_of()), _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(
        wrapper, lambda values: _unwrap_verified(values, body).isNotNull()
    )


def parse_document(body: ColumnOrName, schema: StructType) -> Column:
    """Parse ``body`` with ``schema``, returning null unless it is exactly one JSON object.

    A type mismatch nulls only the affected value. ``from_json`` would drop the entire enclosing
    array, so the rare document with a mismatch is parsed again as a variant.
    """
    body = column(body)
    parsed = F.from_json(
        F.concat(F.lit('{"frame":'), _wrap_with_checksum(body), F.lit("}")),
        struct_of(frame=_wrapper_schema(schema), misfit=TEXT),
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )
    variant_fallback = F.try_variant_get(
        F.try_parse_json(body), "$", schema.simpleString()
    )

    def extract_document(result: Column) -> Column:
        document = _unwrap_verified(result["frame"], body).dropFields("seal")
        return F.when(result["misfit"].isNull(), document).when(
            is_json_object(body), F.coalesce(variant_fallback, document)
        )

    return _evaluate_once(parsed, extract_document)


def _wrap_with_checksum(body: Column) -> Column:
    checksum = F.xxhash64(body).cast("string")
    return F.concat(F.lit("["), body, F.lit(',{"seal":'), checksum, F.lit("}]"))


def _wrapper_schema(schema: StructType) -> ArrayType:
    return ArrayType(StructType([*schema, StructField("seal", BIGINT)]))


def _unwrap_verified(wrapper: Column, body: Column) -> Column:
    return F.when(F.get(wrapper, 1)["seal"] == F.xxhash64(body), F.get(wrapper, 0))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def is_successful_response(status: ColumnOrName, body: ColumnOrName) -> Column:
    """Check for status 200 and a body that is exactly one JSON object. Never returns null."""
    return F.when(column(status) == 200, is_json_object(body)).otherwise(False)


def itinerary_list(body: ColumnOrName) -> Column:
    """Return one empty struct per itinerary, or null if ``data.itineraries`` is not an array."""
    return parse_document(body, struct_of(data=ITINERARY_LIST_SCHEMA))["data"][
        "itineraries"
    ]


def entry_count(entries: ColumnOrName) -> Column:
    """Return the array length including null elements, or 0 for a null array."""
    return F.coalesce(F.array_size(entries), F.lit(0))


def variant_string_or_null(value: ColumnOrName) -> Column:
    """Return a variant's value if it is a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", column(value).cast("string"))


def compact_json(body: ColumnOrName, schema: StructType) -> Column:
    """Serialize the non-null ``schema`` fields of a JSON object on one line; null if invalid."""
    return F.to_json(parse_document(body, schema), {"ignoreNullFields": "true"})


def to_single_line(body: ColumnOrName) -> Column:
    """Replace line breaks with spaces. Valid JSON has them only between tokens, so this is safe."""
    return F.replace(
        F.replace(column(body), F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")
    )


def append_json_fields(body: ColumnOrName, *fields: ColumnOrName) -> Column:
    """Append the non-null ``fields`` to a JSON object and return it as a single line.

    The text is concatenated rather than parsed, so undeclared fields are preserved verbatim.
    """
    suffix = F.substr(
        F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}), F.lit(2)
    )

    def append_suffix(body_bytes: Column) -> Column:
        # Slicing bytes strips the closing brace without having to count characters.
        prefix = F.substr(body_bytes, F.lit(1), F.length(body_bytes) - 1).cast("string")
        separator = F.when(
            F.rtrim(prefix, F.lit(JSON_WHITESPACE)) == "{", ""
        ).otherwise(",")
        return F.concat(prefix, separator, suffix)

    return _evaluate_once(
        F.trim(to_single_line(body), F.lit(JSON_WHITESPACE)).cast("binary"),
        append_suffix,
    )
