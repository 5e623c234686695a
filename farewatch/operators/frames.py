"""Generic DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREVIEW_ROWS = 1000


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would
    parse the same text twice. Wrapping the expressions in a generator prevents this.
    """
    values_struct = F.struct(*[value.alias(name) for name, value in columns.items()])
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_cols, F.inline(F.array(values_struct)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Null-safe keys also force a dedicated shuffle on both sides, even if one was just grouped by
    ``keys``. Adaptive query execution (AQE) only splits skewed partitions in joins of that shape.
    """
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def aggregate_sorted(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run ``groupBy(keys).agg(aggregates)``, tuned for sort-based array and struct aggregates.

    Sorts are fast only with a high-cardinality first key, which dates and airports rarely are, so
    a hash of all keys is prepended. The original keys still determine the groups.
    """
    grouped = df.groupBy(F.xxhash64(*keys).alias("key_hash"), *keys)
    return grouped.agg(*aggregates).drop("key_hash")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name, keeping duplicates. Missing columns and fields become null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def checksum(df: DataFrame) -> Column:
    """Return an aggregate checksum of all values in ``df`` that is independent of row order."""
    return F.sum(F.xxhash64(F.to_json(F.struct(*df.columns))).cast("decimal(28, 0)"))


def preview(
    df: DataFrame, num_rows: int = PREVIEW_ROWS, order: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by ``order`` if given."""
    return (df.orderBy(*order) if order else df).limit(num_rows)
