"""Skew-tolerant exact ranking, lead values and surrogate ids for groups of any size.

A window function processes each group in a single task, which fails when one search or flight
number holds a large share of the rows. This module detects such skewed groups by sampling and
range-partitions them into ordered slices. Each slice is windowed independently and then adjusted
using aggregates of the other slices. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.frames import null_safe_join
from farewatch.session import materialize

LARGE_GROUP_SETTING = "spark.farewatch.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 100_000
_SAMPLED_ROWS_PER_LARGE_GROUP = 50


def with_group_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group and the ``group_size``.

    ``order`` sorts ascending with nulls first and must be unique within a group. The ``carry``
    columns of the group's first row and of the next row are added as the structs ``first`` and
    ``next``. Catalyst prunes any of the four columns that the caller does not use.
    """
    large_hashes = _find_large_group_hashes(df, keys)
    if not large_hashes:
        return _rank_with_window(df, keys, order, carry)
    is_large = F.xxhash64(*keys).isin(large_hashes)
    small_groups_df = _rank_with_window(df.filter(~is_large), keys, order, carry)
    return small_groups_df.unionByName(
        _rank_with_slices(df.filter(is_large), keys, order, carry)
    )


def with_surrogate_ids(
    df: DataFrame, order: Sequence[str], start: int = 1
) -> DataFrame:
    """Add a consecutive ``id`` beginning at ``start``, sorted by ``order``, which must be unique."""
    ranked_df = _rank_with_slices(
        df.withColumn("whole", F.lit(0)), ["whole"], order, ()
    )
    return ranked_df.select((F.col("position") + (start - 1)).alias("id"), *df.columns)


def split_large_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into groups that fit in a single task and large (skewed) groups.

    A group is large if it exceeds the size threshold and would fill half a shuffle partition.
    If there are none, the optimizer knows the second DataFrame is empty and prunes its plan.
    """
    threshold = int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_LARGE_GROUP / threshold)
    group_hash = F.xxhash64(*keys)
    max_groups = 2 * _get_shuffle_partitions(df)
    sample_df = df.select(group_hash.alias("group")).sample(fraction=fraction, seed=0)
    candidates_df = (
        sample_df.rollup("group").count().filter(F.col("count") >= threshold * fraction)
    )
    sizes = dict(candidates_df.orderBy(F.desc("count")).take(max_groups + 1))
    total = sizes.pop(None, 0)
    large_hashes = [key for key, size in sizes.items() if size >= total / max_groups]
    is_large = group_hash.isin(large_hashes) if large_hashes else F.lit(False)
    return df.filter(~is_large), df.filter(is_large)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _find_large_group_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the largest groups over the threshold, at most one per shuffle partition.

    Any remaining group is no larger than an average partition, so slicing it would not help.
    """
    threshold = int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_LARGE_GROUP / threshold)
    sample_df = df.select(*keys).sample(fraction=fraction, seed=0)
    sizes_df = sample_df.groupBy(F.xxhash64(*keys).alias("group")).count()
    largest_df = sizes_df.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    return [
        row.group for row in largest_df.limit(_get_shuffle_partitions(df)).collect()
    ]


def _carry_struct(carry: Sequence[str]) -> Column:
    return F.struct(*carry) if carry else F.lit(0)


def _rank_with_window(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(*order)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {
            "position": F.row_number().over(ordered_window).cast("bigint"),
            "group_size": F.count("*").over(group_window),
            "first": F.first(_carry_struct(carry)).over(running_window),
            "next": F.lead(_carry_struct(carry)).over(ordered_window),
        }
    )


def _rank_with_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    partitioned_df = df.repartitionByRange(_get_shuffle_partitions(df), *keys, *order)
    slices_df = materialize(
        partitioned_df.withColumn("slice", F.spark_partition_id()), "slices"
    )
    slice_keys = [*keys, "slice"]

    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy("slice")
    slice_stats_df = (
        slices_df.groupBy(*slice_keys)
        .agg(
            F.count("*").alias("size"),
            F.min_by(_carry_struct(carry), F.struct(*order)).alias("head"),
        )
        .select(
            *slice_keys,
            (F.sum("size").over(ordered_window) - F.col("size")).alias("rows_before"),
            F.sum("size").over(group_window).alias("all_rows"),
            F.first("head").over(ordered_window).alias("group_head"),
            F.lead("head").over(ordered_window).alias("next_head"),
        )
    )
    # Safe to broadcast: slices are contiguous, so the stats have at most one row per slice plus
    # one per large group.
    joined_df = null_safe_join(
        _rank_with_window(slices_df, slice_keys, order, carry),
        F.broadcast(slice_stats_df),
        slice_keys,
    )
    return joined_df.select(
        *df.columns,
        (F.col("position") + F.col("rows_before")).alias("position"),
        F.col("all_rows").alias("group_size"),
        F.col("group_head").alias("first"),
        F.coalesce("next", "next_head").alias("next"),
    )
