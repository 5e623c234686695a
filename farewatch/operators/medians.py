"""Exact medians for groups too large to fit in memory.

For an even row count, the median is the mean of the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.ordering import with_group_position


def histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the ``frequency`` of each value per group, plus any extra aggregates."""
    return df.groupBy(*keys, value_col).agg(
        F.count("*").alias("frequency"), *extra_aggs
    )


def with_median_values(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``middle`` to a histogram: the value on a group's one or two middle rows, else null.

    Grouping by ``keys`` and taking ``avg("middle")`` then gives the median without another
    shuffle. Intended for low-cardinality values such as prices and wait times: a task processes
    one row per distinct value in a group, regardless of the group's size.
    """
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cumulative_count = F.sum("frequency").over(running_window)
    total = F.sum("frequency").over(group_window)
    is_middle = (2 * cumulative_count >= total) & (
        2 * (cumulative_count - F.col("frequency")) <= total
    )
    return histogram_df.withColumn("middle", F.when(is_middle, F.col(value_col)))


def low_cardinality_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    flag_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the median of a non-null, low-cardinality column and the ``row_count`` per group.

    Each boolean column in ``flag_cols`` is aggregated to the group's count of true values.
    """
    flag_counts = [F.count_if(flag).alias(flag) for flag in flag_cols]
    flag_totals = [F.sum(flag).alias(flag) for flag in flag_cols]
    return (
        with_median_values(
            histogram(df, keys, value_col, *flag_counts), keys, value_col
        )
        .groupBy(*keys)
        .agg(
            F.avg("middle").alias(output_col),
            F.sum("frequency").alias("row_count"),
            *flag_totals,
        )
    )


def high_cardinality_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return the median of a non-null, high-cardinality column per group.

    Rows are ranked directly, since a histogram would not reduce the data.
    """
    ranked = with_group_position(
        df.select(*keys, value_col, id_col), keys, [value_col, id_col]
    )
    is_middle = (2 * F.col("position") - F.col("group_size")).between(0, 2)
    return (
        ranked.filter(is_middle).groupBy(*keys).agg(F.avg(value_col).alias(output_col))
    )


def overall_median(df: DataFrame, value_col: str) -> float | None:
    """Return the global median of a non-null 32-bit integer column, or None for empty input.

    Rows are first bucketed by the value's upper 16 bits, and only the one or two middle buckets
    are then ranked by value. No window partition holds more than 65,536 counts, regardless of the
    column's cardinality.
    """
    bucket = F.shiftright(value_col, 16).alias("range")
    preceding_count = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    median_buckets = (
        df.groupBy(bucket)
        .agg(F.count("*").alias("size"))
        .withColumns(
            {
                "before": preceding_count,
                "total": F.sum("size").over(Window.partitionBy()),
            }
        )
        .filter("2 * (before + size) >= total AND 2 * before <= total")
    )
    value_counts = histogram(df.select(value_col, bucket), ["range"], value_col).join(
        median_buckets, "range"
    )
    cumulative_in_bucket = F.sum("frequency").over(
        Window.partitionBy("range").orderBy(value_col)
    )
    middle_rows = value_counts.withColumn(
        "through", F.col("before") + cumulative_in_bucket
    ).filter("2 * through >= total AND 2 * (through - frequency) <= total")
    return middle_rows.agg(F.avg(value_col)).first()[0]
