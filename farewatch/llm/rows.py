"""Helpers for passing whole rows through joins and computing distributed prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKETS_PER_PARTITION = 16


def pack_row(df: DataFrame, *exclude: str) -> Column:
    """Pack the columns of ``df`` into a ``row`` struct to avoid clashes with temporary columns."""
    names = [name for name in df.columns if name.lower() not in exclude]
    return F.struct(
        *[F.col("`" + name.replace("`", "``") + "`") for name in names]
    ).alias("row")


def hash_bucket(df: DataFrame, hash_col: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits into several ordered ranges per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.shiftright(
        hash_col, 64 - (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    )


def with_prefix_sum(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each ``key``.

    ``order_by`` must be unique within a key and start with a 64-bit hash. Each hash bucket is
    summed separately, so even a skewed key is spread across all tasks. ``df`` is read twice, and
    none of the named columns may be null.
    """
    bucketed = df.withColumn("slice", hash_bucket(df, F.col(order_by[0])))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(key).orderBy("slice")
    ) - F.col("total")
    offsets = (
        bucketed.groupBy(key, "slice")
        .agg(F.sum(value_col).alias("total"))
        .select(key, "slice", bucket_offset.alias("offset"))
    )
    running_total = F.sum(value_col).over(
        Window.partitionBy(key, "slice").orderBy(*order_by)
    )
    prefix_sum = F.col("offset") + running_total - F.col(value_col)
    return bucketed.join(offsets, [key, "slice"]).select(
        *df.columns, prefix_sum.alias("before")
    )
