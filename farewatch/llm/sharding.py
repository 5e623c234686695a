"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups of co-located rows are assigned in descending size order, each to the least-loaded shard.
LPT is sequential, but groups of equal size are interchangeable. The heap therefore only processes
a histogram of group sizes, and groups look up their shard in parallel by their rank within that
size. The schedule is identical to the sequential one. Integer sizes that sum to S have at most
sqrt(2 S) distinct values, which bounds the input of the single task that runs the heap.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.rows import pack_row, with_prefix_sum
from farewatch.session import materialize

# A golden-ratio stride spreads consecutive slots most evenly (as in Fibonacci hashing).
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def stored_size(text: Column) -> Column:
    """Return the UTF-8 byte length of the text plus one separator byte; 1 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    size: Column | None = None,
    group: Column | None = None,
    scatter: bool = False,
) -> DataFrame:
    """Add a 0-based ``shard`` and a contiguous, 0-based ``slot`` within that shard to each row.

    ``size`` is an integer and defaults to :func:`stored_size`; null or negative values count as 0.
    Rows with the same ``group`` (the text by default) share a shard, and nulls form one group.
    Shard sizes differ by at most the size of the largest group. Load ties go to the lower shard.
    Slots are ordered by a hash of ``doc_id``. Duplicate rows each get their own slot: adjacent by
    default, or spread apart with ``scatter``. Empty input returns an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = stored_size(F.col("text")) if size is None else size
    key_cols = ["id_hash", "group"]
    rows = docs.select(
        pack_row(docs, "shard", "slot"),
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64(F.col("text") if group is None else group).alias("group"),
        F.greatest(size.cast("bigint"), F.lit(0)).alias("size"),
    )
    key_totals = rows.groupBy(*key_cols).agg(
        F.count("*").alias("rows"), F.sum("size").alias("size")
    )
    key_totals = materialize(key_totals, "shard-rows")
    groups = key_totals.groupBy("group").agg(F.sum("size").alias("size"))
    assignments = key_totals.drop("size").join(
        assign_groups_to_shards(groups, num_shards), "group"
    )
    assignments = materialize(assignments, "placed-rows")
    slot_offsets = with_prefix_sum(assignments, "shard", key_cols, "rows")

    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*key_cols))
    slot = F.col("before") + row_number - 1
    slot = _permute_slots(slot, assignments, num_shards) if scatter else slot
    return rows.join(slot_offsets, key_cols).select(
        "row.*", "shard", slot.alias("slot")
    )


def assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Assign a ``shard`` to each ``group`` (a 64-bit hash), balancing the shards by ``size``."""

    def build_schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loads = [(0, shard) for shard in range(num_shards)]
        for batch in batches:
            runs = [
                assign_to_least_loaded(loads, row["size"], row["count"])
                for row in batch.to_pylist()
            ]
            yield pa.record_batch(
                [batch["size"], pa.array(runs, run_type)], ["size", "runs"]
            )

    run_type = pa.list_(pa.struct([("shard", pa.int32()), ("until", pa.int64())]))
    groups = materialize(groups, "shard-groups").withColumn("one", F.lit(1))
    size_histogram = (
        groups.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    schedule = size_histogram.mapInArrow(
        build_schedule, "size bigint, runs array<struct<shard: int, until: bigint>>"
    )
    ranked = with_prefix_sum(groups, "size", ["group"], "one")
    matching_run = F.filter("runs", lambda run: run["until"] > F.col("before"))[0]
    joined = ranked.join(materialize(schedule, "schedule"), "size")
    return joined.select("group", matching_run["shard"].alias("shard"))


def assign_to_least_loaded(
    loads: list[tuple[int, int]], size: int, count: int
) -> list[tuple[int, int]]:
    """Assign ``count`` equal-sized groups, updating the ``(load, shard)`` min-heap in place.

    Returns ``(shard, cumulative group count)`` for each shard that received groups. The
    least-loaded shard always ends up with at least an equal share of the remaining groups, so
    that share is assigned in a single step.
    """
    groups_per_shard = Counter()
    while count:
        load, shard = loads[0]
        share = -(-count // len(loads))
        heapq.heapreplace(loads, (load + share * size, shard))
        groups_per_shard[shard] += share
        count -= share
    runs, cumulative_count = [], 0
    for shard, share in groups_per_shard.items():
        cumulative_count += share
        runs.append((shard, cumulative_count))
    return runs


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the :func:`assign_shards` output to a new directory as Parquet, partitioned by shard.

    Each file holds up to ``rows_per_file`` rows in slot order, so large shards write in parallel.
    """
    repartitioned = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    )
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def _permute_slots(slot: Column, assignments: DataFrame, num_shards: int) -> Column:
    """Permute each shard's slots using a stride that is coprime with its slot count."""

    def find_stride(num_slots: int) -> int:
        candidates = range(round(num_slots * _INVERSE_GOLDEN_RATIO), num_slots + 1)
        return next(stride for stride in candidates if math.gcd(stride, num_slots) == 1)

    rows_per_shard = dict(assignments.groupBy("shard").sum("rows").collect())
    slot_counts = [rows_per_shard.get(shard, 1) for shard in range(num_shards)]
    strided_slot = (
        slot.cast("decimal(19, 0)")
        * F.lit(list(map(find_stride, slot_counts)))[F.col("shard")]
    )
    return (strided_slot % F.lit(slot_counts)[F.col("shard")]).cast("bigint")
