"""Weighted mixing of data sources, using only DataFrame functions.

Each source's documents are ordered pseudo-randomly by a hash of their id and split into blocks. The
source's target size determines its block quota: a number of full epochs plus a partial one. A
hypergeometric tree splits these quotas across the output shards. Each shard takes a disjoint range
of the source's permuted blocks, so blocks are sampled without replacement, and then randomises the
order of its rows.

Planning uses only document sizes. Documents are assigned to shards by joining to the plan, which
has one row per source. If the materialised plan is small enough, Spark broadcasts it and the texts
are shuffled only once. Otherwise they are first shuffled by source for the join, and a large source
is split like any other skewed key. Computing the targets sorts one row per source in a single task;
the tree itself is distributed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.hypergeometric import split_quotas, hash_to_unit_interval
from farewatch.llm.rows import hash_bucket, pack_row, with_prefix_sum
from farewatch.llm.texts import word_count
from farewatch.session import materialize

# A prime larger than any quota, so multiplying by it modulo the quota permutes the block ids.
_STRIDE = 2**61 - 1


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_no") % len(weights)
    ]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up weights by source name, using ``default_weight`` for unlisted and null sources."""
    map_args = [
        F.lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    ]
    return F.coalesce(
        F.try_element_at(F.create_map(*map_args), F.col("source")),
        F.lit(default_weight),
    )


@dataclass(frozen=True)
class Mixer:
    """Samples ``share`` times the corpus size, capping each source at ``max_epochs`` epochs.

    ``block_size`` is the mean size of a block. The output is deterministic for a given input and
    ``seed``, regardless of partitioning.
    """

    share: float = 1.5
    max_epochs: float = 2.0
    shards: int = 8
    block_size: int = 4096
    seed: int = 0

    def plan(
        self, docs_df: DataFrame, weight: Column, size: Column | None = None
    ) -> DataFrame:
        """Build and materialise the sampling plan used by :meth:`draw`.

        The plan has one row per ``source``, with its ``source_size`` and ``target``. Null is
        treated as a regular source. ``weight`` may reference ``source``, ``source_no`` and
        ``source_size``, and ``size`` defaults to the word count. For both, null or negative values
        are treated as 0.

        Any shortfall from a capped source is redistributed to the others by weight. Documents are
        never split, so a source can miss its target by up to half a document. Rows with the same id
        are sampled together.
        """
        size = F.greatest(
            (word_count(F.col("text")) if size is None else size), F.lit(0)
        )
        doc_sizes_df = docs_df.groupBy(_source_key(), self._lot()).agg(
            F.sum(size).cast("long").alias("size")
        )
        doc_sizes_df = materialize(doc_sizes_df, "mix-sizes")
        targets_df = materialize(self._targets(doc_sizes_df, weight), "mix-targets")

        cumulative_df = with_prefix_sum(
            doc_sizes_df, "source_key", ["lot"], "size"
        ).join(targets_df, "source_key")
        remaining_size = F.col("target") - F.col("epochs") * F.col("source_size")
        partial_epoch_df = cumulative_df.filter(
            F.col("before") + F.col("size") / 2 < remaining_size
        )
        cutoffs_df = partial_epoch_df.groupBy("source_key").agg(
            F.max("lot").alias("last_lot")
        )
        partial_epoch_blocks = F.when(
            F.isnotnull("last_lot"), _block_id(F.col("last_lot")) + 1
        ).otherwise(0)
        quota = F.col("epochs") * F.col("blocks") + partial_epoch_blocks
        quotas_df = targets_df.join(cutoffs_df, "source_key", "left").withColumn(
            "quota", quota
        )
        quotas_df = materialize(quotas_df, "mix-quotas")
        return materialize(
            quotas_df.join(self._shard_starts(quotas_df), "source_no"), "mix-plan"
        )

    def draw(self, docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
        """Sample with :meth:`take`, repartition, and sort each partition by shard and position."""
        sampled_df = self.take(docs_df, plan_df)
        repartitioned_df = sampled_df.repartition(
            "shard", hash_bucket(sampled_df, F.col("position"))
        )
        return repartitioned_df.sortWithinPartitions("shard", "position")

    def take(self, docs_df: DataFrame, plan_df: DataFrame) -> DataFrame:
        """Emit each row as many times as the plan samples it, adding ``shard`` and ``position``.

        Sorting a shard by ``position`` gives its randomised order. Rows are not repartitioned by
        shard, which saves a shuffle for callers that repartition anyway. Empty input produces empty
        output.
        """
        packed_df = docs_df.select(
            pack_row(docs_df, "shard", "position"), _source_key(), self._lot()
        )
        num_copies = F.col("epochs") + F.when(
            F.col("lot") <= F.col("last_lot"), 1
        ).otherwise(0)
        replicated_df = (
            packed_df.join(plan_df, "source_key")
            .filter(num_copies > 0)
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_copies - 1)))
        )
        block_id = F.col("epoch") * F.col("blocks") + _block_id(F.col("lot"))
        block_hash = block_id.cast("decimal(19,0)") * _STRIDE + F.xxhash64(
            F.lit(self.seed), "source_key"
        )
        permuted_df = replicated_df.withColumn(
            "ticket", F.pmod(block_hash, F.col("quota")).cast("bigint")
        )
        return permuted_df.select(
            "row.*",
            self._shard_of(F.col("ticket")).alias("shard"),
            F.xxhash64("lot", "epoch").alias("position"),
        )

    def _lot(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id").alias("lot")

    def _targets(self, doc_sizes_df: DataFrame, weight: Column) -> DataFrame:
        """Compute target sizes by water-filling: proportional to weight, up to each source's cap."""
        key = F.col("source_key")
        size = F.col("source_size")
        sources_df = doc_sizes_df.groupBy(key).agg(F.sum("size").alias("source_size"))
        weighted_df = sources_df.withColumns(
            {
                "source": F.when(key != "~", F.substr(key, F.lit(2))),
                "source_no": F.row_number().over(Window.orderBy(key)) - 1,
                "cap": size * float(self.max_epochs),
            }
        ).withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))

        global_window = Window.partitionBy()
        cap_per_weight = F.try_divide("cap", "weight")
        capped_size = F.sum("cap").over(
            Window.orderBy(cap_per_weight.asc_nulls_last(), key)
        ) - F.col("cap")
        uncapped_weight = F.sum("weight").over(
            Window.orderBy(cap_per_weight.desc_nulls_first(), key.desc())
        )
        level = F.try_divide(
            F.sum(size).over(global_window) * self.share - capped_size, uncapped_weight
        )
        levels_df = weighted_df.withColumn("level", level)
        uncapped_target = F.coalesce(
            F.max("level").over(global_window) * F.col("weight"), F.lit(0.0)
        )
        return levels_df.withColumn("target", F.least("cap", uncapped_target)).select(
            key,
            "source",
            "source_no",
            size,
            "target",
            F.coalesce(F.floor(F.try_divide("target", size)), F.lit(0)).alias("epochs"),
            F.ceil(size / self.block_size).alias("blocks"),
        )

    def _shard_starts(self, quotas_df: DataFrame) -> DataFrame:
        """Return each shard's start offset into the permuted blocks, as one array per source."""
        source_quotas_df = quotas_df.selectExpr("source_no AS number", "quota")
        shard_quotas_df = split_quotas(source_quotas_df, self.shards, self.seed).select(
            F.col("number").alias("source_no"),
            F.posexplode("shares").alias("shard", "blocks"),
        )
        end_offset = F.sum("blocks").over(
            Window.partitionBy("source_no").orderBy("shard")
        )
        offsets_df = shard_quotas_df.select(
            "source_no", (end_offset - F.col("blocks")).alias("start")
        )
        sorted_offsets = F.sort_array(F.collect_list("start"))
        return offsets_df.groupBy("source_no").agg(sorted_offsets.alias("starts"))

    def _shard_of(self, permuted_block_id: Column) -> Column:
        """Binary search for the last shard that starts at or before ``permuted_block_id``."""

        def advance(shard: Column, step: Column) -> Column:
            return F.when(
                F.get("starts", shard + step) <= permuted_block_id, shard + step
            ).otherwise(shard)

        steps = [2**power for power in reversed(range(self.shards.bit_length()))]
        return F.aggregate(F.lit(steps), F.lit(0), advance)


def _source_key() -> Column:
    """Encode ``source`` as a non-null string key that sorts by code point, with null last."""
    prefixed_source = F.concat(F.lit("="), F.col("source").cast("string"))
    return F.coalesce(prefixed_source, F.lit("~")).alias("source_key")


def _block_id(doc_hash: Column) -> Column:
    """Map a document hash to its block id within one epoch of its source."""
    return F.least(
        F.floor(hash_to_unit_interval(doc_hash) * F.col("blocks")), F.col("blocks") - 1
    )
