"""Exact random allocation of quotas to shards, using hypergeometric sampling in Spark SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.session import materialize

# Outcomes more than this many standard deviations from the mean, plus a margin for small counts,
# have a combined probability below double precision.
_DEVIATIONS, _MARGIN = 9, 30
_NODES_PER_TASK = 64
_QUOTAS_PER_BATCH = 128


def hash_to_unit_interval(hashed: Column) -> Column:
    """Map a 64-bit hash monotonically to the open interval (0, 1)."""
    return (F.shiftright(hashed, 12) + (2**51 + 0.5)) / float(2**52)


def sample_hypergeometric(
    successes: Column,
    total: Column,
    draws: Column,
    seed: Column,
    finish: Callable[[Column], Column] = lambda outcome: outcome,
) -> Column:
    """Sample the number of ``successes`` in ``draws`` from ``total`` items, without replacement.

    Uses the Gumbel-max trick: a single pass over the possible outcomes derives each log-probability
    from the previous one, adds Gumbel noise based on ``seed`` and takes the argmax. The result is
    passed to ``finish``, which can reference it several times without recomputing it.
    """
    mean = draws * (successes / F.greatest(total, F.lit(1)))
    half_width = _DEVIATIONS * F.sqrt(mean) + _MARGIN
    lower_bound = F.greatest(
        F.lit(0), draws - (total - successes), F.floor(mean - half_width)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + half_width))

    def make_state(log_weight: Column, best_score: Column, outcome: Column) -> Column:
        return F.struct(
            log_weight.alias("weight"),
            best_score.alias("best"),
            outcome.alias("outcome"),
        )

    def update_argmax(acc: Column, k: Column) -> Column:
        score = acc["weight"] - F.ln(-F.ln(hash_to_unit_interval(F.xxhash64(seed, k))))
        pmf_ratio = (
            (successes - k)
            / (k + 1)
            * (draws - k)
            / (total - successes - draws + k + 1)
        )
        outcome = F.when(score > acc["best"], k).otherwise(acc["outcome"])
        return make_state(
            acc["weight"] + F.ln(pmf_ratio), F.greatest(score, acc["best"]), outcome
        )

    initial_state = make_state(F.lit(0.0), F.lit(float("-inf")), lower_bound)
    return F.aggregate(
        F.sequence(lower_bound, upper_bound),
        initial_state,
        update_argmax,
        lambda acc: finish(acc["outcome"]),
    )


def split_quotas(
    quotas: DataFrame, shards: int, seed: int, bundle_quotas: int = _QUOTAS_PER_BATCH
) -> DataFrame:
    """Split each ``quota``, keyed by a zero-based ``number``, into ``shares``, one per shard.

    Every quota is met exactly, shard totals differ by at most one, and the split has the same
    distribution as a uniform shuffle of all items. Quotas are processed in batches of
    ``bundle_quotas``, so no single row holds them all. The batch totals are split first,
    recursively, to determine each batch's capacity in every shard.
    """
    batch_id = F.floor(F.col("number") / bundle_quotas).alias("bundle")
    ordered_quotas = F.sort_array(F.collect_list(F.struct("number", "quota")))["quota"]
    batches = quotas.groupBy(batch_id).agg(
        ordered_quotas.alias("quotas"), F.sum("quota").alias("total")
    )
    batches = materialize(batches, "quota-bundles")
    if (num_batches := batches.count()) > 1:
        totals = batches.selectExpr("bundle AS number", "total AS quota")
        capacities = split_quotas(totals, shards, seed + 1, bundle_quotas).toDF(
            "bundle", "room"
        )
        roots = batches.join(capacities, "bundle")
    else:
        numerators = F.sequence(F.col("total"), F.col("total") + shards - 1)
        even_split = F.transform(
            numerators,
            lambda numerator: F.call_function("div", numerator, F.lit(shards)),
        )
        roots = batches.withColumn("room", even_split)

    leaves = _bisect_shards(roots, num_batches, shards, seed)
    shares = leaves.select(
        "bundle", "shard", F.posexplode("quotas").alias("place", "share")
    )
    quota_number = (F.col("bundle") * bundle_quotas + F.col("place")).alias("number")
    shares_by_shard = F.sort_array(F.collect_list(F.struct("shard", "share")))["share"]
    return shares.groupBy(quota_number).agg(shares_by_shard.alias("shares"))


def _bisect_shards(
    roots: DataFrame, num_batches: int, shards: int, seed: int
) -> DataFrame:
    """Bisect each batch's shard range until there is one row of ``quotas`` per ``shard``.

    Each tree node covers a contiguous range of shards. Its left child samples the node's items
    without replacement to fill its capacity (``room``), and its right child gets the remainder.
    """
    nodes = roots.withColumn("shard", F.lit(0))
    width = F.size("room")
    half = F.shiftright(width, 1)
    left_capacity = F.slice("room", 1, half)
    right_capacity = F.slice("room", half + 1, width)
    for level in range((shards - 1).bit_length()):
        if (num_partitions := num_batches * 2**level // _NODES_PER_TASK) > 1:
            nodes = nodes.repartition(num_partitions)
        node_seed = F.xxhash64(F.lit(seed), "bundle", "shard", width)
        left_quotas = _sample_multivariate(
            F.col("quotas"),
            _sum_array(F.col("room")),
            _sum_array(left_capacity),
            node_seed,
        )
        right_quotas = F.zip_with("quotas", "left", lambda quota, drawn: quota - drawn)
        children = F.array(
            _node(F.col("shard"), left_capacity, F.col("left")),
            _node(F.col("shard") + half, right_capacity, right_quotas),
        )
        nodes = nodes.withColumn("left", left_quotas).select(
            "bundle", F.inline(children)
        )
        nodes = nodes.filter(width > 0)
    return nodes


def _node(shard: Column, capacity: Column, quotas: Column) -> Column:
    return F.struct(
        shard.alias("shard"), capacity.alias("room"), quotas.alias("quotas")
    )


def _sum_array(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("bigint"), lambda acc, count: acc + count)


def _sample_multivariate(
    quotas: Column, total: Column, draws: Column, seed: Column
) -> Column:
    """Sample a multivariate hypergeometric, conditioning each quota on the remaining items and draws."""

    def make_state(drawn: Column, items_left: Column, draws_left: Column) -> Column:
        return F.struct(
            drawn.alias("drawn"), items_left.alias("items"), draws_left.alias("draws")
        )

    def sample_quota(acc: Column, quota: Column) -> Column:
        def append_sample(count: Column) -> Column:
            drawn = F.array_append(acc["drawn"], count)
            return make_state(drawn, acc["items"] - quota, acc["draws"] - count)

        quota_seed = F.xxhash64(seed, F.size(acc["drawn"]))
        return sample_hypergeometric(
            quota, acc["items"], acc["draws"], quota_seed, append_sample
        )

    initial_state = make_state(F.array().cast("array<bigint>"), total, draws)
    return F.aggregate(quotas, initial_state, sample_quota, lambda acc: acc["drawn"])
