"""Test source mixing against reference water-filling, and the distribution of quota splits."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewatch.llm import queries
from farewatch.llm.hypergeometric import sample_hypergeometric, split_quotas
from farewatch.llm.mixing import Mixer, named_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples

SOURCES = ["", "B", "a", "b", "~", "é", "￿", "😀", None]


def reference_capped_allocation(sizes, weights, total):
    """Allocate ``total`` by weight, cap each source at twice its size and redistribute the rest."""
    capped = set()
    while True:
        remaining = total - sum(2 * sizes[source] for source in capped)
        weight_sum = sum(weights[source] for source in sizes if source not in capped)
        targets = {
            s: 2 * sizes[s] if s in capped else remaining * weights[s] / weight_sum
            for s in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_samples_follow_hypergeometric_distribution(spark):
    def sample(successes, population, draws):
        params = [F.lit(n).cast("long") for n in (successes, population, draws)]
        return np.array(
            spark.range(4000)
            .select(sample_hypergeometric(*params, F.col("id")))
            .collect()
        )

    observed = Counter(sample(7, 10, 6).ravel().tolist())
    pmf = {
        k: math.comb(7, k) * math.comb(3, 6 - k) / math.comb(10, 6) for k in range(3, 7)
    }
    assert {k: count / 4000 for k, count in observed.items()} == pytest.approx(
        pmf, abs=0.025
    )
    samples = sample(3_000, 10**12, 5 * 10**11)
    assert (samples.mean(), samples.var()) == (
        pytest.approx(1500, abs=2),
        pytest.approx(750, rel=0.1),
    )


def split(spark, quotas, shards, **options):
    quotas_df = spark.createDataFrame(
        list(enumerate(quotas)), "number int, quota bigint"
    )
    allocations = dict(split_quotas(quotas_df, shards, seed=1, **options).collect())
    return np.array([allocations[quota_id] for quota_id in range(len(quotas))]).T


def test_splitting_many_quotas_matches_uniform_shuffle_variance(spark):
    counts = split(spark, [8] * 20_000, 2)
    assert (counts.sum(axis=0) == 8).all() and counts.sum(axis=1).tolist() == [
        80_000
    ] * 2
    assert counts[0].var() == pytest.approx(8 / 4, rel=0.05)
    assert counts[0].reshape(-1, 100).sum(axis=1).var() == pytest.approx(
        800 / 4, rel=0.3
    )


@pytest.mark.parametrize(("shards", "bundle"), [(1, 128), (5, 2), (300, 128)])
def test_split_preserves_quota_totals_and_balances_shards(spark, shards, bundle):
    quotas = [0, 1, 17, 4000, 3]
    counts = split(spark, quotas, shards, bundle_quotas=bundle)
    assert counts.sum(axis=0).tolist() == quotas and counts.min() >= 0
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_sampled_size_per_source_is_within_half_a_document_of_target(spark, tmp_path):
    rows = [
        (n, prose(n, n % 23), None, SOURCES[int(math.sqrt(n)) % 9]) for n in range(600)
    ]
    rows += [
        (1000 + n, text, None, "odd") for n, text in enumerate(EDGE_CASE_TEXTS[:9])
    ]
    rows += [(2000, None, None, "void"), (2001, EDGE_CASE_TEXTS[10], None, "odd")]
    word_counts = {
        row[0]: len(re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")) for row in rows
    }
    source_by_doc_id = {row[0]: row[3] for row in rows}
    sizes = Counter()
    for doc_id, size in word_counts.items():
        sizes[source_by_doc_id[doc_id]] += size
    sorted_sources = [*sorted(source for source in sizes if source is not None), None]
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    targets = reference_capped_allocation(sizes, weights, 1.5 * sizes.total())

    results = queries.source_mixture(
        spark, write_corpus(tmp_path, rows, {}, [])
    ).collect()
    sampled_sizes = Counter()
    for row in results:
        source = source_by_doc_id[row.doc_id]
        assert (row.size, row.source_size) == (word_counts[row.doc_id], sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken in (0, row.size, 2 * row.size)
        assert row.taken == row.size * len(re.findall("[0-7]", row.shards))
        sampled_sizes[source] += row.taken
    assert len(results) == len(rows)
    assert all(abs(sampled_sizes[source] - targets[source]) <= 11 for source in sizes)


def test_shards_sample_disjoint_blocks_regardless_of_partitioning(spark, configured):
    rows = [
        (n, "w " * 10, None, ["hot", "hot", "cold", "unwanted"][n % 4])
        for n in range(1200)
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    mixer = Mixer(share=1.0, shards=3, block_size=40)
    weights = named_weights({"hot": 1, "cold": 3})
    plan = mixer.plan(docs_df, weights)
    mixed_df = mixer.draw(docs_df, plan)
    assert mixed_df.columns == [*docs_df.columns, "shard", "position"]
    assert to_sorted_tuples(mixed_df.groupBy("source").count()) == [
        ("cold", 600),
        ("hot", 600),
    ]
    assert all(
        320 < count < 480 for _, count in mixed_df.groupBy("shard").count().collect()
    )
    assert mixed_df.select("position").distinct().count() == 1200
    assert not re.search(
        "Python|Pandas|Arrow", mixed_df._jdf.queryExecution().toString()
    )

    expected = to_sorted_tuples(mixed_df, "doc_id", "shard", "position")
    configured({"spark.sql.shuffle.partitions": "3"})
    rerun_df = mixer.draw(docs_df, mixer.plan(docs_df.repartition(2), weights))
    assert to_sorted_tuples(rerun_df, "doc_id", "shard", "position") == expected


def test_duplicate_rows_and_null_ids_are_sampled_as_groups(spark):
    docs_df = documents(spark, [(None, "a b"), (None, "a b"), (1, "c"), (1, "c")])
    mixer = Mixer(share=9.0, shards=2)
    assert to_sorted_tuples(
        mixer.draw(docs_df, mixer.plan(docs_df, F.lit(1))), "text"
    ) == to_sorted_tuples(docs_df.union(docs_df), "text")


def test_long_document_is_counted_and_sampled_without_truncation(spark, tmp_path):
    rows = [(n, EDGE_CASE_TEXTS[9], None, "long") for n in range(2)]
    result_df = queries.source_mixture(spark, write_corpus(tmp_path, rows, {}, []))
    assert to_sorted_tuples(result_df, "size", "taken") == [
        (70_000, 140_000),
        (70_000, 70_000),
    ]
