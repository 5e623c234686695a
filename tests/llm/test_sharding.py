"""Tests for shard assignment against a sequential longest-processing-time (LPT) reference."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farewatch.llm import queries
from farewatch.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import to_sorted_tuples


def reference_greedy_sharding(sizes, num_shards):
    """Return the item sizes per shard, assigning items largest first to the least-loaded shard."""
    shard_sizes = [[] for _ in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        min(shard_sizes, key=sum).append(size)
    return shard_sizes


@given(
    st.lists(st.sampled_from([1, 2, 3, 7, 50, 400]), max_size=120), st.integers(1, 9)
)
def test_batched_assignment_matches_sequential_assignment(sizes, num_shards):
    loads = [(0, shard) for shard in range(num_shards)]
    shard_sizes = [[] for _ in range(num_shards)]
    for size, count in sorted(Counter(sizes).items(), reverse=True):
        start = 0
        for shard, end in assign_to_least_loaded(loads, size, count):
            shard_sizes[shard] += [size] * (end - start)
            start = end
    assert shard_sizes == reference_greedy_sharding(sizes, num_shards)


def test_balanced_shards_match_reference_and_slots_are_contiguous(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *[prose(n % 150, n % 150 % 9) for n in range(200)],
        *["hot"] * 100,
    ]
    rows = list(enumerate(texts))
    result = queries.balanced_shards(
        spark, write_corpus(tmp_path, rows, {}, [])
    ).collect()
    group_sizes = defaultdict(Counter)
    slots = defaultdict(list)
    for row in result:
        text = texts[row.doc_id]
        encoded = (text or "").encode()
        assert (row.size, row.text_crc32) == (len(encoded) + 1, zlib.crc32(encoded))
        group_sizes[row.shard][text] += row.size
        slots[row.shard].append(row.slot)
    assert len(result) == len(texts) and sum(map(len, group_sizes.values())) == len(
        set(texts)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    shard_sizes = [
        sorted(group_sizes[shard].values(), reverse=True) for shard in range(8)
    ]
    assert shard_sizes == reference_greedy_sharding(
        [size for sizes in shard_sizes for size in sizes], 8
    )


def test_duplicate_rows_and_null_ids_get_unique_slots_and_keep_columns(spark, tmp_path):
    rows = [(1, "aa", "en", "x")] * 3 + [
        (None, "b", None, "y"),
        (None, None, None, None),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    sharded_df = assign_shards(
        docs.withColumn("shard", F.lit("old")), 2, group=F.col("source")
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    assert to_sorted_tuples(sharded_df, "shard", "slot") == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert to_sorted_tuples(sharded_df.drop("shard", "slot")) == to_sorted_tuples(docs)

    write_shards(
        sharded_df.select("doc_id", "shard", "slot"),
        str(tmp_path / "out"),
        rows_per_file=2,
    )
    assert len(list((tmp_path / "out" / "shard=0").glob("*.parquet"))) == 2
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows)


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
