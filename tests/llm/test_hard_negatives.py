"""Test hard negative mining against brute-force scoring of every row for each score window."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from farewatch.llm.blocks import query_blocks
from farewatch.llm.hard_negatives import HardNegativeMiner
from tests.llm.corpus import with_clashing_columns
from tests.support import to_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(rows, miner, every):
    quantized = {
        n: [math.floor(miner.scale * x) for x in vector] for n, vector, _ in rows
    }
    labels = {n: label for n, _, label in rows}
    triplets = []
    for anchor in [n for n in quantized if n % every == 0]:
        scores = {
            n: sum(a * b for a, b in zip(quantized[anchor], quantized[n]))
            for n in quantized
        }
        candidates = sorted(set(quantized) - {anchor}, key=lambda n: (-scores[n], n))
        negatives = [n for n in candidates if labels[n] != labels[anchor]]
        for positive in [n for n in candidates if labels[n] == labels[anchor]][
            : miner.positives
        ]:
            low, high = (
                p * scores[positive]
                for p in (miner.lowest_percent, miner.highest_percent)
            )
            in_window = [n for n in negatives if low <= 100 * scores[n] <= high]
            for rank, negative in enumerate(in_window[: miner.negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets, key=repr)


def run_miner(spark, rows, miner=HardNegativeMiner(scale=1), every=100):
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    vectors_df = vectors_df.selectExpr(
        "*", "'mine' AS id", "'mine' AS score", "'mine' AS is_anchor"
    )
    return to_sorted_tuples(miner.mine(vectors_df, F.col("vec_id") % every == 0))


@pytest.mark.parametrize(
    "miner",
    [
        HardNegativeMiner(),
        HardNegativeMiner(scale=1, block_rows=40),
        HardNegativeMiner(
            30, 3, lowest_percent=0, highest_percent=100, scale=4, block_rows=100
        ),
    ],
)
def test_triplets_match_brute_force_with_ties_and_skewed_labels_and_vectors(
    spark, configured, miner
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    vectors = np.random.default_rng(0).standard_normal((400, 6)).tolist()
    rows = [
        (n - 50, vectors[n if n % 3 else 0], max(0, n % 16 - 8)) for n in range(400)
    ]
    assert (
        run_miner(spark, rows, miner, every=10)
        == brute_force(rows, miner, every=10)
        != []
    )


def test_score_windows_can_overlap_and_have_inclusive_bounds(spark):
    rows = [(0, [1.0], 0), (1, [100.0], 0), (2, [50.0], 0), (3, [-10.0], 0)]
    rows += [(n, [float(n)], 1) for n in (91, 90, 46, 45, 30, 29, 15, 14, -5)]
    triplets = run_miner(spark, rows)
    assert [row[3] for row in triplets if row[1] == 1] == [90, 46, 45, 30]
    assert [row[3] for row in triplets if row[1] == 2] == [45, 30, 29, 15]
    assert len(triplets) == 8


def test_handles_duplicate_invalid_and_empty_input(spark):
    valid = [
        (0, [1.0, 1.0], 0),
        (1, [10.0], 0),
        (2, [2.0, 3.0, 9.0], 1),
        (3, [], 1),
        (4, [], 0),
    ]
    invalid_vectors = [None, [5.0, None], [5.0, math.nan], [5.0, -math.inf]]
    rows = [*valid, *valid, (2, [4.0, 4.0], 1), (None, [6.0], 1), (9, [6.0], None)]
    rows += [(100 * n, vector, n % 2) for n, vector in enumerate(invalid_vectors, 1)]
    assert run_miner(spark, rows) == [(0, 1, 1, 2, 10, 5), (0, 4, 1, 3, 0, 0)]
    assert (
        run_miner(spark, valid[:2])
        == run_miner(spark, valid[1:])
        == run_miner(spark, [])
        == []
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_at_int64(spark):
    big = float(2**30)
    rows = [
        (0, [big, 1.0], 0),
        (1, [big, 1.0], 0),
        (2, [big / 2, 1.0], 1),
        (3, [big / 2, 2.0], 1),
    ]
    assert (
        run_miner(spark, rows)
        == brute_force(rows, HardNegativeMiner(scale=1), 100)
        != []
    )
    overflow_rows = [
        (0, [2.0], 0),
        (1, [1e308], 0),
        (2, [float(2**61)], 1),
        (3, [-1e308], 1),
    ]
    assert run_miner(spark, overflow_rows) == [(0, 1, 1, 2, 2**63 - 1, 2**62)]


def test_hot_key_is_split_into_blocks_initialized_once_for_all_queries(
    spark, configured
):
    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(900).withColumn("key", F.greatest(F.col("id") % 9 - 6, F.lit(0)))

    def init_block(block):
        init_id = int(np.random.default_rng().integers(2**62))
        return lambda queries: [
            (n, init_id, len(block)) for n in queries["id"].to_pylist()
        ]

    schema = "id long, opening long, size long"
    pdf = query_blocks(
        df, df.where("id < 45"), ["key"], 100, init_block, schema
    ).toPandas()
    assert (
        set(pdf.groupby("id")["size"].sum()) == {100, 700} and pdf["id"].nunique() == 45
    )
    assert pdf["opening"].nunique() == 9 and pdf["size"].max() < 150


def test_rejects_invalid_settings():
    for settings in ({"positives": 0}, {"lowest_percent": 95}):
        with pytest.raises(ValueError):
            HardNegativeMiner(**settings)
