"""Test approximate nearest neighbor search against brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farewatch.llm import queries
from farewatch.llm.kdtree import PointIndex
from farewatch.llm.neighbors import NeighborSearch, chi_square_quantile
from tests.llm.corpus import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(results, ids, vectors, query_ids):
    """Assert that scores and ranks are correct, then return recall@5."""
    normalized = dict(
        zip(ids, vectors / np.linalg.norm(vectors, axis=1, keepdims=True), strict=True)
    )
    hits = 0
    for query_id in query_ids:
        scores = {
            vec_id: float(normalized[query_id] @ normalized[vec_id])
            for vec_id in ids
            if vec_id != query_id
        }
        rows = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(
            {row.vec_id for row in rows} & set(sorted(scores, key=scores.get)[-5:])
        )
    return hits / (5 * len(query_ids))


def test_chi_square_quantiles_match_published_values():
    actual = [chi_square_quantile(*case) for case in [(0.95, 1), (0.99, 12), (0.5, 7)]]
    assert actual == pytest.approx([3.841, 26.217, 6.346], abs=1e-3)


def test_kdtree_yields_exactly_the_points_within_radius_nearest_first():
    points = np.random.default_rng(0).standard_normal((3000, 4)).round(1)
    index = PointIndex(points)
    sq_distances = ((points - points[0]) ** 2).sum(axis=1)
    for sq_radius in (0.0, 1.505, math.inf):
        indices = np.concatenate(
            list(index.nearest_first(points[0], lambda sq_radius=sq_radius: sq_radius))
        )
        assert sorted(indices) == np.flatnonzero(sq_distances <= sq_radius).tolist()
        assert (np.diff(sq_distances[indices]) > -1e-9).all()


@pytest.mark.parametrize("spread", [0.05, 10.0])
def test_recall_across_many_regions_and_blocks(spark, spread):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((20, 32)).repeat(60, axis=0)
    vectors += spread * rng.standard_normal(vectors.shape)
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    search = NeighborSearch(sample_rows=200, block_rows=150)
    results = search.nearest(df, df.filter("vec_id % 20 = 0")).collect()
    assert (
        validate_and_compute_recall(results, range(1200), vectors, range(0, 1200, 20))
        >= 0.95
    )


def test_recall_on_sample_table(spark, sample_dir):
    rows = queries.read_corpus_table(spark, sample_dir, "embeddings").collect()
    ids = [row.vec_id for row in rows]
    vectors = np.array([row.embedding for row in rows])
    results = queries.nearest_embeddings(spark, sample_dir).collect()
    assert (
        validate_and_compute_recall(
            results, ids, vectors, [vec_id for vec_id in ids if vec_id % 50 == 0]
        )
        >= 0.9
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    rows = [
        (n, [1.0, 2.0, 3.0] if n % 3 else [float(n), -1.0, 0.5]) for n in range(300)
    ]
    df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = (
        NeighborSearch(block_rows=40)
        .nearest(df, df.filter("vec_id = 2"))
        .orderBy("rank")
    )
    assert [row.vec_id for row in result_df.collect()] == [1, 4, 5, 7, 8]


def test_supports_queries_and_candidates_of_mixed_dimensions(spark):
    rows = [
        (10 * size + n, [float(n)] + [1.0] * size)
        for size in (1, 2, 40)
        for n in range(2)
    ]
    df = spark.createDataFrame([*rows, (5, [-9.0, 1.0])], VECTOR_SCHEMA)
    results = NeighborSearch(k=1).nearest(df, df).select("query_id", "vec_id").collect()
    assert dict(results) == {5: 10, 10: 11, 11: 10, 20: 21, 21: 20, 400: 401, 401: 400}


def test_skips_unusable_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    unusable = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 2.0]),
        *[(2, [-1e-300, 0.0])] * 2,
        (None, [1.0, 0.0]),
    ]
    rows += list(enumerate(unusable, 10))
    df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    result_df = NeighborSearch().nearest(df, df.filter("vec_id = 0 OR vec_id >= 10"))
    assert sorted(map(tuple, result_df.collect())) == [(0, 1, 1, 0.0), (0, 2, 2, -1.0)]
    assert NeighborSearch().nearest(df.filter("false"), df).collect() == []
