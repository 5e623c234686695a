"""Approximate nearest neighbour search by cosine similarity, using stable projections and kd-trees.

This follows Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index". Unit vectors are projected onto a few Gaussian directions, so
the ratio of squared projected distance to squared true distance has a chi-square distribution. A
query scans candidates in order of projected distance and scores them on the full vectors. It stops
early once, at the chosen confidence, no remaining candidate can beat its current k-th result.

The upper levels of the kd-tree are fitted on a sample and partition the rows into regions. A query
searches its own region first, then any other regions that the stopping test cannot prune. In each
phase, every vector is shuffled once and each block's tree is built once and reused for all queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.blocks import query_blocks
from farewatch.llm.kdtree import KdTree, PointIndex
from farewatch.session import materialize, empty_dataframe

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, score double"
_NO_SCORE = -2.0
# Prevents rounding errors from pruning rows that tie with the k-th result.
_EPSILON = 1e-12


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) for ``probability`` by bisection."""

    def cdf(value: float) -> float:
        exponents = [degrees_of_freedom / 2 + n for n in range(int(value) + 100)]
        half = value / 2
        return sum(
            math.exp(a * math.log(half) - half - math.lgamma(a + 1)) for a in exponents
        )

    low, high = 0.0, 10.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


@dataclass(frozen=True)
class NeighborSearch:
    """Approximate k-NN search that finds each true neighbour with probability >= ``confidence``.

    Regions are fitted on at most ``sample_rows`` vectors, but all vectors are indexed. Each task
    holds about ``block_rows`` vectors.
    """

    k: int = 5
    confidence: float = 0.98
    projections: int = 12
    sample_rows: int = 50_000
    block_rows: int = 16_384
    seed: int = 0

    def nearest(self, vectors: DataFrame, queries: DataFrame) -> DataFrame:
        """Return the top ``k`` matches as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        ``score`` is the exact cosine similarity. Both inputs need ``vec_id`` and ``embedding``. A
        query never matches its own id, and ties are broken by the smaller id. Rows are dropped if
        the id is null, or the vector is null, zero or has a null or non-finite component. A query
        searches all vectors of its own dimension, as the cosine is undefined for the others. An id
        with several vectors is returned once with its best score, and uses its smallest vector as
        a query. The result is empty if either input is empty.
        """
        vectors = _filter_valid_vectors(vectors)
        if not (count := vectors.count()):
            return empty_dataframe(vectors.sparkSession, _RESULT_SCHEMA)
        threshold = chi_square_quantile(self.confidence, self.projections)
        space = _ProjectionSpace(self.projections, self.seed, threshold)
        region_tree = self._regions(vectors, count, space)

        @F.arrow_udf("bigint")
        def assign_region(vector: pa.Array) -> pa.Array:
            return pa.array(region_tree.leaves_of(space.project(vector)))

        @F.arrow_udf("array<bigint>")
        def find_candidate_regions(vector: pa.Array, min_score: pa.Array) -> pa.Array:
            bounds = zip(
                space.project(vector),
                map(space.reach, min_score.to_pylist()),
                strict=True,
            )
            region_ids = [
                np.flatnonzero(region_tree.leaf_distances(point) <= bound)
                for point, bound in bounds
            ]
            return pa.array(region_ids, pa.list_(pa.int64()))

        partition_cols = {"length": F.size("vector"), "region": assign_region("vector")}
        index = materialize(vectors.withColumns(partition_cols), "index")
        query_df = (
            _filter_valid_vectors(queries)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        query_df = materialize(query_df.withColumns(partition_cols), "queries")
        local_matches = self._search(
            index, query_df.withColumn("floor", F.lit(_NO_SCORE)), space
        )
        local_matches = materialize(self._ranked(local_matches), "home-neighbors")

        kth_scores = local_matches.filter(F.col("rank") == self.k).select(
            F.col("query_id").alias("id"), "score"
        )
        bounded_queries = query_df.join(kth_scores, "id", "left").withColumn(
            "floor", F.coalesce("score", F.lit(_NO_SCORE))
        )
        other_regions = F.array_remove(
            find_candidate_regions("vector", "floor"), F.col("region")
        )
        probes = bounded_queries.withColumn("region", F.explode(other_regions)).drop(
            "score"
        )
        cross_region_matches = self._search(index, materialize(probes, "visits"), space)
        return self._ranked(
            local_matches.drop("rank").unionByName(cross_region_matches)
        )

    def _regions(
        self, vectors: DataFrame, count: int, space: _ProjectionSpace
    ) -> KdTree:
        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = [point.tobytes() for point in space.project(batch["vector"])]
                yield pa.record_batch(
                    [batch["id"], pa.array(points, pa.binary())], ["id", "point"]
                )

        sampled_df = vectors.filter(
            F.pmod(F.xxhash64("id"), F.lit(count)) < self.sample_rows
        )
        points = sampled_df.mapInArrow(project_batches, "id bigint, point binary")
        sample = (
            points.orderBy(F.xxhash64("id"), "point").limit(self.sample_rows).collect()
        )
        coordinates = np.frombuffer(b"".join(row.point for row in sample))
        depth = min(
            KdTree.depth_for(count, self.block_rows), KdTree.depth_for(len(sample), 4)
        )
        return KdTree(coordinates.reshape(-1, self.projections), depth)

    def _search(
        self, index: DataFrame, probes: DataFrame, space: _ProjectionSpace
    ) -> DataFrame:
        """Return each block's top matches for every query that probes the block's region."""
        k = self.k

        def build_searcher(rows: pa.Table) -> Callable:
            return _Block(rows, space, k).search

        keys = ["length", "region"]
        return query_blocks(
            index, probes, keys, self.block_rows, build_searcher, _CANDIDATE_SCHEMA
        )

    def _ranked(self, candidates: DataFrame) -> DataFrame:
        best_scores = candidates.groupBy("query_id", "vec_id").agg(
            F.max("score").alias("score")
        )
        window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(window).alias("rank")
        ranked = best_scores.select("query_id", rank, "vec_id", "score")
        return ranked.filter(F.col("rank") <= self.k)


@dataclass(frozen=True)
class _ProjectionSpace:
    """A Gaussian random projection and the chi-square ``threshold`` of its stopping test."""

    projections: int
    seed: int
    threshold: float

    def directions(self, dim: int) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal((dim, self.projections))

    def project(self, vectors: pa.Array) -> np.ndarray:
        dims = vectors.value_lengths().to_numpy()
        points = np.empty((len(vectors), self.projections))
        for dim in np.unique(dims):
            mask = dims == dim
            points[mask] = _units(vectors.filter(mask)) @ self.directions(dim)
        return points

    def reach(self, score: float) -> float:
        """Return the squared projected distance beyond which no row is expected to score as high."""
        return (
            math.inf
            if score == _NO_SCORE
            else self.threshold * (2 - 2 * score + _EPSILON)
        )


class _TopK:
    """Tracks the ``k`` highest-scoring distinct ids for one query, with ``floor`` as the cutoff."""

    def __init__(self, k: int, min_score: float):
        self.k, self.floor, self.scores = k, min_score, {}

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = np.flatnonzero(scores >= self.floor)
        candidates = zip(
            (-scores[eligible]).tolist(), ids[eligible].tolist(), strict=True
        )
        existing = [(-score, vec_id) for vec_id, score in self.scores.items()]
        self.scores = {}
        for neg_score, vec_id in sorted([*candidates, *existing]):
            self.scores.setdefault(vec_id, -neg_score)
            if len(self.scores) == self.k:
                self.floor = -neg_score
                break


class _Block:
    """A block of same-dimension vectors, with the lower kd-tree levels over their projections."""

    def __init__(self, rows: pa.Table, space: _ProjectionSpace, k: int):
        rows = rows.sort_by("id")
        self._space, self._k = space, k
        self._ids = rows["id"].to_numpy()
        self._units = _units(rows["vector"].combine_chunks())
        self._directions = space.directions(self._units.shape[1])
        self._index = PointIndex(self._units @ self._directions)

    def search(self, queries: pa.Table) -> Iterator[tuple]:
        """Yield ``(query_id, vec_id, score)`` for each query's top matches at or above ``floor``."""
        unit_vectors = _units(queries["vector"].combine_chunks())
        for query, unit_vector in zip(
            queries.select(["id", "floor"]).to_pylist(), unit_vectors, strict=True
        ):
            top_k = self._verify(
                query["id"], unit_vector, _TopK(self._k, query["floor"])
            )
            yield from (
                (query["id"], vec_id, score) for vec_id, score in top_k.scores.items()
            )

    def _verify(self, query_id: int, unit_vector: np.ndarray, top_k: _TopK) -> _TopK:
        point = unit_vector @ self._directions
        for batch in self._index.nearest_first(
            point, lambda: self._space.reach(top_k.floor)
        ):
            candidates = batch[self._ids[batch] != query_id]
            # Unlike a BLAS product, einsum rounds identical rows identically, which preserves ties.
            scores = np.einsum("ij,j->i", self._units[candidates], unit_vector)
            top_k.offer(self._ids[candidates], scores.clip(-1, 1))
        return top_k


def _units(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    df = vectors.selectExpr("CAST(vec_id AS bigint) AS id", "embedding AS vector")
    is_valid_vector = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return df.filter(F.col("id").isNotNull() & is_valid_vector)
