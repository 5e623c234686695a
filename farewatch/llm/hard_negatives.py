"""Hard negative mining for contrastive training: find similar rows with a different label.

Each positive of an anchor defines a score window as a percentage range of its own score. These
windows overlap, so a top-k per window would retain and shuffle the same row several times. Instead,
the windows' upper bounds split the scores into disjoint *slots*, and each row falls in only one.
The top-k per slot is computed within each block of rows, then again when the blocks are merged. In
descending score order, a window covers its own slot followed by the lower ones, so its top-k rows
are the first rows of that suffix of slots.

The search is exact. Vectors are quantised to integers, so scores and ties do not depend on
summation order, hardware or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.llm.blocks import query_blocks
from farewatch.session import materialize

_CANDIDATE_SCHEMA = "anchor_id bigint, slot int, id bigint, score bigint"
_ANCHOR_BATCH_SIZE = 64
# Doubles represent integers exactly up to 2^53. This leaves a margin for rounding in the norms.
_FLOAT64_EXACT_LIMIT = 2.0**52
_MAX_SCORE = 2**63 - 1


@dataclass(frozen=True)
class HardNegativeMiner:
    """Mines the top ``positives`` per anchor and the top ``negatives`` per anchor-positive pair.

    A negative must score between ``lowest_percent`` and ``highest_percent`` of the positive's
    score, inclusive. Lower scores give little training signal, and higher ones are often
    mislabelled positives. Each component x is quantised to floor(``scale`` * x). A task holds about
    ``block_rows`` vectors.
    """

    positives: int = 5
    negatives: int = 10
    lowest_percent: int = 30
    highest_percent: int = 90
    scale: int = 256
    block_rows: int = 16_384

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives, self.block_rows) < 1:
            raise ValueError("Positives, negatives and block rows must be at least 1.")
        if not 0 <= self.lowest_percent <= self.highest_percent <= 100:
            raise ValueError("The window must lie between 0 and 100 percent.")

    def mine(self, vectors: DataFrame, is_anchor: Column) -> DataFrame:
        """Mine triplets for the anchors among rows of ``vec_id``, ``embedding`` and integer ``label``.

        Returns ``anchor_id``, ``positive_id``, one-based ``rank``, ``negative_id``,
        ``positive_score`` and ``negative_score``. A score is the inner product with the anchor;
        ranking is by descending score, then ascending id. An anchor is never its own positive, and
        pairs with no negative in their window are omitted. Empty input produces empty output.

        Rows with a null id, label or vector, or a null or non-finite component, are dropped.
        Duplicate ids are deduplicated, keeping the smallest label and vector. Shorter vectors are
        zero-padded, and scores are clamped to the 64-bit range.
        """
        rows = materialize(
            _filter_valid_vectors(vectors, is_anchor), "labelled-vectors"
        )
        anchors = rows.filter("is_anchor")
        positives = materialize(self._positives(rows, anchors), "positives")
        score_bounds = positives.groupBy(F.col("anchor_id").alias("id")).agg(
            F.sort_array(F.collect_list("upper"), asc=False).alias("uppers"),
            F.min("lower").alias("lowest"),
        )
        slots = self._slots(rows, anchors.join(score_bounds, "id"))
        return self._answer_windows(
            positives.join(slots, ["anchor_id", "slot"], "left")
        )

    def _positives(self, rows: DataFrame, anchors: DataFrame) -> DataFrame:
        """Return each positive with its window bounds, ``lower`` and ``upper``, and top ``slot``."""
        scale, k = self.scale, self.positives

        def make_searcher(block: pa.Table) -> partial:
            return partial(_Block(block, scale).best_positives, k)

        candidates = query_blocks(
            rows, anchors, ["label"], self.block_rows, make_searcher, _CANDIDATE_SCHEMA
        )
        score = F.col("score").cast("decimal(19, 0)")
        return _top_k_per_slot(candidates, self.positives).select(
            "anchor_id",
            (F.col("place") - 1).alias("slot"),
            F.col("id").alias("positive_id"),
            F.col("score").alias("positive_score"),
            F.ceil(score * self.lowest_percent / 100).cast("bigint").alias("lower"),
            F.floor(score * self.highest_percent / 100).cast("bigint").alias("upper"),
        )

    def _slots(self, rows: DataFrame, anchors: DataFrame) -> DataFrame:
        """Collect the top negatives of each non-empty slot into a ranked ``best`` array."""
        scale, k = self.scale, self.negatives

        def make_searcher(block: pa.Table) -> partial:
            return partial(_Block(block, scale).best_negatives, k)

        candidates = query_blocks(
            rows, anchors, [], self.block_rows, make_searcher, _CANDIDATE_SCHEMA
        )
        ranked_negatives = F.sort_array(
            F.collect_list(F.struct("place", "id", "score"))
        )
        top_k = _top_k_per_slot(candidates, self.negatives)
        return top_k.groupBy("anchor_id", "slot").agg(ranked_negatives.alias("best"))

    def _answer_windows(self, slots: DataFrame) -> DataFrame:
        """Select the top negatives for each positive's score window.

        Slots are disjoint and in descending score order, so concatenating their lists merges them.
        """
        lowest_scores_first = Window.partitionBy("anchor_id").orderBy(F.desc("slot"))
        suffix = F.flatten(F.reverse(F.collect_list("best").over(lowest_scores_first)))
        merged = slots.withColumn("best", F.slice(suffix, 1, self.negatives))
        return (
            merged.select("*", F.posexplode("best").alias("before", "negative"))
            .filter(F.col("negative.score") >= F.col("lower"))
            .select(
                "anchor_id",
                "positive_id",
                (F.col("before") + 1).alias("rank"),
                F.col("negative.id").alias("negative_id"),
                "positive_score",
                F.col("negative.score").alias("negative_score"),
            )
        )


class _Block:
    """Combiner that finds each anchor's top-k candidates in one block of rows, sorted by id."""

    def __init__(self, rows: pa.Table, scale: int):
        rows = rows.sort_by("id")
        self._scale = scale
        self._ids = rows["id"].to_numpy()
        self._labels = rows["label"].to_numpy()
        self._matrices = list(_quantise_vectors(rows["vector"], scale))

    def best_positives(self, k: int, anchors: pa.Table) -> Iterator[tuple]:
        """Yield the top ``k`` other rows for each anchor with this block's label, all in slot 0."""
        for anchor, scores in self._scored(anchors):
            for candidate in self._best(scores, self._ids != anchor["id"], k):
                yield anchor["id"], 0, *candidate

    def best_negatives(self, k: int, anchors: pa.Table) -> Iterator[tuple]:
        """Yield the top ``k`` rows with a different label for each anchor and slot.

        A slot spans from its own upper bound down to the next slot's upper bound.
        """
        for anchor, scores in self._scored(anchors):
            unassigned = (self._labels != anchor["label"]) & (
                scores >= anchor["lowest"]
            )
            for slot, upper in reversed(list(enumerate(anchor["uppers"]))):
                in_slot = unassigned & (scores <= upper)
                unassigned ^= in_slot
                for candidate in self._best(scores, in_slot, k):
                    yield anchor["id"], slot, *candidate

    def _best(self, scores: np.ndarray, mask: np.ndarray, k: int) -> Iterator[tuple]:
        indices = np.flatnonzero(mask)
        if len(indices) > k:
            indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
        indices = indices[np.argsort(-scores[indices], kind="stable")[:k]]
        return zip(self._ids[indices].tolist(), scores[indices].tolist(), strict=True)

    def _scored(self, anchors: pa.Table) -> Iterator[tuple[dict, np.ndarray]]:
        for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE):
            batch = anchors.slice(start, _ANCHOR_BATCH_SIZE)
            scores = np.empty((len(batch), len(self._ids)), np.int64)
            for anchor_indices, anchor_matrix in _quantise_vectors(
                batch["vector"], self._scale
            ):
                for row_indices, row_matrix in self._matrices:
                    scores[np.ix_(anchor_indices, row_indices)] = _inner_products(
                        anchor_matrix, row_matrix
                    )
            yield from zip(
                batch.drop_columns("vector").to_pylist(), scores, strict=True
            )


def _quantise_vectors(
    vectors: pa.ChunkedArray, scale: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by length and yield each group's indices and quantised float64 matrix."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        components = pc.list_flatten(vectors.take(indices)).to_numpy().astype(float)
        with np.errstate(over="ignore"):
            quantised = np.nan_to_num(np.floor(scale * components))
        yield indices, quantised.reshape(len(indices), length)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using Python integers where float64 could lose precision."""
    common_dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :common_dim], right[:, :common_dim]
    with np.errstate(over="ignore", invalid="ignore"):
        products = (left @ right.T).astype(np.int64)
        bounds = np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    for row, column in np.argwhere(bounds > _FLOAT64_EXACT_LIMIT):
        exact = sum(
            int(a) * int(b) for a, b in zip(left[row], right[column], strict=True)
        )
        products[row, column] = max(-_MAX_SCORE, min(exact, _MAX_SCORE))
    return products


def _top_k_per_slot(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per slot, ranked in ``place``. Spark also limits before the shuffle."""
    window = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return candidates.withColumn("place", F.row_number().over(window)).filter(
        F.col("place") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    values = F.struct(F.col("label").cast("bigint").alias("label"), F.col("embedding"))
    return (
        vectors.filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_finite)
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(F.min(values).alias("first"), F.bool_or(is_anchor).alias("is_anchor"))
        .select(
            "id", "first.label", F.col("first.embedding").alias("vector"), "is_anchor"
        )
    )
