"""Connected components, inside one task and across a cluster."""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.session import materialize, materialize_with_metrics


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Each node's smallest set member, after joining the sets of each ``left`` and ``right``."""
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, above := roots[roots]):
            roots = above
    return roots


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for each linked node but the roots.

    ``links`` has the columns ``left`` and ``right``. The large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond", alternate until only stars are
    left. They never add links and need O(log^2 n) steps. A node's neighbours are only aggregated
    or joined, so a hub is split like any skewed key.
    """
    steps = cycle([_large_star, _small_star])
    edges = _canonical_edges(links, F.col("left"), F.col("right"))
    while True:
        edges = materialize(edges, "links")
        misplaced = (F.col("lower") > 0) & (F.col("degree") > 1)
        nodes, seen = materialize_with_metrics(
            _node_stats(edges), "nodes", open=F.count_if(misplaced)
        )
        if not seen["open"]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        edges = next(steps)(edges, nodes)


def _canonical_edges(rows: DataFrame, one: Column, other: Column) -> DataFrame:
    ends = F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
    return rows.filter(one != other).select(*ends).distinct()


def _node_stats(edges: DataFrame) -> DataFrame:
    ends = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return ends.groupBy("node").agg(
        F.min("low").alias("lowest"),
        F.count_if(F.col("low") < F.col("node")).alias("lower"),
        F.count("*").alias("degree"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node hands its higher neighbours to the lowest node that it knows."""
    return _canonical_edges(
        edges.join(nodes, F.col("low") == F.col("node")), F.col("high"), F.col("lowest")
    )


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node hands its lower neighbours to the lowest of them, and stays with that one."""
    moved = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _canonical_edges(
        edges.join(nodes, F.col("high") == F.col("node")), moved, F.col("lowest")
    )
