"""Airport centrality (PageRank) over the graph of offered routings."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.stops import split_stops
from farewatch.session import materialize, materialize_with_metrics

DAMPING = 0.85
# Maximum relative error allowed in any score.
TOLERANCE = 1e-9
# Even plain power iteration, which shrinks the residual by the damping factor at each step,
# converges in far fewer passes.
_MAX_PASSES = 200
_STEPS_PER_PASS = 8
# SQL expressions for the reduction in the residual per unit weight of each step.
_RESIDUAL_DELTAS = [
    f"(step_{step} - step_{step + 1})" for step in range(_STEPS_PER_PASS)
]


def airport_hub_rank(prices: DataFrame) -> DataFrame:
    """Return each airport's PageRank ``score``, in-degree and out-degree.

    An edge (hop) connects two consecutive airports of a routing, including stops. Its weight is
    the number of distinct routings that contain it.
    """
    edges = materialize(_build_edges(prices), "links")
    is_hop = F.col("source") != F.col("target")
    endpoints = edges.select(
        F.col("target").alias("airport"), is_hop.alias("comes_in")
    ).unionByName(
        edges.select(F.col("source").alias("airport"), is_hop.alias("goes_out")),
        allowMissingColumns=True,
    )
    degrees = endpoints.groupBy("airport").agg(
        F.count_if("comes_in").alias("hops_in"),
        F.count_if("goes_out").alias("hops_out"),
    )
    return _page_rank(edges).join(degrees, "airport")


def _build_edges(prices: DataFrame) -> DataFrame:
    """Build the edge list, with ``share`` as the damped transition probability.

    Each airport also gets a self-loop, whose ``share`` is null.
    """
    layover = F.coalesce("layover", F.lit("")).alias("layover")
    stops = F.array_remove(split_stops("layover"), "")
    routings = (
        prices.select("origin", layover, "destination")
        .distinct()
        .select(
            F.concat(F.array("origin"), stops, F.array("destination")).alias("airports")
        )
    )
    airports = F.col("airports")
    num_hops = F.array_size("airports") - 1
    edge_pairs = F.arrays_zip(
        F.concat(F.slice(airports, 1, num_hops), airports).alias("source"),
        F.concat(F.slice(airports, 2, num_hops), airports).alias("target"),
    )
    weight = F.when(F.col("source") != F.col("target"), F.col("count"))
    return (
        routings.select(F.inline(F.array_distinct(edge_pairs)))
        .groupBy("source", "target")
        .count()
        .select(
            "source",
            "target",
            (DAMPING * weight / F.sum(weight).over(Window.partitionBy("source"))).alias(
                "share"
            ),
        )
    )


def _page_rank(edges: DataFrame) -> DataFrame:
    """Solve ``score = 1 + incoming contributions`` and normalize the scores to sum to 1.

    Teleportation and dangling nodes both contribute uniformly to all airports, so normalization
    accounts for them. ``residual`` is the score not yet assigned to an airport, and bounds the
    relative error. Plain power iteration would take over a hundred steps. Instead, each pass
    computes a few steps and applies the linear combination that minimizes the residual
    (restarted GMRES).
    """
    airports = edges.filter("share IS NULL")
    state = airports.selectExpr("source AS airport", "0D AS score", "1D AS residual")
    for _ in range(_MAX_PASSES):
        steps, gmres_weights = _run_pass(state, edges)
        # GMRES can stagnate, so fall back to unit weights, which always make progress.
        for weights in (gmres_weights, np.ones(_STEPS_PER_PASS)):
            state = _apply_step_weights(steps, weights)
            residual_norm, max_residual, total_score, baseline_norm = state.selectExpr(
                "sum(abs(residual))",
                "max(abs(residual))",
                "sum(score)",
                "sum(abs(last_step))",
            ).first()
            if total_score is None or max_residual <= TOLERANCE:
                return state.select(
                    "airport", (F.col("score") / (total_score or 1.0)).alias("score")
                )
            if residual_norm <= baseline_norm:
                break
    raise ArithmeticError(f"The hub ranks have not settled after {_MAX_PASSES} passes.")


def _run_pass(state: DataFrame, edges: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Propagate the residual along the edges for several steps.

    Return the step vectors, as columns ``step_0`` onwards, and their least-squares weights.
    """
    steps = state.selectExpr("airport", "score", "residual AS step_0")
    passthrough_cols = []
    for step in range(_STEPS_PER_PASS):
        # Self-loops carry each airport's earlier columns forward, so a step needs only one join.
        passthrough_cols += [
            F.expr(f"max(if(share IS NULL, step_{step}, NULL)) AS step_{step}")
        ]
        steps = (
            edges.join(steps, F.expr("source = airport"))
            .groupBy(F.expr("target AS airport"))
            .agg(
                F.expr("max(if(share IS NULL, score, NULL)) AS score"),
                *passthrough_cols,
                F.expr(f"coalesce(sum(share * step_{step}), 0) AS step_{step + 1}"),
            )
        )

    vectors = [*_RESIDUAL_DELTAS, "step_0"]
    pairs = [(i, j) for i in range(_STEPS_PER_PASS) for j in range(i, len(vectors))]
    dots_sql = ", ".join(
        f"coalesce(sum({vectors[i]} * {vectors[j]}), 0)" for i, j in pairs
    )
    dots_json = F.expr(f"to_json(array({dots_sql}))")
    materialized_steps, metrics = materialize_with_metrics(
        steps, "hub-rank", dots=dots_json
    )
    dots = np.zeros((len(vectors), len(vectors)))
    for (i, j), dot in zip(pairs, json.loads(metrics.get("dots", "[]"))):
        dots[i, j] = dots[j, i] = dot
    gram, rhs = dots[:-1, :-1], dots[:-1, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    weights = (
        np.linalg.lstsq(gram / np.outer(scale, scale), rhs / scale, rcond=1e-14)[0]
        / scale
    )
    return materialized_steps, weights


def _apply_step_weights(steps: DataFrame, weights: np.ndarray) -> DataFrame:
    """Update the scores and residuals with a weighted sum of the step vectors."""
    score_terms = [f"{weight}D * step_{step}" for step, weight in enumerate(weights)]
    residual_terms = [
        f"{weight}D * {delta}"
        for weight, delta in zip(weights, _RESIDUAL_DELTAS, strict=True)
    ]
    return steps.selectExpr(
        "airport",
        f"score + {' + '.join(score_terms)} AS score",
        f"step_0 - ({' + '.join(residual_terms)}) AS residual",
        f"step_{_STEPS_PER_PASS} AS last_step",
    )
