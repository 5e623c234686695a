"""Estimate each carrier's price premium over its competitors in the same searches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewatch.operators.fares import SEARCH_KEY, filter_priced_rows
from farewatch.session import cached, materialize, materialize_with_metrics

CARRIER = "marketing_carrier"
# Shrinks the effects of rare carriers towards 0 and makes the solution unique.
L2_PENALTY = 10.0
# Maximum error allowed in any effect, on the natural log scale.
TOLERANCE = 1e-7
_MAX_ITERATIONS = 10_000
# A carrier set is keyed by an order-independent 128-bit hash of its carriers.
_CARRIER_SET_KEY = ("line_up_high", "line_up_low")


def carrier_price_effects(prices: DataFrame) -> DataFrame:
    """Return each carrier's ``price_factor``, controlling for route and date effects.

    Ridge regression models the log of a carrier's lowest price in a search as a search fixed effect
    plus a carrier effect. Demeaning log prices within each search removes the fixed effects. A
    search then matters only through its set of carriers, so searches are pre-aggregated by carrier
    set and the solver never rescans them.
    """
    search_window = Window.partitionBy(*SEARCH_KEY)
    log_price = F.log("price")
    carrier_sets = materialize(
        filter_priced_rows(prices)
        .dropna(subset=CARRIER)
        .groupBy(*SEARCH_KEY, CARRIER)
        .agg(F.min("price").alias("price"))
        .select(
            CARRIER,
            (log_price - F.avg(log_price).over(search_window)).alias("premium"),
            F.count("*").over(search_window).alias("sellers"),
            *[
                F.bit_xor(F.xxhash64(F.lit(key_col), CARRIER))
                .over(search_window)
                .alias(key_col)
                for key_col in _CARRIER_SET_KEY
            ],
        )
        .groupBy(*_CARRIER_SET_KEY, "sellers", CARRIER)
        .agg(F.count("*").alias("searches"), F.sum("premium").alias("premium")),
        "line-ups",
    )
    carriers = carrier_sets.groupBy(CARRIER).agg(
        F.sum("searches").alias("observations"),
        (F.sum(F.col("searches") * (1 - 1 / F.col("sellers"))) + L2_PENALTY).alias(
            "diagonal"
        ),
        F.sum("premium").alias("residual"),
    )
    with cached(
        carrier_sets.filter(F.col("sellers") > 1).repartition(*_CARRIER_SET_KEY)
    ) as multi_carrier_sets:
        effects = _solve_conjugate_gradient(carriers, multi_carrier_sets)
    return effects.select(
        CARRIER, "observations", F.exp("effect").alias("price_factor")
    )


def _solve_conjugate_gradient(
    carriers: DataFrame, carrier_sets: DataFrame
) -> DataFrame:
    """Solve the normal equations for ``effect``, running one Spark job per iteration.

    Uses the Chronopoulos-Gear variant with a diagonal preconditioner, which needs only one
    reduction per iteration. Both dot products are collected while the state is materialized.
    """
    metric_exprs = {
        "size": F.expr("sum(residual * guess)"),
        "curvature": F.expr("sum(response * guess)"),
        "worst": F.expr("max(abs(residual))"),
    }
    state = carriers.selectExpr("*", "0D AS effect", "0D AS direction", "0D AS pull")
    prev_gamma = prev_alpha = math.inf
    for _ in range(_MAX_ITERATIONS):
        state, metrics = materialize_with_metrics(
            _apply_normal_matrix(state, carrier_sets), "effects", **metric_exprs
        )
        if (metrics.get("worst") or 0.0) <= TOLERANCE * L2_PENALTY:
            return state
        gamma = metrics["size"]
        beta = gamma / prev_gamma
        alpha = gamma / (metrics["curvature"] - beta * gamma / prev_alpha)
        prev_gamma, prev_alpha = gamma, alpha
        direction_sql = f"guess + {beta}D * direction"
        matvec_sql = f"response + {beta}D * pull"
        state = state.selectExpr(
            CARRIER,
            "observations",
            "diagonal",
            f"residual - {alpha}D * ({matvec_sql}) AS residual",
            f"effect + {alpha}D * ({direction_sql}) AS effect",
            f"{direction_sql} AS direction",
            f"{matvec_sql} AS pull",
        )
    raise ArithmeticError(
        f"The carrier effects have not converged in {_MAX_ITERATIONS} steps."
    )


def _apply_normal_matrix(state: DataFrame, carrier_sets: DataFrame) -> DataFrame:
    """Add the preconditioned residual (``guess``) and the normal matrix times it (``response``).

    The matrix has an entry for every pair of competing carriers and is never built explicitly.
    """
    preconditioned = state.selectExpr("*", "residual / diagonal AS guess")
    set_mean_sql = f"avg(guess) OVER (PARTITION BY {', '.join(_CARRIER_SET_KEY)})"
    data_terms = carrier_sets.join(preconditioned, CARRIER).selectExpr(
        CARRIER, f"searches * (guess - {set_mean_sql}) AS response"
    )
    penalty_terms = preconditioned.selectExpr("*", f"{L2_PENALTY}D * guess AS response")
    passthrough_aggs = [
        F.expr(f"max({name}) AS {name}")
        for name in preconditioned.columns
        if name != CARRIER
    ]
    return (
        penalty_terms.unionByName(data_terms, allowMissingColumns=True)
        .groupBy(CARRIER)
        .agg(*passthrough_aggs, F.expr("sum(response) AS response"))
    )
