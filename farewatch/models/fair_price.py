"""Predict an offer's fair price from historical offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.models.features import BOOKING_CURVE_KNOTS, clip, latest_fetch_date
from farewatch.operators.fares import ROUTE_KEY, filter_priced_rows
from farewatch.operators.frames import null_safe_join
from farewatch.operators.medians import low_cardinality_median, overall_median
from farewatch.session import materialize, empty_dataframe

TEST_DAYS = 14
# Grouping keys for each effect, from coarsest to finest.
EFFECT_KEYS = (
    ["booking_stage", "num_stops", "weekday"],
    ["marketing_carrier"],
    [*ROUTE_KEY, "num_stops"],
    [*ROUTE_KEY, "marketing_carrier", "flight_number"],
)
# Fallback keys for unseen routes, using journey duration as a proxy for distance.
SIMILAR_JOURNEY_KEYS = ["length", "num_stops"]
# Each effect is shrunk towards 0 by this many zero-valued pseudo-observations.
PRIOR_ROWS = 10
# Mistake fares and inflated prices are clipped to this log deviation from the route median.
MAX_LOG_DEVIATION = 1.0

_OUTPUT_SCHEMA = "id bigint, price int, baseline_price double, predicted_price double"


def predict_fares(prices: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Predict offer prices for the last ``test_days`` days, training on all earlier offers.

    Log price is modelled as the log route median plus one effect per entry of ``EFFECT_KEYS``. Each
    effect is the smoothed group mean of the residuals from the preceding effects. The model is a
    set of lookup tables applied with joins, so it scales with the number of routes and flights.
    ``baseline_price`` is the route's training median, falling back to the global median.
    """
    offers = _with_features(filter_priced_rows(prices))
    is_training = F.col("fetch_date") <= F.date_sub(
        latest_fetch_date(offers), test_days
    )
    training = offers.filter(is_training)
    global_median = overall_median(training, "price")
    if global_median is None:
        return empty_dataframe(prices.sparkSession, _OUTPUT_SCHEMA)
    medians = materialize(
        low_cardinality_median(training, ROUTE_KEY, "price", "route_median"), "medians"
    )

    # Pre-aggregate offers with identical features so that fitting does not rescan the raw rows.
    feature_cols = dict.fromkeys(
        name for keys in (*EFFECT_KEYS, SIMILAR_JOURNEY_KEYS) for name in keys
    )
    deviation = clip(F.log(F.col("price") / F.col("route_median")), MAX_LOG_DEVIATION)
    residuals = materialize(
        null_safe_join(training, medians, ROUTE_KEY)
        .groupBy(*feature_cols, "route_median")
        .agg(F.avg(deviation).alias("unexplained"), F.count("*").alias("weight")),
        "cells",
    )
    fallback_levels = residuals.groupBy(*SIMILAR_JOURNEY_KEYS).agg(
        _smoothed_mean(F.log("route_median")).alias("usual_level")
    )
    test = null_safe_join(offers.filter(~is_training), medians, ROUTE_KEY, "left")
    test = null_safe_join(
        test, fallback_levels, SIMILAR_JOURNEY_KEYS, "left"
    ).withColumn(
        "estimate",
        F.coalesce(F.log("route_median"), "usual_level", F.log(F.lit(global_median))),
    )
    for keys in EFFECT_KEYS:
        effect = _smoothed_mean(F.col("unexplained"), PRIOR_ROWS).alias("effect")
        effects = materialize(residuals.groupBy(*keys).agg(effect), "effects")
        residuals = _apply_effects(residuals, effects, keys, "unexplained", sign=-1)
        test = _apply_effects(test, effects, keys, "estimate", sign=1)
    return test.select(
        "id",
        "price",
        F.coalesce("route_median", F.lit(global_median)).alias("baseline_price"),
        F.exp("estimate").alias("predicted_price"),
    )


def _with_features(offers: DataFrame) -> DataFrame:
    days_ahead = F.datediff("travel_date", "fetch_date")
    return offers.withColumns(
        {
            "weekday": F.weekday("travel_date"),
            "booking_stage": sum(
                (days_ahead > knot).cast("int") for knot in BOOKING_CURVE_KNOTS
            ),
            "length": F.floor(
                4 * F.log(F.when(F.col("duration") > 0, F.col("duration")))
            ),
        }
    )


def _smoothed_mean(value: Column, prior_rows: int = 0) -> Column:
    return F.sum(value * F.col("weight")) / (F.sum("weight") + prior_rows)


def _apply_effects(
    df: DataFrame, effects: DataFrame, keys: list[str], value_col: str, sign: int
) -> DataFrame:
    adjustment = sign * F.coalesce("effect", F.lit(0.0))
    joined = null_safe_join(df, effects, keys, "left")
    return joined.withColumn(value_col, F.col(value_col) + adjustment).drop("effect")
