"""Predict the probability that a flight's price drops within a week."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.times import epoch_days
from farewatch.models.features import clip, ramp_features, weighted_sum
from farewatch.operators.fares import FLIGHT_KEY, daily_prices, with_travel_date
from farewatch.session import materialize_with_metrics

LOOK_AHEAD_DAYS = 7
DROP_PERCENT = 5


def predict_price_drops(prices: DataFrame) -> DataFrame:
    """Return ``dropped`` and ``drop_probability`` for the last week of prices with known outcomes.

    A logistic regression uses the days to departure and the price relative to the flight's own
    history. To avoid leakage, it trains only on labels that were final before the test period.
    """
    features_df, metrics = materialize_with_metrics(
        _build_labeled_features(prices),
        "price-series",
        last_day=F.max(epoch_days("fetch_date")),
    )
    days_ago = F.lit(metrics.get("last_day")).cast("int") - epoch_days("fetch_date")
    examples = features_df.dropna(subset="dropped")
    training = examples.filter(days_ago >= 3 * LOOK_AHEAD_DAYS)
    test = examples.filter(days_ago.between(LOOK_AHEAD_DAYS, 2 * LOOK_AHEAD_DAYS - 1))
    probability = 1 / (1 + F.exp(-_fit_log_odds(training)))
    return test.select(
        *FLIGHT_KEY,
        "fetch_date",
        "price",
        "dropped",
        probability.alias("drop_probability"),
    )


def _build_labeled_features(prices: DataFrame) -> DataFrame:
    """Return daily prices with point-in-time features and the next week's ``dropped`` label."""
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy(epoch_days("fetch_date"))
    min_future_price = (
        F.min("price")
        .over(flight_window.rangeBetween(1, LOOK_AHEAD_DAYS))
        .cast("bigint")
    )
    log_price = F.log("price")
    return with_travel_date(daily_prices(prices)).withColumns(
        {
            "dropped": 100 * min_future_price
            <= (100 - DROP_PERCENT) * F.col("price").cast("bigint"),
            "last_move": log_price - F.lag(log_price).over(flight_window),
            "above_mean": log_price - F.avg(log_price).over(flight_window),
            "above_lowest": log_price - F.min(log_price).over(flight_window),
            "days_watched": F.datediff(
                "fetch_date", F.min("fetch_date").over(flight_window)
            ),
        }
    )


def _fit_log_odds(training: DataFrame) -> Column:
    features = [
        *ramp_features(F.datediff("travel_date", "fetch_date")),
        *ramp_features("days_watched", bends=(3, 7, 14)),
        clip("last_move", 0.3),
        clip("above_mean", 0.1),
        clip("above_mean", 0.3),
        clip("above_lowest", 0.3),
    ]
    if training.isEmpty():
        return F.lit(0.0)
    examples = training.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("dropped").cast("double").alias("label"),
    )
    model = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(examples)
    return weighted_sum(features, model.coefficients.toArray(), model.intercept)
