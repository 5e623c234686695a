"""Forecast the lowest fare of each tracked trip."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewatch.functions.times import epoch_days
from farewatch.models.features import clip, ramp_features, weighted_sum
from farewatch.operators.fares import ROUTE_KEY, TRIP_KEY, daily_lows
from farewatch.session import cached, materialize_with_metrics

HORIZON_DAYS = 7
# Maximum forecast change from the last price, on the natural log scale.
MAX_LOG_CHANGE = 5.0


def forecast_lowest_fares(prices: DataFrame) -> DataFrame:
    """Backtest the last week, returning each day's forecast alongside its ``actual_price``.

    A regression trained on earlier days adjusts a trip's ``last_price`` for the overall booking
    curve and for mean reversion towards the trip's recent lows and the route average. Mean
    reversion also corrects for mistake fares.
    """
    lows, metrics = materialize_with_metrics(
        _with_forecast_features(daily_lows(prices)),
        "lows",
        last_day=F.max(epoch_days("fetch_date")),
    )
    cutoff = F.date_from_unix_date(
        F.lit(metrics.get("last_day")).cast("int") - HORIZON_DAYS
    )
    log_change = _fit_log_change(
        _explode_future_lows(lows.filter(F.col("fetch_date") <= cutoff))
    )

    no_next_by_cutoff = F.col("next_date").isNull() | (F.col("next_date") > cutoff)
    is_last_known = (F.col("fetch_date") <= cutoff) & no_next_by_cutoff
    factor = F.exp(clip(log_change, MAX_LOG_CHANGE))
    forecast_dates = F.sequence(F.date_add(cutoff, 1), F.date_add(cutoff, HORIZON_DAYS))
    forecasts = (
        lows.filter(
            is_last_known & (F.col("fetch_date") > F.date_sub(cutoff, HORIZON_DAYS))
        )
        .withColumn("forecast_date", F.explode(forecast_dates))
        .filter(F.col("forecast_date") <= F.col("travel_date"))
        .select(
            *TRIP_KEY,
            "forecast_date",
            F.col("lowest_price").alias("last_price"),
            (F.col("lowest_price") * factor).alias("forecast_price"),
        )
    )
    actuals = lows.filter(F.col("fetch_date") > cutoff).select(
        *TRIP_KEY,
        F.col("fetch_date").alias("forecast_date"),
        F.col("lowest_price").alias("actual_price"),
    )
    return forecasts.join(actuals, [*TRIP_KEY, "forecast_date"], "left").select(
        *TRIP_KEY, "forecast_date", "last_price", "actual_price", "forecast_price"
    )


def _with_forecast_features(lows: DataFrame) -> DataFrame:
    """Add each daily low's log gap to point-in-time route and trip baselines."""
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("fetch_date")
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("fetch_date")
    log_price = F.log("lowest_price")
    lag_1 = F.lag(log_price).over(trip_window)
    lag_2 = F.lag(log_price, 2).over(trip_window)
    lower = F.least(log_price, lag_1)
    upper = F.greatest(log_price, lag_1)
    median_of_three = F.greatest(lower, F.least(upper, lag_2))
    return lows.withColumn(
        "below_route", F.avg(log_price).over(route_window) - log_price
    ).withColumns(
        {
            "below_week": F.avg(log_price).over(trip_window.rowsBetween(-6, 0))
            - log_price,
            "below_middle": F.when(lag_2.isNotNull(), median_of_three - log_price),
            "next_date": F.lead("fetch_date").over(trip_window),
        }
    )


def _explode_future_lows(lows: DataFrame) -> DataFrame:
    """Pair each daily low with the trip's next ``HORIZON_DAYS`` lows, one pair per row.

    The future low is returned as ``forecast_date`` and ``actual_price``.
    """
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("fetch_date")
    target = F.struct(
        F.col("fetch_date").alias("forecast_date"),
        F.col("lowest_price").alias("actual_price"),
    )
    future_lows = F.array(
        *[
            F.lead(target, offset + 1).over(trip_window)
            for offset in range(HORIZON_DAYS)
        ]
    )
    return (
        lows.withColumn("following", future_lows)
        .select(*lows.columns, F.inline("following"))
        .filter(F.col("forecast_date") <= F.col("travel_date"))
    )


def _fit_log_change(examples: DataFrame) -> Column:
    forecast_ramps = ramp_features(F.datediff("travel_date", "forecast_date"))
    current_ramps = ramp_features(F.datediff("travel_date", "fetch_date"))
    features = [
        after - before
        for after, before in zip(forecast_ramps, current_ramps, strict=True)
    ]
    # Fit separate weights for small gaps (noise) and large gaps (pricing errors).
    for gap_col, threshold in (
        ("below_middle", 0.3),
        ("below_week", 0.3),
        ("below_route", 0.6),
    ):
        features += [
            clip(gap_col, threshold),
            clip(gap_col, MAX_LOG_CHANGE) - clip(gap_col, threshold),
        ]
    training = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.log(F.col("actual_price") / F.col("lowest_price")).alias("label"),
    )
    with cached(training):
        if training.isEmpty():
            return F.lit(0.0)
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training)
    return weighted_sum(features, model.coefficients.toArray(), model.intercept)
