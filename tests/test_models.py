"""Test exact model outputs against SQL or linear algebra, and predictions on held-out days."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from farewatch.models import curve_kinds, queries
from farewatch.models.carrier_effects import carrier_price_effects
from farewatch.models.fair_price import predict_fares
from farewatch.models.forecast import forecast_lowest_fares
from farewatch.models.price_drops import predict_price_drops
from tests.builders import day, loaded
from tests.support import assert_matches_sql, get_data_dir, frame

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir"]
# Model name -> (predict function, reference SQL, prediction column, trailing holdout days).
PREDICTORS = {
    "fares": (predict_fares, "models/fare_baselines", "predicted_price", 14),
    "drops": (predict_price_drops, "models/price_drop_outcomes", "drop_probability", 7),
    "forecast": (forecast_lowest_fares, "models/forecast_days", "forecast_price", 7),
}


def compute_log_errors(pdf, label_col, *prediction_cols):
    return np.log(pdf[list(prediction_cols)].div(pdf[label_col], axis=0))


@pytest.mark.parametrize("name", PREDICTORS)
@pytest.mark.parametrize(
    "days", [range(1), range(0, 40, 13), range(40)], ids=["one", "few", "flat"]
)
def test_predictions_are_finite_on_sparse_or_constant_data(spark, name, days):
    predict, _, prediction_col, _ = PREDICTORS[name]
    rows = [
        loaded(n, fetch_date=day(n), departure_time=datetime(2024, 5, 1)) for n in days
    ]
    predictions = predict(frame(spark, "price_history", rows)).toPandas()[
        prediction_col
    ]
    assert np.isfinite(predictions).all()


def test_predicted_fares_beat_route_median_baseline(spark, sample_dir):
    pdf = queries.predict_fares(spark, sample_dir).toPandas()
    log_mae = (
        compute_log_errors(pdf, "price", "predicted_price", "baseline_price")
        .abs()
        .mean()
    )
    assert log_mae.predicted_price <= 0.8 * log_mae.baseline_price


def test_price_drop_model_meets_auc_threshold(spark, sample_dir):
    pdf = queries.predict_price_drops(spark, sample_dir).toPandas()
    num_positives = pdf.dropped.sum()
    num_negatives = (~pdf.dropped).sum()
    concordant_pairs = (
        pdf.drop_probability.rank()[pdf.dropped].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert concordant_pairs / (num_positives * num_negatives) >= 0.63


@pytest.mark.parametrize(("scale", "limit"), [("sf0.01", 1.05), ("sf0.1", 0.95)])
def test_forecast_rmse_relative_to_last_price_baseline(spark, scale, limit):
    pdf = queries.forecast_lowest_fares(spark, get_data_dir(scale)).toPandas().dropna()
    log_rmse = (
        compute_log_errors(pdf, "actual_price", "forecast_price", "last_price")
        .pow(2)
        .mean()
        ** 0.5
    )
    assert log_rmse.forecast_price <= limit * log_rmse.last_price


def test_booking_curves_form_four_compact_clusters(spark, sample_dir):
    result_df = queries.cluster_booking_curves(spark, sample_dir)
    assert_matches_sql(result_df.drop("cluster_id"), "models/route_curves", sample_dir)
    pdf = result_df.toPandas()
    curves = pdf[list(curve_kinds.STAGES)]
    centroids = curves.groupby(pdf.cluster_id).mean()
    squared_distances = ((curves.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.last_days.is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == pdf.cluster_id).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((curves - curves.mean()) ** 2).to_numpy().sum()
    )


def reference_least_squares_effects(prices):
    pdf = pd.DataFrame(prices).dropna(subset="marketing_carrier").query("price > 0")
    search_keys = ["origin", "destination", pdf.departure_time.dt.date, "fetch_date"]
    log_min_prices = np.log(
        pdf.groupby([*search_keys, "marketing_carrier"]).price.min()
    )
    one_hot = pd.get_dummies(
        log_min_prices.index.get_level_values(-1), dtype=float
    ).set_index(log_min_prices.index)
    demeaned = (
        one_hot - one_hot.groupby(level=[0, 1, 2, 3]).transform("mean")
    ).to_numpy()
    regularized_gram = demeaned.T @ demeaned + 10 * np.eye(one_hot.shape[1])
    price_factors = np.exp(
        np.linalg.solve(regularized_gram, demeaned.T @ log_min_prices.to_numpy())
    )
    return zip(one_hot.columns, one_hot.sum(), price_factors, strict=True)
