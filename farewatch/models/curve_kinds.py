"""Cluster routes by booking curve: how their fares change as departure approaches."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.operators.fares import ROUTE_KEY, relative_lows
from farewatch.session import materialize_with_metrics

NUM_CLUSTERS = 4
# Booking curve stages, as inclusive (min, max) ranges of days before departure.
STAGES = {
    "last_days": (0, 3),
    "last_week": (4, 10),
    "weeks_before": (11, 24),
    "early": (25, None),
}
LOWEST_RATIO, HIGHEST_RATIO = 0.5, 2.0


def route_curves(prices: DataFrame) -> DataFrame:
    """Return the median ratio of the daily low to the trip's typical low, per route and stage.

    Stages without observations default to 1.
    """
    stage_aggs = []
    for name, (min_days, max_days) in STAGES.items():
        days_ahead = F.col("days_ahead")
        in_stage = (
            days_ahead >= min_days
            if max_days is None
            else days_ahead.between(min_days, max_days)
        )
        ratio = F.coalesce(
            F.median(F.when(in_stage, F.col("relative_price"))), F.lit(1.0)
        )
        clipped = F.least(F.greatest(ratio, F.lit(LOWEST_RATIO)), F.lit(HIGHEST_RATIO))
        stage_aggs.append(clipped.alias(name))
    return relative_lows(prices).groupBy(*ROUTE_KEY).agg(*stage_aggs)


def cluster_booking_curves(
    prices: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each route's curve and k-means ``cluster_id``; 0 is cheapest in ``last_days``."""
    curves, metrics = materialize_with_metrics(
        route_curves(prices), "curves", routes=F.count("*")
    )
    if not metrics.get("routes"):
        return curves.withColumn("cluster_id", F.lit(0))
    features_df = curves.withColumn("features", array_to_vector(F.array(*STAGES)))
    # The block solver fails when there are fewer distinct curves than clusters.
    model = KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-5, solver="row").fit(
        features_df
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *curves.columns, cluster_ids[F.col("prediction")].alias("cluster_id")
    )
