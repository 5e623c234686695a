"""Feature engineering helpers shared by the models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.functions import ColumnOrName, column

# Knots of the piecewise linear booking curve, in days before departure.
BOOKING_CURVE_KNOTS = (3, 7, 14, 28, 56)


def clip(value: ColumnOrName, limit: float) -> Column:
    """Clip ``value`` to ``[-limit, limit]``, treating null as 0."""
    filled = F.coalesce(column(value), F.lit(0.0))
    return F.greatest(F.lit(-limit), F.least(filled, F.lit(limit)))


def ramp_features(
    days: ColumnOrName, bends: Sequence[int] = BOOKING_CURVE_KNOTS
) -> list[Column]:
    """Return a piecewise linear basis, with one ramp from 0 to 1 per knot in ``bends``."""
    return [
        F.least(F.greatest(column(days), F.lit(0)), F.lit(knot)) / knot
        for knot in bends
    ]


def weighted_sum(
    features: Sequence[Column], weights: Sequence[float], intercept: float
) -> Column:
    """Express a fitted linear model as a native column expression."""
    terms = [
        float(weight) * feature
        for weight, feature in zip(weights, features, strict=True)
    ]
    return sum(terms, F.lit(float(intercept)))


def latest_fetch_date(df: DataFrame) -> Column:
    """Return the latest fetch date in ``df`` as a literal, to allow predicate pushdown."""
    latest = df.agg(F.max("fetch_date").cast("string")).first()[0]
    return F.lit(latest).cast("date")
