"""Success rate and latency metrics for the search API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewatch.functions.documents import is_successful_response
from farewatch.functions.times import date_of, seconds_between
from farewatch.operators.medians import high_cardinality_median
from farewatch.session import materialize

HTTP_TOO_MANY_REQUESTS = 429


def fetch_success_rates(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Compute the search success rate, first-attempt successes and median latency per fetch date.

    Replies are deduplicated and attributed to the date of their search.
    """
    is_success = is_successful_response("http_status", "body").alias("is_good")
    reply_log = replies.select(
        "reply_id", "search_id", "received_at", "http_status", is_success
    )
    attempts = reply_log.distinct()
    per_search = attempts.groupBy("search_id").agg(
        F.count("*").alias("replies"),
        F.count_if(F.col("http_status") == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        F.min_by("is_good", F.struct("received_at", "reply_id")).alias("first_try"),
        F.min(F.when(F.col("is_good"), F.col("received_at"))).alias("answered_at"),
    )
    outcomes = materialize(
        searches.join(per_search, "search_id", "left").select(
            "search_id",
            date_of("requested_at").alias("fetch_date"),
            F.coalesce("replies", F.lit(0)).alias("replies"),
            F.coalesce("throttled", F.lit(0)).alias("throttled"),
            "first_try",
            seconds_between("requested_at", "answered_at").alias("seconds"),
        ),
        "search-outcomes",
    )
    counts = outcomes.groupBy("fetch_date").agg(
        F.count("*").alias("searches"),
        F.sum("replies").alias("replies"),
        F.sum("throttled").alias("throttled"),
        F.count_if(F.col("replies") == 0).alias("silent"),
        F.count("seconds").alias("answered"),
        F.count_if("first_try").alias("first_try"),
        (F.count("seconds") / F.count("*")).alias("success_rate"),
    )
    medians = high_cardinality_median(
        outcomes.dropna(subset="seconds"),
        ["fetch_date"],
        "seconds",
        "search_id",
        "median_seconds",
    )
    return counts.join(medians, "fetch_date", "left")
