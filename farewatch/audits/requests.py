"""Audits of the requests that produced the landed responses.

An object key contains only the route and dates. A response for a different currency, cabin or
passenger count therefore overwrites the default search's response, and its prices are loaded into
the price table without being flagged.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.operators.searches import PARAMETERS, answer_per_search, object_key

_DEFAULT_PARAMS = {
    column: default for _, column, default in PARAMETERS if default is not None
}


def get_landed_requests(
    searches: DataFrame, replies: DataFrame, details: DataFrame
) -> DataFrame:
    """Return the latest answered search, its reply and any parameter mismatches per object key.

    ``nonstandard`` lists the sent parameters that differ from their defaults, and ``altered`` those
    that differ from what the search requested. Both are empty if there are no mismatches, and null
    if the request was not recorded. ``replaced_standard`` is true if a later search overwrote the
    response to a search with default parameters.
    """
    default_params = {name: F.lit(default) for name, default in _DEFAULT_PARAMS.items()}
    requested_params = {
        name: F.coalesce(name, default) for name, default in default_params.items()
    }
    answered = (
        searches.withColumn("object_key", object_key())
        .dropna(subset="object_key")
        .join(answer_per_search(replies).dropna(subset="reply_id"), "search_id")
        .join(
            details.select("reply_id", F.struct(*_DEFAULT_PARAMS).alias("sent")),
            "reply_id",
            "left",
        )
        .withColumns(
            {
                "nonstandard": _mismatched_params(default_params),
                "altered": _mismatched_params(requested_params),
            }
        )
    )
    sort_key = F.struct("requested_at", "search_id")
    latest_request = F.max_by(
        F.struct("search_id", "reply_id", "nonstandard", "altered"), sort_key
    )
    first_standard_key = F.min(F.when(F.col("nonstandard") == "", sort_key))
    replaced_standard = F.coalesce(first_standard_key < F.max(sort_key), F.lit(False))
    return (
        answered.groupBy("object_key")
        .agg(
            latest_request.alias("landed"), replaced_standard.alias("replaced_standard")
        )
        .select("object_key", "landed.*", "replaced_standard")
    )


def _mismatched_params(expected: Mapping[str, Column]) -> Column:
    sent = F.col("sent")
    mismatches = [
        F.when(~sent[name].eqNullSafe(value), name) for name, value in expected.items()
    ]
    return F.when(sent.isNotNull(), F.concat_ws(",", *mismatches))
