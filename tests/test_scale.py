"""Scalability tests for physical plan shape and data skew handling."""

from __future__ import annotations

import re
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farewatch import session
from farewatch.cli import discover_queries
from farewatch.operators import ordering
from farewatch.operators.frames import null_safe_join
from farewatch.operators.medians import overall_median
from farewatch.operators.offers import summarize_offers
from tests.support import to_sorted_tuples

QUERIES = discover_queries()
# Spark's alias for a computed grouping key in query plans.
HASH_KEY = "_groupingexpression"
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.split(".")[1] in ("sources", "operators", "audits", "reports")
]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plans of intermediate tables materialized during the test."""
    plans, original_store = [], session.store

    def store_spy(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    monkeypatch.setattr(session, "store", store_spy)
    return plans


def get_sort_aggregate_keys(df):
    """Return the first grouping key of each aggregation that may require a sort."""
    return re.findall(
        r"(?:Sort|ObjectHash)Aggregate\(keys?=\[(\w+)", get_physical_plan(df)
    )


def test_skewed_group_is_distributed_across_tasks(spark, configured):
    configured({ordering.LARGE_GROUP_SETTING: "1000"})
    key_expr = "if(id % 3 = 0, NULL, id % 500) AS key"
    df = spark.range(30_000).selectExpr(key_expr, "id % 7 AS value", "id")
    ranked_df = ordering.with_group_position(df, ["key"], ["value", "id"], carry=["id"])

    window = Window.partitionBy("key").orderBy("value", "id")
    expected_df = df.select(
        "id",
        F.row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
        F.first("id").over(window),
        F.lead("id").over(window),
    )
    actual = to_sorted_tuples(
        ranked_df, "id", "position", "group_size", "first.id", "next.id"
    )
    assert actual == to_sorted_tuples(expected_df)
    slice_sizes_df = (
        spark.read.parquet(*ranked_df.inputFiles()).groupBy("slice").count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_500


@pytest.mark.parametrize("limit, large_keys", [(10, [None]), (100_000, [])])
def test_split_large_groups_isolates_only_skewed_keys(
    spark, configured, limit, large_keys
):
    configured({ordering.LARGE_GROUP_SETTING: str(limit)})
    df = spark.range(5_000).selectExpr("if(id % 5 = 0, NULL, id % 100) AS key")
    regular_df, skewed_df = ordering.split_large_groups(df, ["key"])
    assert [row.key for row in skewed_df.collect()] == large_keys * 1_000
    assert to_sorted_tuples(regular_df.union(skewed_df)) == to_sorted_tuples(df)


def test_null_safe_join_supports_aqe_skew_join(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key_expr = "if(id % 3 = 0, 0, id % 997) AS key"
    df = spark.range(0, 60_000, 1, 8).selectExpr(key_expr, "hash(id) AS value")
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"], "left")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "values",
    [[], [7], [1, 70_000], [-(2**31), 5, 5, 2**31 - 1], [n**3 for n in range(-9, 990)]],
)
def test_overall_median_is_exact_across_ranges(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "value int")
    assert overall_median(df, "value") == (
        statistics.median(values) if values else None
    )
