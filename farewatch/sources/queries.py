"""Read queries that run against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farewatch.sources.datasets import read_table
