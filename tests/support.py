"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from farewatch.definitions import load_sql_definition
from farewatch.schemas import TABLES


def get_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Return the result of :func:`make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=repr)


def assert_matches_sql(
    result_df: DataFrame, definition_name: str, data_dir: str
) -> None:
    """Assert that ``result_df`` matches the output of the named SQL definition on ``data_dir``."""
    diff = diff_tables(
        result_df.toArrow(), run_sql(load_sql_definition(definition_name), data_dir)
    )
    assert not diff, diff


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def diff_tables(actual: pa.Table, expected: pa.Table) -> str:
    """Describe schema or row differences, ignoring row order. Return "" if the tables match."""
    tables = (actual, expected)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema] for table in tables
    ]
    if schemas[0] != schemas[1]:
        return f"columns {schemas[0]}, expected {schemas[1]}"
    actual_rows, expected_rows = (
        Counter(zip(*table.to_pydict().values(), strict=True)) for table in tables
    )
    extra = sorted((actual_rows - expected_rows).elements(), key=_row_sort_key)
    missing = sorted((expected_rows - actual_rows).elements(), key=_row_sort_key)
    if len(extra) == len(missing):
        mismatches = [
            pair
            for pair in zip(extra, missing, strict=True)
            if not _are_rows_close(*pair)
        ]
        extra, missing = [pair[0] for pair in mismatches], [
            pair[1] for pair in mismatches
        ]
    if not extra and not missing:
        return ""
    return f"{len(extra)} unexpected rows, {extra[:3]}; {len(missing)} missing rows, {missing[:3]}"


def _row_sort_key(row: tuple) -> list[str]:
    return [repr(value) for value in row if not isinstance(value, float)]


def _are_rows_close(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
