"""Schema evolution tests with a pure-Python reference. Edge-case fields are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow as pa
import pytest

from farewatch import cli
from farewatch.definitions import load_sql_definition
from farewatch.operators.queries import typed_itineraries, union_drifted_snapshots
from farewatch.sources.price_table import PriceTable
from farewatch.sources.typed_history import TypedHistory
from tests.builders import document, itinerary, landed
from tests.support import run_sql, to_sorted_tuples, write_tables

EDGE_CASE_DOCUMENTS = [
    '{"n": 1, "x": 1, "big": 1, "mixed": 1, "shape": {"a": [1]}, "nothing": null}',
    '{"none": [], "e": {}, "shape": [2], "gap": [null]}',
    '{"n": -9223372036854775808, "x": 1.0, "big": 9223372036854775808, "mixed": true}',
    '{"Case": {"a": 1}, "case": {"a": true, "A": "é"}, "grid": [[1, null], null, []]}',
    '{"Case": {"A": 2}, "object_key": 1, "FETCH_DATE": "x", "period": 2, "body": 3, "document": 4}',
    '{"a.b `c` OBJECT<": 1e3, "": "no name", "7": false, "_corrupt_record": 5, "n": "x", "n": 2}',
    '{"select": [{}, {"struct": [{}], "é": "😀"}, {"é": "￿"}], "grid": []}',
]


def to_compact_json(value):
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def walk_json(value, path):
    yield path, value
    if isinstance(value, dict):
        for name, child in value.items():
            yield from walk_json(child, (*path, f".{name}"))
    elif isinstance(value, list):
        for child in value:
            yield from walk_json(child, (*path, "[]"))


def column_type(values):
    types = {
        type(v) if type(v) is not int or -(2**63) <= v < 2**63 else float
        for v in values
    }
    type_names = {
        dict: "nested",
        list: "nested",
        bool: "boolean",
        int: "bigint",
        float: "double",
    }
    if len(types) == 1:
        return type_names.get(types.pop(), "string")
    return "double" if types == {int, float} else "string"


def reference_typed_history(data_dir):
    snapshots = run_sql(
        load_sql_definition("operators/readable_snapshots"), data_dir
    ).to_pylist()
    values_by_path = defaultdict(lambda: defaultdict(list))
    for row in snapshots:
        for path, value in walk_json(json.loads(row["body"]), ()):
            values_by_path[path][row["fetch_date"]] += [value] * (value is not None)
    types = {
        path: column_type(sum(by_date.values(), []))
        for path, by_date in values_by_path.items()
    }
    for path, dtype in types.items():
        if dtype != "nested" and all(
            types[path[:end]] == "nested" for end in range(len(path))
        ):
            for date in {row["fetch_date"] for row in snapshots}:
                values = values_by_path[path][date]
                strings = [v if type(v) is str else to_compact_json(v) for v in values]
                total = float(sum(values)) if values and dtype != "string" else None
                max_string = max(strings) if values and dtype == "string" else None
                yield date, "".join(path)[1:], dtype, len(values), total, max_string


@pytest.fixture
def odd_dir(tmp_path):
    objects = [
        landed(f"2024-03-0{n % 2 + 1}/{n}.json", b)
        for n, b in enumerate(EDGE_CASE_DOCUMENTS)
    ]
    return write_tables(tmp_path, landed_files=objects)


def test_schema_evolution_adds_typed_column_after_day_of_empty_arrays(spark, tmp_path):
    def evolve_history(*objects):
        write_tables(tmp_path, landed_files=list(objects))
        output_args = [
            "--history",
            f"{tmp_path}/history",
            "--skipped",
            f"{tmp_path}/skipped",
        ]
        cli.main(
            [
                "evolve-history",
                "--landing",
                f"{tmp_path}/landed_files.parquet",
                *output_args,
            ]
        )
        return TypedHistory(spark, f"{tmp_path}/history").read()

    empty_day = [
        landed("2024-03-01/a.json", document()),
        landed("2024-03-01/cut.json", "{"),
    ]
    assert evolve_history(*empty_day).columns == ["object_key", "fetch_date", "data"]
    drifted_object = landed(
        "2024-03-02/a.json", document({**itinerary(), "co2": 81}, cached=True)
    )
    history_df = evolve_history(*empty_day, drifted_object).select(
        "cached", "data.itineraries.co2"
    )
    assert history_df.dtypes == [("cached", "boolean"), ("co2", "array<bigint>")]
    assert to_sorted_tuples(history_df) == [(None, []), (True, [81])]
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/skipped"), "fault") == [
        ("malformed",)
    ]


def test_typed_itineraries_infers_columns_for_undeclared_fields(spark, tmp_path):
    drifted_itinerary = {
        **itinerary(price="1"),
        "eco": {"co2": 81.5},
        "price_formatted": True,
    }
    objects = [landed("2024-03-01/a.json", document())]
    objects += [landed("2024-03-02/a.json", document(drifted_itinerary, None, 7))]
    result_df = typed_itineraries(spark, write_tables(tmp_path, landed_files=objects))
    assert result_df.dtypes[3:] == [
        ("eco_co2", "double"),
        ("legs", "int"),
        ("price_formatted", "string"),
        ("price_formatted_2", "boolean"),
    ]
    assert [row[2:] for row in to_sorted_tuples(result_df)] == [
        (0, 81.5, 1, "1", True),
        (1, None, None, None, None),
        (2, None, None, None, None),
    ]


def test_inferred_and_declared_schemas_yield_same_itineraries(spark, sample_dir):
    key_columns = ["object_key", "itinerary_pos"]
    inferred_columns = [
        *key_columns,
        "price_formatted",
        "price_bagsIncluded",
        "seatsLeft",
    ]
    declared_columns = [*key_columns, "formatted_price", "bags_included", "seats_left"]
    expected = to_sorted_tuples(
        union_drifted_snapshots(spark, sample_dir), *declared_columns
    )
    assert (
        to_sorted_tuples(typed_itineraries(spark, sample_dir), *inferred_columns)
        == expected
    )


def test_typed_history_refuses_to_overwrite_other_table(spark, tmp_path):
    PriceTable(spark, str(tmp_path)).create()
    with pytest.raises(FileExistsError):
        TypedHistory(spark, str(tmp_path))
