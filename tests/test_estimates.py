"""Tests for sketches, sampling and carrier name matching against exact results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from farewatch.reports import carriers, overview, queries
from tests.builders import day, loaded
from tests.support import frame, read_rows, to_sorted_tuples

DATA_DIR_FIXTURES = ["awkward_dir", "sample_dir"]
ROUTE_KEYS = ["origin", "destination"]
FLIGHT_KEYS = [*ROUTE_KEYS, "departure_time", "flight_number"]


def test_weekly_sketches_merge_over_date_range(spark):
    rows = [
        loaded(0, fetch_date=day(3 + 7 * week), flight_number=str(number))
        for week in range(3)
        for number in range(10_000 * week, 10_000 * week + 20_000)
    ]
    sketches_df = overview.weekly_flight_sketches(frame(spark, "price_history", rows))
    [result] = overview.flights_between(
        sketches_df, str(day(10)), str(day(17))
    ).collect()
    assert result.flights == pytest.approx(30_000, rel=0.05)


def test_route_sample_has_expected_size_and_is_unbiased_and_deterministic(
    spark, sample_dir
):
    prices = read_rows(sample_dir, "price_history")
    sample_df = queries.sample_route_offers(spark, sample_dir)
    reordered_df = frame(spark, "price_history", prices[::-1]).repartition(5)
    assert to_sorted_tuples(sample_df) == to_sorted_tuples(
        overview.sample_route_offers(reordered_df)
    )

    prices_pdf = pd.DataFrame(prices).set_index("id")
    sample_pdf = sample_df.toPandas().set_index("id")
    route_sizes = prices_pdf.groupby(ROUTE_KEYS).size()
    assert sample_pdf.groupby(ROUTE_KEYS).size().equals(route_sizes.clip(upper=100))
    assert sample_pdf.groupby(ROUTE_KEYS).weight.sum().to_numpy() == pytest.approx(
        route_sizes.to_numpy()
    )
    for sort_columns in (["id"], ["price", "id"]):
        route_groups = prices_pdf.sort_values(sort_columns).groupby(ROUTE_KEYS)
        percentile_rank = (
            route_groups.cumcount() + 0.5
        ) / route_groups.origin.transform("size")
        assert abs(percentile_rank[sample_pdf.index].mean() - 0.5) <= 1.5 / np.sqrt(
            len(sample_pdf)
        )


def test_carrier_names_map_to_most_frequent_spelling(spark):
    names = [
        *["Aéro 1"] * 3,
        " AERO-1",
        "Ａero①",
        "航空",
        "航 空",
        "??",
        "??",
        "",
        None,
    ]
    rows = [loaded(0, marketing_carrier=name, operating_carrier=None) for name in names]
    rows.append(loaded(0, marketing_carrier="Aero 2", operating_carrier="Aero 2"))
    result_df = carriers.unify_carrier_names(frame(spark, "price_history", rows))
    assert {spelling: rest for spelling, *rest in result_df.collect()} == {
        "Aéro 1": ["aero1", "Aéro 1", 3],
        " AERO-1": ["aero1", "Aéro 1", 1],
        "Ａero①": ["aero1", "Aéro 1", 1],
        "Aero 2": ["aero2", "Aero 2", 2],
        "航空": ["航空", "航 空", 1],
        "航 空": ["航空", "航 空", 1],
        "??": ["", "??", 2],
        "": ["", "", 1],
    }
