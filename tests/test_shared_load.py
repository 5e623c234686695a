"""Tests for multiple collectors loading the same fetch dates into one price table."""

from __future__ import annotations

import uuid

import pytest

from farewatch import cli
from farewatch.plans.load import append_offers
from farewatch.sources.catalog import CatalogTable
from farewatch.sources.database import embedded_database
from farewatch.sources.price_table import PriceTable
from tests.builders import document, itinerary, reply, search, staged
from tests.support import frame, to_sorted_tuples, write_tables


@pytest.fixture(params=["folder", "catalog", "database"])
def target(request, spark, tmp_path):
    """Yield a target table and a function that reads it."""
    if request.param == "database":
        with embedded_database(spark) as database:
            yield database, lambda: database.read(spark)
    elif request.param == "catalog":
        table = CatalogTable(spark, f"prices_{uuid.uuid4().hex}")
        yield table, table.read
    else:
        table = PriceTable(spark, str(tmp_path / "prices"))
        yield table, table.read


def test_daily_rerun_replaces_own_rows_and_preserves_other_loads(spark, tmp_path):
    root = str(tmp_path / "prices")
    other_load_df = frame(spark, "staged_offers", [staged(1, formatted_price="1,500")])
    append_offers(other_load_df, PriceTable(spark, root), str(tmp_path / "rejects"))
    for run_id, price in enumerate(["1,000", "2,000"]):
        api_reply = reply(run_id, run_id, document(itinerary(price=price)))
        write_tables(tmp_path, fare_searches=[search(run_id)], api_replies=[api_reply])
        command = (
            "daily --searches @fare_searches.parquet --replies @api_replies.parquet"
            f" --landing @landing --table @prices --run-folder @run{run_id} --keep-others"
        )
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
    assert to_sorted_tuples(PriceTable(spark, root).read(), "id", "price") == [
        (1, 1500),
        (3, 2000),
    ]
