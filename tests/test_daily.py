"""End-to-end tests for the daily pipeline, run from Python and from the CLI."""

from __future__ import annotations

import uuid
from dataclasses import replace

import pytest

from farewatch import cli
from farewatch.plans.load import append_offers
from farewatch.sources.price_table import PriceTable
from tests.builders import document, itinerary, leg, reply, search
from tests.support import to_sorted_tuples

SEARCHES = [search(1), search(2, depart_date="soon")]
RESPONSE_BODY = document(
    itinerary(leg("AAA BBB ZZZ"), price="₹ 1,000"),
    itinerary(leg("AAA BBB ZZZ"), price="₹1,000"),
    itinerary(price="n/a"),
)
API_RESPONSES = [reply(1, 1, RESPONSE_BODY), reply(2, 3, RESPONSE_BODY)]
EXPECTED_OFFERS = [(1000, "BBB", 1)] * 2


def read_loaded_offers(spark, root):
    return to_sorted_tuples(
        PriceTable(spark, str(root)).read(), "price", "layover", "num_stops"
    )


def test_streaming_query_fails_when_source_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="price_history"):
        cli.discover_queries()["stream_latest_fares"](spark, str(tmp_path))


def test_cli_lists_every_query_with_description(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.discover_queries())
    assert all(len(line.split()) > 3 for line in lines)
