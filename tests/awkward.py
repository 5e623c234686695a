"""Edge-case data for small random tables that satisfy only key and not-null constraints.

Values are drawn from short lists, so ties, duplicates and boundary values are common. All data,
including the malformed JSON and CSV, is synthetic.
"""

from __future__ import annotations

import json
import random

AIRPORTS = ["AAA", "BBB", "CCC", "DDD"]
EDGE_CASE_AIRPORTS = [
    "aaa",
    " AAA",
    "",
    "É😀",
    "Ｚ",
    "X, Y",
    "ABCDEFGHIJ",
    "ABCDEFGHIJK",
]
CARRIERS = ["Aurora", "Boreal", "Cirrus, Ltd"]
EDGE_CASE_CARRIERS = [
    None,
    "",
    " aurora ",
    "AURORA",
    "Auróra",
    'Say "hi"',
    "a\\",
    "??",
    "😀" * 100,
    "x" * 101,
]
PRICES = ["₹ 100", "₹ 200", "₹ 1,000", "₹1,000", "₹ 90"]
EDGE_CASE_PRICES = [
    None,
    "",
    "n/a",
    "$12.50",
    "-5",
    "₹ ४३",
    "0",
    "2147483647",
    "2147483648",
    "9" * 30,
    "1,5",
]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    " 2024-03-01",
    "2024-03-01\n",
    "0000-01-01",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "open",
    "2024-03-10T24:00:00",
    "2024-03-10T10:00:60",
    "2024-03-10 10:00:00",
    "2024-03-10T10:00:00Z",
    "2024-03-10T02:30:15",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "-7",
    "007",
    "+1",
    " 1",
    "1.0",
    "2147483648",
    "-2147483648",
    "9" * 20,
]
EDGE_CASE_BODIES = [
    "",
    " \r\n\t",
    "[]",
    "null",
    '"text"',
    "<html></html>",
    "{}",
    '{"data": {"itineraries": [',
    '{"data": {"itineraries": []}} and more',
    '{"message": "one"}{"message": "two"}',
    "{'message': 'quotes'}",
    '{"message": "expired", "data": null}',
    '{"message": 7, "data": {"itineraries": "none"}}',
    '{"data": 5}',
    '{"Data": {"itineraries": []}}',
]


def _quoted(text: str | None) -> str:
    if text is None:
        return ""
    if text and not set(text) & set(',"'):
        return text
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
