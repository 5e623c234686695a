"""Expressions for parsing integers from strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewatch.functions import ColumnOrName, column


def parse_price(text: ColumnOrName) -> Column:
    """Parse a formatted price from its ASCII digits, e.g. ``INR 23,410`` becomes 23410.

    All other characters are stripped, including signs and decimal points, so this only suits prices
    in whole currency units. Returns null if there are no digits or the value overflows 32 bits.
    """
    digits = F.regexp_replace(column(text), "[^0-9]+", "")
    return digits.try_cast("int")


def parse_integer(text: ColumnOrName, kind: str = "int") -> Column:
    """Strictly parse an optional minus and digits as type ``kind``; null if invalid or too big."""
    text = column(text)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(kind))
