"""Object keys of the landing area: ``<prefix>/[<route>/]<fetch date>/<departure date>.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewatch.functions import ColumnOrName, column
from farewatch.functions.times import parse_date

LANDING_PREFIX = "flight_prices"
SNAPSHOT_SUFFIX = ".json"

_ROUTE_PATTERN = r"\A[A-Za-z0-9]+-[A-Za-z0-9]+\z"


def landing_key(
    fetch_date: ColumnOrName,
    depart_date: ColumnOrName,
    route: ColumnOrName | None = None,
    prefix: str = LANDING_PREFIX,
) -> Column:
    """Build the object key for a search response. Without ``route``, keys collide across routes."""
    folders = [fetch_date] if route is None else [route, fetch_date]
    parts = [F.lit(f"{prefix}/")]
    for folder in folders:
        parts += [column(folder).cast("string"), F.lit("/")]
    return F.concat(*parts, column(depart_date).cast("string"), F.lit(SNAPSHOT_SUFFIX))


def key_folder(key: ColumnOrName) -> Column:
    """Extract the name of the object's parent folder, or null if the key has no slash."""
    return _path_segment_from_end(key, 2)


def key_fetch_date(key: ColumnOrName) -> Column:
    """Parse the fetch date from the parent folder name, or return null if it is not a date."""
    return parse_date(key_folder(key))


def key_route(key: ColumnOrName) -> Column:
    """Extract the searched route (``FROM-TO``), or null if the key has no route folder."""
    folder = _path_segment_from_end(key, 3)
    return F.when(folder.rlike(_ROUTE_PATTERN), folder)


def key_depart_date(key: ColumnOrName) -> Column:
    """Parse the searched departure date from the file name, or return null if it is not a date."""
    return parse_date(
        F.substring_index(_path_segment_from_end(key, 1), SNAPSHOT_SUFFIX, 1)
    )


def has_snapshot_name(key: ColumnOrName) -> Column:
    """Check for the snapshot suffix, which excludes temporary and marker files left by uploads."""
    return column(key).endswith(SNAPSHOT_SUFFIX)


def _path_segment_from_end(key: ColumnOrName, position: int) -> Column:
    return F.try_element_at(F.split(key, "/"), F.lit(-position))
