"""Reference definitions of the queries, written as plain DuckDB SQL over the input tables.

The statements live in each package's ``sql`` folder. They favour readability over scalability,
and the tests compare every query against its reference SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+/\w+)(?: ([^{}]+))?}")


def load_sql_definition(name: str) -> str:
    """Load the SQL statement ``<package>/<name>`` and recursively expand its includes.

    ``${package/name}`` includes another statement. ``${package/name x}`` also substitutes ``x``
    for ``$1`` in the included statement.
    """
    package, statement_name = name.split("/")
    sql = (files("farewatch") / package / "sql" / f"{statement_name}.sql").read_text(
        encoding="utf-8"
    )
    return _INCLUDE_PATTERN.sub(
        lambda match: load_sql_definition(match[1]).replace("$1", match[2] or ""),
        sql.strip(),
    )
