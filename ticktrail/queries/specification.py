"""Reference SQL for verifying query results against DuckDB.

Each statement is stored next to its query in a file of the same name, and reads the data
directory's tables as views. ``$name`` expands to the contents of ``name.sql`` in parentheses, and
``$name(column)`` additionally substitutes ``column`` for ``$1`` in the included file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$([a-z_]+)(?:\(([\w.]+)\))?")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_specification(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return name in _find_sql_files()


def load_specification(name: str, column: str = "") -> str:
    """Load the DuckDB statement for the query ``name``, with all includes expanded."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8").replace("$1", column)
    return _INCLUDE_PATTERN.sub(
        lambda match: f"({load_specification(match[1], match[2] or '')})", sql
    )
