"""Reference SQL statements, in the DuckDB dialect, that define the expected query results.

Statements reference the input tables by name and assume the UTC time zone. A ``{{name}}`` placeholder
expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (
        subpackage / "sql"
        for subpackage in files(__package__).iterdir()
        if (subpackage / "sql").is_dir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def has_statement(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _load_statements()


def statement(name: str) -> str:
    """Return the named SQL statement with its placeholders expanded recursively."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{statement(match[1])})",
        _load_statements()[name],
    )
