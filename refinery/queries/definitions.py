"""Reference SQL definitions of the queries, run with DuckDB against the same tables.

Tests compare each query with its definition, which favours clarity over speed. A definition may use
the CTEs in ``shared_steps.sql`` and reference another definition with a ``{name}`` placeholder.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_SHARED_CTES_NAME = "shared_steps"


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    names = (entry.name.removesuffix(".sql") for entry in _SQL_FOLDER.iterdir())
    return sorted(name for name in names if name != _SHARED_CTES_NAME)


def get_sql_definition(name: str) -> str:
    """Return the named query's definition as a single SQL statement."""
    return with_shared_ctes(_load_sql(name))


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SQL statement."""
    return f"{_load_sql(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{statement})"


def _load_sql(name: str) -> str:
    sql = (_SQL_FOLDER / f"{name}.sql").read_text("utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda match: f"(\n{_load_sql(match[1])})", sql)
