"""Reference implementations of the queries in plain DuckDB SQL over the same tables.

The statements are written for readability rather than scale. The tests compare each query with its reference SQL.
"""

from __future__ import annotations

from importlib.resources import files

_SHARED_SQL_NAME = "_shared_terms"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(name for name in names if name != _SHARED_SQL_NAME)


def load_statement(name: str) -> str:
    """Load a query's SQL statement with the shared definitions prepended."""
    return f"{_read_sql_file(_SHARED_SQL_NAME)}SELECT * FROM (\n{_read_sql_file(name)})"
