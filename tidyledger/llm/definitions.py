"""DuckDB SQL definitions of the corpus queries that can be expressed in SQL. They assume unique IDs."""

from __future__ import annotations

from pathlib import Path


def get_query_definition(name: str) -> str:
    """Return the SQL statement for the query `name`."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
