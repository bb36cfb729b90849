"""Reference implementations of the queries in DuckDB SQL.

These favour clarity over scalability, and the tests compare the Spark jobs' results against them.
Each file in `sql/` defines the table it is named after and may reference tables defined in other
files.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in (Path(__file__).parent / "sql").glob("*.sql")
    }


def list_defined_tables() -> set[str]:
    """Return the names of the tables that have a SQL definition."""
    return set(_load_sql_statements())


def _resolve_dependencies(table_name: str) -> list[str]:
    references = re.findall(
        r"\b(?:FROM|JOIN) (\w+)", _load_sql_statements()[table_name]
    )
    dependencies = [
        dep
        for table in references
        if table in _load_sql_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, table_name]))


def build_table_sql(table_name: str) -> str:
    """Build a self-contained query for `table_name`, including its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{_load_sql_statements()[table]})"
        for table in _resolve_dependencies(table_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {table_name}"
