"""Reference implementations of the queries in plain DuckDB SQL.

The statements favor simplicity over scalability, and the tests validate the Spark queries
against them. A SQL file can reference the input tables and any other SQL file by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file exists for `name`."""
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build the SQL statement for `name`, including its transitive dependencies as common table expressions."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = _SQL_FILES[current].read_text(encoding="utf-8")
        dependencies[current] = sorted(
            _SQL_FILES.keys()
            & re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql_by_name[current])
        )
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
