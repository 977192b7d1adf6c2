"""Reference SQL queries for validating job output with DuckDB.

Each package keeps these in its ``sql`` folder. A file is one SELECT over the raw tables, and can
depend on other files through two comment directives:

``-- uses: a, b``
    exposes ``a.sql``, ``b.sql`` and their transitive dependencies as named CTEs.
``-- let x = a(raw=b)``
    defines ``x`` as the result of ``a.sql`` with ``b`` substituted for the table ``raw``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = SQL_FILES[name].read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for dependency in re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
    ):
        ctes |= _resolve_dependencies(dependency)
    for alias, query_name, substitutions in re.findall(
        r"^-- let (\w+) = (\w+)\(([^)]*)\)", sql, re.MULTILINE
    ):
        query = plain_sql(query_name)
        for table, replacement in re.findall(r"(\w+)=(\w+)", substitutions):
            query = re.sub(rf"\bFROM {table}\b", f"FROM {replacement}", query)
        ctes[alias] = query
    return ctes | {name: sql}


def plain_sql(name: str) -> str:
    """Return the query in ``name.sql`` with its dependencies inlined as CTEs."""
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
