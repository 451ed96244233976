"""Reference implementations of the queries in plain DuckDB SQL, used as test oracles.

Each file defines one relation and may reference the base tables and relations from other files.
A `-- using a = b` directive substitutes relation `b` for `a` throughout the statement generated
for that file. The substitution does not propagate to files that depend on it.
"""

from __future__ import annotations

import re
from importlib.resources import files

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SUBSTITUTION_PATTERN = re.compile(r"^-- using (\w+) = (\w+)$", re.MULTILINE)


def duckdb_sql(name: str) -> str:
    """Build a self-contained query for the named relation, with its dependencies as CTEs."""
    sources = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    for original, replacement in _SUBSTITUTION_PATTERN.findall(sources[name]):
        sources[original] = f"SELECT * FROM {replacement}\n"

    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        if relation not in sources or relation in ctes:
            return
        statement = sources[relation]
        if relation != name and _SUBSTITUTION_PATTERN.search(statement):
            statement = duckdb_sql(relation)
        else:
            for dependency in _TABLE_REFERENCE_PATTERN.findall(statement):
                add_cte(dependency)
        ctes[relation] = f"{relation} AS MATERIALIZED (\n{statement})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
