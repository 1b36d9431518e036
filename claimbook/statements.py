"""DuckDB reference queries for validating the Spark jobs against a second engine.

Each ``.sql`` file alongside the jobs holds one query and is named after its result. A query may
reference the input tables and any other query by name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files

_SQL_FOLDERS = ("plans", "streaming")


@cache
def _load_queries() -> dict[str, str]:
    sql_files = (
        file
        for folder in _SQL_FOLDERS
        for file in (files(__package__) / folder / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8").strip()
        for file in sql_files
    }


def has_statement(name: str) -> bool:
    return name in _load_queries()


def build_statement(name: str) -> str:
    """Build the SQL for the named query, with its dependencies as CTEs in topological order."""
    deps, pending = {}, [name]
    while pending:
        query_name = pending.pop()
        relations = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_queries()[query_name])
        deps[query_name] = sorted(filter(has_statement, set(relations)))
        pending += deps[query_name]
    ctes = (
        f"{cte} AS (\n{_load_queries()[cte]}\n)"
        for cte in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
