"""Equivalent DuckDB SQL for queries, used to document and validate their results.

A query's SQL is stored in ``sql/<query name>.sql`` in the query's package and reads the tables in
a data directory as views. A ``-- uses: a, b`` directive includes shared CTE definitions from
``operators/sql``.
"""

import re
from collections.abc import Callable
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def _collect_definitions(sql: str, definitions: dict[str, str]) -> dict[str, str]:
    """Recursively add the CTEs used by ``sql`` to ``definitions`` in dependency order."""
    for name in (
        name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")
    ):
        if name not in definitions:
            body = (files("spanloom.operators") / "sql" / f"{name}.sql").read_text(
                "utf-8"
            )
            _collect_definitions(body, definitions)[name] = body
    return definitions


def with_definitions(sql: str) -> str:
    """Return ``sql`` with the shared CTEs it depends on prepended."""
    ctes = {**_collect_definitions(sql, {}), "result": sql}
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM result"


def equivalent_sql(query: Callable) -> str | None:
    """Return the SQL for a query function, or None if it has no SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    sql_file = package and files(package) / "sql" / f"{query.__name__}.sql"
    return (
        with_definitions(sql_file.read_text("utf-8"))
        if sql_file and sql_file.is_file()
        else None
    )
