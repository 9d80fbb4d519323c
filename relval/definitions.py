"""Reference DuckDB queries that define each job's expected output with default arguments.

The queries live in the ``sql`` directories next to the jobs. They favour clarity over performance,
and the tests compare job output against them. The directive ``-- uses: a, b = c`` includes query
``a`` as a CTE of the same name and query ``c`` under the alias ``b``; the first binding of an alias
takes precedence. This lets the same queries cover a single year, a backfill and other settings.
The directive ``-- apart: a, b`` includes each query with its own isolated CTE scope.
"""

import re
from importlib.resources import files

PACKAGES = ("relval.plans", "relval.streaming")


def _read_sql(name: str) -> str:
    for package in PACKAGES:
        path = files(package) / "sql" / f"{name}.sql"
        if path.is_file():
            return path.read_text(encoding="utf-8")
    raise LookupError(f"There is no SQL definition called {name}")


def expand_dependencies(statement: str, **overrides: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs. ``overrides`` come first and take precedence."""
    ctes = {alias: f"{alias} AS (\n{body})" for alias, body in overrides.items()}

    def collect_ctes(sql: str) -> None:
        for line in re.findall(r"^-- apart: (.+)$", sql, re.MULTILINE):
            ctes.update(
                {
                    name: f"{name} AS (\n{build_query(name, **overrides)})"
                    for name in line.split(", ")
                }
            )
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                alias, _, name = dependency.partition(" = ")
                if alias not in ctes:
                    body = _read_sql(name or alias)
                    collect_ctes(body)
                    ctes[alias] = f"{alias} AS (\n{body})"

    collect_ctes(statement)
    return (
        "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def build_query(name: str, **overrides: str) -> str:
    """Load the named query and expand its dependencies so that it can run against the source tables."""
    return expand_dependencies(_read_sql(name), **overrides)
