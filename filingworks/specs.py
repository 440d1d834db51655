"""Reference SQL for the jobs' expected output, run in DuckDB over views named after the raw tables.

Each statement is in the ``sql`` folder next to its job. They are written for clarity rather than scale, and
the tests compare job output against them. A ``-- uses: a, b`` line declares a statement's dependencies.
"""

import re
from pathlib import Path


def _get_statement_sql(name: str) -> str:
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"no SQL statement is named {name!r}")


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql, statements = _get_statement_sql(name), {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def build_spec_sql(name: str) -> str:
    """Build a self-contained query for the statement ``name``, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
