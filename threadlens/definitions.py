"""Reference SQL for the jobs, which the tests run in DuckDB.

Each statement is stored in an ``sql`` directory next to its job, in a file named after its result.
It reads tables from the data directory and the upstream results listed on its ``-- uses:`` line.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def names() -> list[str]:
    """Return the sorted names of the results that have reference SQL."""
    return sorted(_find_sql_files())


def read_statement(name: str) -> str:
    """Return the raw SQL of the named statement."""
    return _find_sql_files()[name].read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's direct and transitive dependencies in topological order."""
    match = re.search(r"^-- uses: (.*)$", read_statement(name), re.MULTILINE)
    parents = match[1].split(", ") if match else []
    return list(
        dict.fromkeys(
            dep for parent in parents for dep in (*resolve_dependencies(parent), parent)
        )
    )


def build_query(name: str) -> str:
    """Combine a statement and its dependencies into a single query using CTEs."""
    ctes = [
        f"{step} AS MATERIALIZED (\n{read_statement(step)})"
        for step in (*resolve_dependencies(name), name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
