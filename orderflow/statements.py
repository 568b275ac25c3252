"""Load the DuckDB reference queries, stored in ``.sql`` files next to the jobs, that define each job's expected output.

A file may begin with ``-- uses: a, b`` to declare dependencies on other queries and read them as tables of those names.
"""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Check whether a SQL file exists for the named query."""
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build the named query with its dependencies inlined as CTEs. It reads views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependency_order(name))
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str) -> list[str]:
    uses_match = re.match(r"-- uses: (.*)", _read_sql(name))
    return [
        *(
            cte_name
            for dependency in (uses_match[1].split(", ") if uses_match else [])
            for cte_name in _resolve_dependency_order(dependency)
        ),
        name,
    ]


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
