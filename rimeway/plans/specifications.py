"""Reference SQL files that specify the expected result of each query.

They target DuckDB over views of the raw tables and favour clarity over scalability, so that tests
can compare each Spark plan with an independent implementation. A file declares its dependencies
on other files in a `-- uses:` line.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def specified() -> dict[str, Path]:
    """Return the paths of the specification files, keyed by name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def _collect_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    sql = specified()[name].read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(_USES_PREFIX):
            for dependency in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                _collect_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, sql)


def build_specification_sql(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies inlined as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
