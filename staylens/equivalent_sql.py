"""Reference SQL (DuckDB dialect) for validating query results.

Each package keeps its statements in `sql/<name>.sql`. A statement declares its dependencies with
a `-- uses: first, second` line; they are prepended as common table expressions (CTEs).
"""

from functools import cache
from pathlib import Path

_USES_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement `name` in topological order."""
    dependencies = []
    for line in _load_statements()[name].splitlines():
        if line.startswith(_USES_PREFIX):
            for dep in line.removeprefix(_USES_PREFIX).replace(",", " ").split():
                dependencies += [*_resolve_dependencies(dep), dep]
    return list(dict.fromkeys(dependencies))


def has_sql(name: str) -> bool:
    """Return whether the named query has a reference SQL statement."""
    return name in _load_statements()


def sql_for(name: str) -> str:
    """Build a self-contained statement that reads from views named after the input tables."""
    statements = _load_statements()
    ctes = ",\n".join(
        f"{dep} AS (\n{statements[dep]})" for dep in _resolve_dependencies(name)
    )
    if not ctes:
        return statements[name]
    return f"WITH {ctes}\nSELECT * FROM (\n{statements[name]})"
