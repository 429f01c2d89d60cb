"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify results.

Each `<job>.sql` is stored next to its job and favors clarity over scalability. An optional first
line `-- uses: a, b` declares the statements it reads as tables, from other jobs or from `shared/`.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_USES_PREFIX = "-- uses:"


def names() -> list[str]:
    """Return the names of the jobs that have reference SQL."""
    return sorted(
        path.stem for path in _SQL_DIR.glob("*/*.sql") if path.parent.name != "shared"
    )


def statement(name: str) -> str:
    """Return a job's SQL as a single statement, with its dependencies inlined as CTEs."""
    *dependencies, (_, body) = _load_with_dependencies(name).items()
    if not dependencies:
        return body
    ctes = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _load_with_dependencies(name: str) -> dict[str, str]:
    sql = next(_SQL_DIR.rglob(f"{name}.sql")).read_text(encoding="utf-8")
    sql_by_name: dict[str, str] = {}
    if sql.startswith(_USES_PREFIX):
        for dependency in sql.splitlines()[0].removeprefix(_USES_PREFIX).split(","):
            sql_by_name |= _load_with_dependencies(dependency.strip())
    return sql_by_name | {name: sql}
