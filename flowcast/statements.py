"""DuckDB reference queries that tests compare with each job's output.

A job's query is in ``sql/<job>.sql`` next to its module. It may reference the views in ``operators/sql`` by
file name, and views may reference each other. Input tables must be registered under their own names.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(_find_sql_files("plans", "streaming"))


def get_job_sql(job_name: str) -> str:
    """Return a job's SQL, including the views it depends on."""
    return with_views(_find_sql_files("plans", "streaming")[job_name].read_text())


def with_views(query: str) -> str:
    """Prepend the views that a query depends on as CTEs."""
    ctes = [
        f"{name} AS (\n{sql})"
        for name, sql in _collect_view_dependencies(query, {}).items()
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _find_sql_files(*packages: str) -> dict[str, Path]:
    return {
        path.stem: path
        for package in packages
        for path in (_PACKAGE_DIR / package / "sql").glob("*.sql")
    }


def _collect_view_dependencies(sql: str, resolved: dict[str, str]) -> dict[str, str]:
    """Recursively add the views that ``sql`` references to ``resolved``, in dependency order."""
    view_paths = _find_sql_files("operators")
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        if name in view_paths and name not in resolved:
            definition = view_paths[name].read_text()
            _collect_view_dependencies(definition, resolved)
            resolved[name] = definition
    return resolved
