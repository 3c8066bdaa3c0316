"""Reference SQL queries for the jobs, written in DuckDB's dialect against views named after the input tables.

The queries are an executable specification, written for readability rather than scale. The tests compare each job's
output with its query's. Each query is stored in the ``sql`` directory next to its job and may use the shared views in
``plans/sql/views``. Most hypothesis-testing, model-fitting, resampling and sketch-based jobs have no reference query.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_JOB_SQL_PATHS = {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}
_VIEW_SQL_PATHS = {
    path.stem: path for path in _PACKAGE_DIR.glob("plans/sql/views/*.sql")
}

DEFINED_JOBS = tuple(_JOB_SQL_PATHS)


def get_job_sql(job_name: str) -> str:
    """Return the self-contained reference query for the given job."""
    return with_views(_JOB_SQL_PATHS[job_name].read_text(encoding="utf-8"))


def with_views(query: str) -> str:
    """Prepend CTEs for the shared views that the query depends on, directly or transitively."""
    views = _resolve_view_dependencies(query)
    if not views:
        return query
    ctes = ",\n".join(f"{name} AS (\n{view_sql})" for name, view_sql in views.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)"


def _resolve_view_dependencies(query: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if name in _VIEW_SQL_PATHS:
            view_sql = _VIEW_SQL_PATHS[name].read_text(encoding="utf-8")
            dependencies |= _resolve_view_dependencies(view_sql) | {name: view_sql}
    return dependencies
