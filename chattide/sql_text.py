"""DuckDB reference queries that define each job's output over the tables in a data folder.

The queries are stored in the `sql` folders next to the jobs. They are written for clarity, not
scale, and the tests compare every job with its reference query. A query may reference `shared_*`
queries, such as the decoded topic, as if they were tables.
"""

import functools
import re
from pathlib import Path

_SHARED_PREFIX = "shared_"


@functools.cache
def _load_sql_files() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(statement: str) -> list[str]:
    """Return the shared queries that `statement` transitively depends on, in topological order."""
    direct_deps = re.findall(rf"\b{_SHARED_PREFIX}\w+", statement)
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(_load_sql_files()[name]), name)
        )
    )


def with_shared_ctes(statement: str) -> str:
    """Make a statement self-contained by prepending its shared dependencies as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_load_sql_files()[name]})"
        for name in _resolve_dependencies(statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def build_job_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each job, keyed by job name."""
    job_statements = {
        name: sql
        for name, sql in _load_sql_files().items()
        if not name.startswith(_SHARED_PREFIX)
    }
    return {name: with_shared_ctes(sql) for name, sql in job_statements.items()}
