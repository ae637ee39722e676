"""Reference SQL queries that define the jobs' expected results."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def with_current_records(query: str) -> str:
    """Prepend the CTEs from ``current_records.sql`` to a query.

    Each ``{job_name}`` placeholder is replaced with that job's SQL.
    """
    query = re.sub(r"\{([a-z]\w+)\}", lambda match: _read_sql_file(match[1]), query)
    return f"{(_SQL_DIR / 'current_records.sql').read_text()}SELECT * FROM (\n{query})"


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query in ``<name>.sql``, which expects a view named after each raw table."""
    return with_current_records(_read_sql_file(name))


def list_jobs_with_sql() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL file."""
    return sorted(path.stem for path in _SQL_DIR.glob("*/*.sql"))


def _read_sql_file(name: str) -> str:
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    return path.read_text()
