"""DuckDB SQL reference implementations of the jobs that return exact results.

The statements share no code with the Spark jobs and favour clarity over performance. The tests compare the
results of both. Each statement reads the input tables through views of the same name, and ``@name`` is a
placeholder for the subquery in ``shared/name.sql``.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def list_job_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(path.stem for path in SQL_DIR.glob("*.sql"))


def load_statement(job_name: str) -> str:
    """Load a job's SQL as a single statement with shared subqueries inlined."""
    return expand_subqueries((SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(query: str) -> str:
    """Recursively replace each ``@name`` placeholder in ``query`` with its shared subquery."""
    return re.sub(
        r"@([a-z_]+)",
        lambda match: f"(\n{load_statement(f'shared/{match[1]}')})",
        query,
    )
