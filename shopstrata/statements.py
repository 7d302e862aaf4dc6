"""Reference SQL for each job, in the DuckDB dialect, used to validate the job's results.

Each statement is stored next to its job as `<job>.sql` and reads the archive's tables by name. A `$name`
placeholder expands to the common table expressions (CTEs) in `_name.sql`.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_statement(job: str) -> str:
    """Load a job's SQL with its shared CTEs expanded."""
    (path,) = _PACKAGE.rglob(f"{job}.sql")
    return expand_ctes(path.read_text(encoding="utf-8"))


def expand_ctes(sql: str) -> str:
    """Replace each `$name` placeholder in `sql` with the shared CTEs it references."""
    return re.sub(r"\$(\w+)", lambda match: load_statement(f"_{match[1]}").strip(), sql)


def list_sql_jobs() -> list[str]:
    return sorted(path.stem for path in _PACKAGE.rglob("[!_]*.sql"))
