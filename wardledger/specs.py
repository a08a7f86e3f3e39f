"""Reference SQL specs that define each job's expected result.

A spec lives in the ``specs`` folder of its job's package and is named after the job. Specs are
written for DuckDB, favour clarity over scalability, and are what the tests compare job output to.
An ``{{other_job}}`` placeholder includes another job's spec as a subquery.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql_spec(job: Callable) -> str | None:
    """Load the reference SQL for a job with default options, or None if SQL can't express it."""
    path = Path(inspect.getfile(job)).parent / "specs" / f"{job.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    def resolve_include(match: re.Match) -> str:
        (include_path,) = Path(__file__).parent.rglob(f"specs/{match[1]}.sql")
        return f"(\n{_expand_includes(include_path)})"

    return _INCLUDE_PATTERN.sub(resolve_include, path.read_text(encoding="utf-8"))
