"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

Each query is stored in a file named after the job, in the ``sql`` directory of its package. The queries use windows
and joins over entire groups where the jobs slice and pre-aggregate, which makes them easy to read and useful for
validating the jobs.
"""

from __future__ import annotations

import re
from importlib.resources import files

_JOB_PACKAGES = ("sensorlane.plans", "sensorlane.streaming")
_SHARED_PACKAGE = "sensorlane.operators"


def _read_sql_files(package: str) -> dict[str, str]:
    scripts = (
        script
        for script in (files(package) / "sql").iterdir()
        if script.name.endswith(".sql")
    )
    return {
        script.name.removesuffix(".sql"): script.read_text(encoding="utf-8")
        for script in scripts
    }


def sql_definitions() -> dict[str, str]:
    """Return the available reference queries by job name, expanding each ``{{name}}`` include into a subquery."""
    job_queries = {
        name: sql
        for package in _JOB_PACKAGES
        for name, sql in _read_sql_files(package).items()
    }
    all_queries = {**_read_sql_files(_SHARED_PACKAGE), **job_queries}

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}",
            lambda match: f"(\n{expand_includes(match[1])})",
            all_queries[name],
        )

    return {name: expand_includes(name) for name in sorted(job_queries)}
