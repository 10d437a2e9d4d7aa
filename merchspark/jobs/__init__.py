"""Runnable jobs: one function of ``(spark, data_dir)`` per report or table change.

Each job reads the retail tables stored under ``data_dir`` and returns its
result as a DataFrame.  Beside the job modules lie ``<job>.sql`` files: the
same result stated in plain SQL over the tables as views, used to check the
Spark plans against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def job_sql(name: str) -> str:
    """The plain-SQL statement of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_jobs() -> list[str]:
    """Names of jobs that have a plain-SQL statement."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
