"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each file is named after the job it describes and runs over the shop tables
registered as views under their table names.  The tests compare each job's
rows with its SQL.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of a job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
