"""DuckDB SQL statements of what several jobs return, one file per job, used by the test
suite to check the Spark jobs against an independent formulation over the raw tables.

Each statement reads the raw inputs as views named after their tables
(``power_history``, ``power_live``, ``daily_weather``, ``day_revisions``).
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
