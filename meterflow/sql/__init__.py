"""Independent SQL statements of what some queries return, for DuckDB.

Each ``<name>.sql`` computes the result of the query of the same name from the
tables registered as views under their own names. They flatten the nested
arrays row by row and take contribution totals from window functions, so they
check the nested Spark logic by a different route. Tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL statement for the query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
