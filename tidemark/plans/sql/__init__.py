"""Reference SQL of queries whose result plain SQL can state.

Each ``<query>.sql`` file holds a DuckDB-dialect statement over the feed's
tables registered as views under their own names.  They serve as independent
statements of what a query returns: the tests run both and compare results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
