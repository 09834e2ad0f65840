"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``NAME.sql`` file here computes query ``NAME`` from the raw tables,
registered as views under their table names.  Tests compare the Spark jobs
with these statements; they are independent restatements, not the jobs' code.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text of every statement in this package."""
    out = {}
    for f in sorted(resources.files(__name__).iterdir()):
        if f.name.endswith(".sql"):
            out[f.name[: -len(".sql")]] = f.read_text()
    return out
