"""Plain SQL statements of what jobs return, one ``<job>.sql`` file per job.

Each statement is written for DuckDB over the raw tables registered as views
under their own names (``raw_orders``, ``raw_customers``, ...). They are an
independent second formulation of each result, used by the test suite to
check the Spark jobs; no job runs them.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """All statements, keyed by job name."""
    folder = resources.files(__name__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
