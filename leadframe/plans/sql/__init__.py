"""DuckDB statements of what several jobs compute.

Each ``<query>.sql`` file reads the lead tables as views named after them and
returns the same rows as the job of that name; the test suite runs both and
compares.  They are specifications for testing, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def duckdb_statements() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
