"""DuckDB statements that state what some queries return.

Each ``<name>.sql`` file sits beside the module that builds the query.  The
statements read the tables as views named after them and are used by the
tests to check the Spark plans on small data.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def available() -> dict[str, str]:
    """All statements, keyed by query name."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}


def sql_for(name: str) -> str:
    """The statement for one query."""
    matches = list(_ROOT.rglob(f"{name}.sql"))
    if not matches:
        raise KeyError(name)
    return matches[0].read_text()
