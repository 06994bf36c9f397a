"""SQL statements that state what some jobs return.

Each ``<job>.sql`` file sits beside the module computing that job and is
written over the raw feeds registered as views under their names. The
statements document the jobs' results in plain SQL and the tests run them
against the jobs."""

from __future__ import annotations

from pathlib import Path


def statements() -> dict[str, str]:
    """Job function name -> SQL text, for every .sql file in the package."""
    root = Path(__file__).parent
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(root.rglob("*.sql"))}
