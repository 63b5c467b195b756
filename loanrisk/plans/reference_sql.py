"""DuckDB reference SQL of the queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes the same table as the query of that
name, over the raw tables registered as views under their own names. The
tests compare each query with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
