"""Reference SQL for the reports, used to test them against an independent engine.

Each ``sql/<report>.sql`` file computes what the report of the same name
returns, over the input tables registered as views under their table names.
The SQL is written for DuckDB.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Map of report name to its reference SQL."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
