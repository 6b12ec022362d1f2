"""Reference SQL for the queries whose result plain SQL can state.

Each ``.sql`` file beside this module computes one query's result over views
named like the tables, with the same default parameters as the jobs; the
quality rules' date is ``current_date``. The tests run them on DuckDB and
compare the rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def oracle_queries() -> dict[str, str]:
    if not SQL_DIR.is_dir():
        return {}
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
