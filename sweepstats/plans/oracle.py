"""Reference SQL kept beside the queries: one ``<query>.sql`` file per query.

Each file states, in DuckDB SQL over the input tables registered as views
under their names, what its query returns. Tests compare the Spark query
with it; the SQL is never used to run the jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
