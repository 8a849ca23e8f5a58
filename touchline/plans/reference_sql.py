"""Reference SQL of the plans: one ``<query>.sql`` file per query beside the plan code,
written for DuckDB over the raw tables registered as views under their names.  Tests run
each against the same tables and compare it with the Spark plan."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def reference_sql_texts() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
