"""Jobs: table queries, file and database jobs, the daily run and refresh."""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def expected_sql(name: str) -> str:
    """Row-by-row SQL (DuckDB dialect) stating what query ``name`` returns.

    The statements read the tables by name and serve as independent checks
    of the Spark plans, which are shaped for scale rather than for reading.
    """
    return (_SQL_DIR / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))
