"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``operators/sql/<name>.sql`` computes the result of the query of the
same name from the input tables, registered as views under their own
names. Prices are handled as integer mills there, so the SQL is an
independent statement of the rounding rules the Spark plans implement.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "operators" / "sql"


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
