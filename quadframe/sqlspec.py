"""SQL statements that state what a query returns, kept beside the query's code.

Each ``<name>.sql`` file is written for DuckDB over the Parquet tables
registered as views under their table names. The tests run both the Spark
query and its statement on small tables and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    """Every statement of the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def statement(name: str) -> str:
    """The SQL text stating the result of query ``name``."""
    return sql_files()[name].read_text()


def statements() -> dict[str, str]:
    return {name: path.read_text() for name, path in sql_files().items()}
