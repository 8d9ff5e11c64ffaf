"""Reference SQL (DuckDB dialect) stating what several reports return.

``clean_tables.sql`` derives the clean tables from the raw input tables as
plain SQL; each ``<report>.sql`` selects one report from them.  Tests run the
composed statement in DuckDB over the same Parquet files and compare it with
the Spark report.  The SQL is written from the report definitions, not from
the Spark code, so the two are independent statements of the same result.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != "clean_tables.sql")


def statement(name: str) -> str:
    """The whole statement for one report: the clean-table CTEs, then the report's query."""
    return f"{_text('clean_tables')}\nSELECT * FROM (\n{_text(name)}\n) AS report"
