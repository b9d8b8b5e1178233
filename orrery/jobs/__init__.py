"""Named jobs: each takes ``(spark, location)`` and returns a DataFrame.

``location`` is a folder holding the CDM tables, the study-file table
(``study_files``: cohort definitions and census codebooks), the census
records (``census_lines``) and the region boundaries.  Jobs that store
tables write them under the shared checkpoint folder (see
``orrery.session``).  Most jobs have a DuckDB statement beside them
(``<job>.sql``) stating the same result over the same tables, used by the
tests.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stating what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
