"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file beside this module is a query over the raw tables,
registered as views under their table names.  ``films.sql`` holds the shared
common table expressions (missing tokens, number, date and tag-list parsing,
the films rules) that the job files build on.  Tests run the files in DuckDB and
compare the rows with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "films"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def oracle_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[: -len(".sql")] != PRELUDE
    )


def oracle_sql(name: str) -> str:
    """Full DuckDB statement for job ``name``: the shared CTEs followed by the job's query."""
    return _read(PRELUDE).rstrip().rstrip(",") + ",\n" + _read(name)


def oracle_queries() -> dict[str, str]:
    return {name: oracle_sql(name) for name in oracle_names()}
