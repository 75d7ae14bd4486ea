"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file is named for the query it states and reads the input tables as
views under their own names. Tests run them in DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
