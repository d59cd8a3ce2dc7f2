"""Reference SQL (DuckDB dialect) for the reports with an exact definition.

Each ``<name>.sql`` states, over the tables registered as views under their
own names, what the report of the same name returns. The tests run both
and compare. Reports whose results are approximate, time-stamped at write
time or shaped by micro-batch boundaries have no file here.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
