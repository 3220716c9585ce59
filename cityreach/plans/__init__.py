"""Jobs of (spark, folder) over the input tables.

Some jobs have a reference statement in plain SQL beside their module, named
after the job (``<name>.sql``); it states the job's result over the raw input
tables and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference statement of job ``name`` (tables are referred to by their names)."""
    return (_HERE / f"{name}.sql").read_text()
