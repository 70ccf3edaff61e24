"""Reference SQL (DuckDB dialect) stating what some reports return.

Each file computes one report over views named after the stored tables, as
of the fact table's last load, and serves as an independent check of the
DataFrame implementation.  Sums of doubles may differ in the last digits.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
