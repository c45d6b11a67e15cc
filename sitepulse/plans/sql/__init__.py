"""Independent SQL statements of what the reports return, used to test them.

Each ``<name>.sql`` file is one DuckDB query over the source tables registered
as views under their own names (``site``, ``dsrsecauto``, ...).  It states the
result of running the report of that name over April 2023 - March 2024 into
an empty table, ``rowid`` included.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
