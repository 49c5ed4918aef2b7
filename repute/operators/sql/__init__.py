"""Reference SQL (DuckDB dialect) stating what some jobs return at default parameters.

Each file is named for the job it describes and reads the stored tables as
views of the same names.  The test suite runs them against the job's output.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
