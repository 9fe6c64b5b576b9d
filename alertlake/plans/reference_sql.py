"""Reference SQL of the jobs, kept beside them as ``plans/sql/<job>.sql``.

Each file is one self-contained statement over the tables registered as views
under their own names, with the job's default parameters. The test suite runs
it on DuckDB and compares the answer with the Spark job's.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    root = resources.files("alertlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("alertlake.plans").joinpath("sql", f"{name}.sql").read_text()
