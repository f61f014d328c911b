"""Reference SQL, one file per job, stating in plain SQL what the job returns.

The files are written for an embedded SQL engine over the raw tables
registered as views under their own names.  Tests run them next to the Spark
jobs and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have a reference SQL file."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
