"""Reference SQL for the ready-made jobs, one file per job, named after it.

Each statement states what its job returns over the tables registered under
their own names (``feed_trips``, ``stops``, ``stop_times``, ``trips``,
``shapes``). The test suite runs them in DuckDB and compares the rows with the
Spark job's, which keeps the two computations independent.
"""

from __future__ import annotations

import re
from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of job ``name``; ``{other}`` in a file stands for the SQL of job ``other``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z_]+)\}", lambda other: load(other[1]), text)
