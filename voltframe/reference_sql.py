"""Access to the SQL statements that state what some jobs return.

Each statement lives in a ``.sql`` file beside the job's module and is
written for DuckDB over the landed tables registered as views under their
table names.  The tests compare the Spark jobs with them.
"""

from __future__ import annotations

import importlib
from importlib import resources

PACKAGES = ["voltframe.plans", "voltframe.models"]
# Modules whose STATEMENTS dictionaries hold statements assembled from shared parts.
STATEMENT_MODULES = ["voltframe.plans.hourly_sql", "voltframe.plans.feeds_sql", "voltframe.streaming.streams_sql"]


def statements() -> dict[str, str]:
    """All statements, keyed by the name of the job they describe."""
    out: dict[str, str] = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    for mod in STATEMENT_MODULES:
        out.update(importlib.import_module(mod).STATEMENTS)
    return dict(sorted(out.items()))


def statement(name: str) -> str:
    return statements()[name]
