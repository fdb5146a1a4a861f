"""Reference SQL for the reports: DuckDB statements over the input tables registered as
views under their own names. Each ``<report>.sql`` file beside this module states what the
report returns; the tests run both and compare."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_queries() -> dict[str, str]:
    """Reference SQL statements keyed by the name of the function they state."""
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
