"""The analyses, as lazy DataFrame functions.

Beside each module lie ``<analysis>.sql`` files: the same analysis stated in plain SQL
(DuckDB dialect) over tables registered under their own names. They define what each
analysis returns independently of the Spark plan and are what the tests compare against.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    """The SQL statement of analysis ``name`` (contents of ``<name>.sql`` in this package)."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    """Names of all analyses that have a SQL statement."""
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
