"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each file is named for the query it describes and reads the tables as views
named after them.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as handle:
        return handle.read()


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
