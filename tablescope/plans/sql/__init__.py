"""Reference SQL (DuckDB dialect) stating what some jobs return, over views
named after the tables; used to cross-check the Spark jobs."""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def available() -> list[str]:
    return sorted(n[:-4] for n in os.listdir(_HERE) if n.endswith(".sql"))
