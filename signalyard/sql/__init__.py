"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``<query>.sql`` file reads the stored tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
