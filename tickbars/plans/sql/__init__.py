"""DuckDB SQL stating what some queries return, used to test them.

Each file ``<query>.sql`` reads the landed tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return out
