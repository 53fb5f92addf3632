"""Reference SQL (DuckDB dialect) stating what some result tables hold.

Each ``sql/<name>.sql`` file computes the result table of the same name from the input tables,
registered as views under their table names.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of result-table name to its reference SQL."""
    folder = resources.files("civitas.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8")
            for p in folder.iterdir() if p.name.endswith(".sql")}
