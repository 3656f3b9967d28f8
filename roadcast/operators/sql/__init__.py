"""Reference SQL (DuckDB dialect) stating what several jobs return, over the landed tables as views.

Each ``<job>.sql`` file holds one query; ``{zone_boxes}`` stands for the shared
box-validation query in ``zone_boxes.sql``. The test suite runs these against
the same tables and compares them with the Spark jobs.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.dirname(os.path.abspath(__file__))
FRAGMENTS = ("zone_boxes",)


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL, with shared fragments filled in."""
    fragments = {name: _read(name) for name in FRAGMENTS}
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        name, ext = os.path.splitext(fname)
        if ext != ".sql" or name in FRAGMENTS:
            continue
        out[name] = _read(name).replace("{zone_boxes}", fragments["zone_boxes"])
    return out
