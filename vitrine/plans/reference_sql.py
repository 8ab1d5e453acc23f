"""Reference SQL for the jobs whose result plain SQL can state, one ``sql/<job>.sql`` file each.

The statements read the captured tables as views of the same names and are
used to check the Spark jobs against an independent formulation.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql_names() -> list[str]:
    return sorted(name[:-4] for name in os.listdir(SQL_DIR) if name.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()
