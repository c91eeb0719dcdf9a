"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` runs over the tables registered as views named after
them and returns what the job of that name returns. Masking in SQL runs each
pattern twice with an explicit neighbour group, because RE2 has no
look-around; it agrees with the job except where a masked address is
directly followed by another dotted number run.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
