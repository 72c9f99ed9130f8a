"""SQL (DuckDB dialect) stating what a query returns, as an independent check.

Each file ``sql/<query>.sql`` computes the named query over the tables
registered as views under their own names.  They are independent checks of
the Spark plans for the queries whose output SQL can state exactly.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text for every SQL file."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name)) as fh:
                out[name[:-4]] = fh.read()
    return out
