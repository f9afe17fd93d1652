"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``{job}.sql`` file computes a job's result from the input tables,
registered as views under their table names, with the session time zone set
to UTC.  The SQL is written independently of the Spark operators and is used
to check them.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    out = {}
    for name in sorted(os.listdir(HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
