"""Jobs over landed documents: parsing, staging tables, marts, reports, features."""

import os as _os

SQL_DIR = _os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    """Reference SQL (DuckDB dialect) stating what some jobs return, by job name.

    Each file reads the landed tables as views named after them. The SQL is a
    statement of the expected result for tests, not how the jobs run.
    """
    out = {}
    for name in sorted(_os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(_os.path.join(SQL_DIR, name), encoding="utf-8") as handle:
                out[name[:-4]] = handle.read()
    return out
