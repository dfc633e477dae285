"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each statement reads the tables as views under their own names. Times are converted to naive UTC
and NaN flows to NULL exactly as the Spark scans do.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)
_SQL_DIR = os.path.join(_HERE, "sql")


def _load() -> dict[str, str]:
    out = {}
    if os.path.isdir(_SQL_DIR):
        for name in sorted(os.listdir(_SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(_SQL_DIR, name)) as fh:
                    out[name[:-4]] = fh.read()
    return out


ORACLES: dict[str, str] = _load()
