"""Reference SQL, one file per query, stating in plain SQL what the query returns.

The files run on DuckDB over the four inputs registered as views under their
table names; the test suite compares each query with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
