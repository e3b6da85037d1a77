"""Helpers shared by the tests: a local session, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["employee_calls", "employee_sales", "sales_calls", "call_attempts", "country_aliases"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", float(v)) if not v.is_finite() else ("d", format(v.normalize(), "f"))
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("f", float(f"{v:.10g}"))
    if isinstance(v, int):
        return ("d", str(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalise(df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, normalise(cur.fetchall())


def diff(spark_result, sql_result, limit: int = 5) -> str | None:
    """A short description of how two normalised results differ, or None."""
    (sc, sr), (qc, qr) = spark_result, sql_result
    if sc != qc:
        return f"columns differ: {sc} vs {qc}"
    if len(sr) != len(qr):
        return f"row counts differ: {len(sr)} vs {len(qr)}"
    bad = [(a, b) for a, b in zip(sr, qr) if a != b]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None
