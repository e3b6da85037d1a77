"""Argument checks shared by the operators.

They run on the driver before any job starts and name what is wrong.  Column
names are matched exactly (case-sensitively), as the helpers promise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"column(s) {missing} not in DataFrame columns {df.columns}")


def require_values(values: object, what: str = "values") -> list:
    """A list of literal values from any non-string iterable."""
    if isinstance(values, (str, bytes)) or not isinstance(values, Iterable):
        raise ValueError(f"{what} must be a collection of values, got {type(values).__name__}")
    return list(values)


def require_positive_int(value: object, what: str) -> int:
    if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
        raise ValueError(f"{what} must be a positive integer, got {value!r}")
    return value
