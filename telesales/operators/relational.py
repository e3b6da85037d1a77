"""Filters, projections, joins, grouped aggregates and sorts.

These are thin on purpose: the value they add is the argument checks and a
fixed, documented meaning (exact, case-sensitive matching; NULL never
matches; repeats are kept).  Planning is left to Catalyst: a filter on a
plain input column is pushed into the Parquet scan, and only the columns a
query uses are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns, require_positive_int, require_values


def filter_in_list(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly.

    Case, spaces and accents count; NULL never matches; an empty list keeps
    nothing; repeated rows stay repeated.
    """
    require_columns(df, column)
    values = require_values(values, "values")
    if not values:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(values))


def filter_threshold(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows where ``column`` is strictly above ``bound``; NULL never passes."""
    require_columns(df, column)
    return df.where(F.col(column) > F.lit(bound))


def project_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select and order columns by name."""
    require_columns(df, *columns)
    return df.select(*columns)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append a computed column, or replace it in place when the name exists."""
    return df.withColumn(name, expr)


def join_using(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on shared column names: keys once, then left, then right columns.

    Every pair of rows with equal keys is one output row, so repeats
    multiply; NULL keys and keys missing on either side drop out.  The join
    strategy (broadcast of a side whose measured size is under Spark's
    threshold, else a shuffle join) is left to Spark and AQE.
    """
    keys = list(keys)
    require_columns(left, *keys)
    require_columns(right, *keys)
    return left.join(right, on=keys, how="inner")


def join_on_keys(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join on differently named keys; both keys are kept."""
    require_columns(left, left_key)
    require_columns(right, right_key)
    clash = (set(left.columns) & set(right.columns))
    if clash:
        raise ValueError(f"rename the columns both sides share before joining: {sorted(clash)}")
    return left.join(right, left[left_key] == right[right_key], "inner")


def group_sum(df: DataFrame, keys: Sequence[str], measures: dict[str, str]) -> DataFrame:
    """Sums of non-null values per group; ``measures`` maps output name to input column.

    NULL keys form their own group; an all-NULL group sums to NULL.  Spark
    aggregates partially before the shuffle, so a hot key costs one row per
    map task, not one row per input row.
    """
    keys = list(keys)
    require_columns(df, *keys, *measures.values())
    return df.groupBy(*keys).agg(*[F.sum(c).alias(name) for name, c in measures.items()])


def group_avg(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Arithmetic mean of non-null values per group, as a double."""
    keys = list(keys)
    require_columns(df, *keys, measure)
    return df.groupBy(*keys).agg(F.avg(measure).alias(name))


def sort_by_column(df: DataFrame, column: str, ascending: bool = True, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Global sort on one column in its own type; NULLs first ascending, last descending.

    ``tie_breakers`` are further ascending columns that make the order total.
    Spark range-partitions the data from a sample, so the sort is balanced
    across tasks however the values are distributed.
    """
    require_columns(df, column, *tie_breakers)
    first = F.col(column).asc_nulls_first() if ascending else F.col(column).desc_nulls_last()
    return df.orderBy(first, *[F.col(c).asc_nulls_first() for c in tie_breakers])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``.

    A limit directly on the sort is planned as ``TakeOrderedAndProject``:
    each task keeps its own ``k`` best rows and only those meet in one task,
    so no full sort of the input happens.
    """
    require_positive_int(k, "k")
    return df.orderBy(*order).limit(k)
