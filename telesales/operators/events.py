"""Counting a key's rows up to the first event of a kind, or since the last one.

Numbering all rows of a key would take one task per key, however many rows it
has.  Rows are numbered within short slices of time instead, and a summary
with one row per key and slice says how many rows came before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns


def rows_to_event(
    df: DataFrame, key: str, ts: str, tie: str, event: Column, latest_first: bool = False, slice_seconds: int = 3600
) -> DataFrame:
    """``(key, rows, found)``: each key's number of rows up to its first ``event``, that one included.

    Rows are taken by ``ts``, then ``tie``, or in the opposite order with
    ``latest_first``.  Keys without an event count all their rows, with
    ``found`` false.  An ``event`` that is NULL is none.  ``ts`` must not be NULL.
    """
    require_columns(df, key, ts, tie)
    place = F.col(ts).desc() if latest_first else F.col(ts).asc()
    last = F.col(tie).desc() if latest_first else F.col(tie).asc()
    rows = df.select(key, ts, tie, event.alias("_event"), F.floor(F.unix_micros(ts) / (slice_seconds * 1_000_000)).alias("_slice"))
    numbered = rows.withColumn("_place", F.row_number().over(Window.partitionBy(key, "_slice").orderBy(place, last)))
    slices = numbered.groupBy(key, "_slice").agg(F.count("*").alias("_rows"), F.min(F.when(F.col("_event"), F.col("_place"))).alias("_first"))
    order = F.col("_slice").desc() if latest_first else F.col("_slice").asc()
    earlier = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    first = F.min(F.col("_before") + F.col("_first"))
    return slices.groupBy(key).agg(F.coalesce(first, F.sum("_rows")).alias("rows"), first.isNotNull().alias("found"))
