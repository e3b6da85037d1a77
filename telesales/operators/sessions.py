"""Gap-based sessions: split each key's events wherever a pause exceeds a gap.

A plain window partitioned by the key sends all of one key's events to one
task, and one caller (an automatic dialler) may hold a third of the log.  So
the events are also cut into short time slices: each (key, slice) is
numbered in its own task, and the only information that crosses a slice
border -- the last event time and the last session start of the earlier
slices -- comes from a per-(key, slice) summary, itself tiny.  The result is
exact for any slice width; narrower slices spread a hot key further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns

_MICROS = 1_000_000


def session_starts(
    df: DataFrame, key: str, ts: str, gap_seconds: int, slice_seconds: int = 600, start_col: str = "session_start"
) -> DataFrame:
    """Add ``start_col``: the start time of the session each event belongs to.

    A new session starts at a key's first event and wherever the time since
    the previous event (by ``ts``) is more than ``gap_seconds``; events at
    equal times never split.  Rows with a NULL ``ts`` are dropped.
    """
    require_columns(df, key, ts)
    micros = F.unix_micros(F.col(ts))
    events = df.where(F.col(ts).isNotNull()).withColumn(
        "_slice", F.floor(micros / F.lit(slice_seconds * _MICROS))
    )
    per_slice = Window.partitionBy(key, "_slice").orderBy(ts)
    slices = Window.partitionBy(key).orderBy("_slice")

    # Last event time of the key's previous non-empty slice.
    slice_last = events.groupBy(key, "_slice").agg(F.max(ts).alias("_slice_max"))
    slice_last = slice_last.select(key, "_slice", F.lag("_slice_max").over(slices).alias("_before"))

    flagged = events.join(slice_last, [key, "_slice"]).withColumn(
        "_prev", F.coalesce(F.lag(ts).over(per_slice), F.col("_before"))
    )
    is_start = F.col("_prev").isNull() | (
        (F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev"))) > F.lit(gap_seconds * _MICROS)
    )
    flagged = flagged.withColumn("_start", F.when(is_start, F.col(ts)))
    flagged = flagged.withColumn(
        "_start_in_slice",
        F.max("_start").over(per_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )

    # Latest session start in the key's earlier slices, for events whose
    # session began before their slice.
    carry = flagged.groupBy(key, "_slice").agg(F.max("_start").alias("_last_start"))
    carry = carry.select(
        key,
        "_slice",
        F.max("_last_start").over(slices.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    out = flagged.join(carry, [key, "_slice"]).withColumn(
        start_col, F.coalesce(F.col("_start_in_slice"), F.col("_carry"))
    )
    return out.drop("_slice", "_before", "_prev", "_start", "_start_in_slice", "_carry")
