"""Intervals of time: how many overlap at once, and which join into one.

For overlaps, every interval is one more at its start and one less at its end; the running
sum of these changes is the number in progress.  It is summed within short
slices of time, each in its own place, on top of what was in progress when the
slice began.  Joining works alike: it starts within slices, so no task gets all
intervals of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.functions import utc_date
from telesales.operators.checks import require_columns

_DAY = 86_400_000_000


def daily_peaks(intervals: DataFrame, start: str, end: str, slice_seconds: int = 600) -> DataFrame:
    """``(day, peak, peak_at)`` for every UTC day in which an interval ``[start, end)`` is in progress.

    An interval that ends when another starts doesn't overlap it.  Intervals
    that run past midnight count on each of their days.  ``peak_at`` is the
    first instant of the day with ``peak`` intervals in progress.  Intervals
    without a start or end, or that end no later than they start, count nowhere.
    """
    require_columns(intervals, start, end)
    bounds = intervals.select(F.unix_micros(start).alias("low"), F.unix_micros(end).alias("high")).where("low < high")

    def change(at, by: int):
        return F.struct(at.cast("long").alias("at"), F.lit(by).cast("long").alias("by"))

    # Midnights within an interval change nothing, but are instants of the next day.
    first, last = F.floor(F.col("low") / _DAY) + 1, F.floor((F.col("high") - 1) / _DAY)
    midnights = F.when(first <= last, F.transform(F.sequence(first, last), lambda day: change(day * _DAY, 0)))
    changes = F.concat(F.array(change(F.col("low"), 1), change(F.col("high"), -1)), F.coalesce(midnights, F.array()))
    changes = bounds.select(F.inline(changes)).withColumn("slice", F.floor(F.col("at") / (slice_seconds * 1_000_000)))

    # One row per slice: the span of time bounds this table, not the number of intervals.
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    opening = changes.groupBy("slice").agg(F.sum("by").alias("by"))
    opening = opening.select("slice", F.coalesce(F.sum("by").over(earlier), F.lit(0)).alias("open"))
    # Ordered by time alone: all changes of one instant count at once.
    within = F.sum("by").over(Window.partitionBy("slice").orderBy("at"))
    running = changes.withColumn("within", within).join(opening, "slice").select("at", (F.col("open") + F.col("within")).alias("count"))
    peaks = running.groupBy(utc_date(F.timestamp_micros("at")).alias("day")).agg(F.max(F.struct("count", (-F.col("at")).alias("soonest"))).alias("peak"))
    return peaks.where("peak.count > 0").select("day", F.col("peak.count").alias("peak"), F.timestamp_micros(-F.col("peak.soonest")).alias("peak_at"))


def _join_touching(intervals: DataFrame, keys: list[str], start: str, end: str, total: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(start)
    reach = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("_opens", F.when(reach.isNull() | (F.col(start) > reach), 1).otherwise(0))
    numbered = marked.withColumn("_group", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    joined = numbered.groupBy(*keys, "_group").agg(F.min(start).alias(start), F.max(end).alias(end), F.sum(total).alias(total))
    return joined.drop("_group")


def merge_intervals(intervals: DataFrame, key: str, start: str, end: str, total: str, slice_seconds: int = 86_400) -> DataFrame:
    """Each key's overlapping or touching intervals ``[start, end)`` as one, with the sum of ``total``.

    They are joined within slices of time first; only what is left of each
    slice meets by key.
    """
    sliced = intervals.select(key, start, end, total, F.floor(F.unix_micros(start) / (slice_seconds * 1_000_000)).alias("_slice"))
    joined = _join_touching(sliced, [key, "_slice"], start, end, total).drop("_slice")
    return _join_touching(joined, [key], start, end, total).select(key, start, end, total)
