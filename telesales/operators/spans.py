"""Sums over a span of time that differs from row to row, such as the 30 days before each sale.

Joining every row with all rows in its span would make many pairs for a busy
key.  The sum over a span is the running total at its end less that at its
start instead.  Running totals are taken within slices of time, and a summary
with one row per key and slice says what earlier slices hold, so no task gets
all rows of a key.  Slices are long enough for the summary to be much smaller
than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns


def sums_between(
    asked: DataFrame,
    offered: DataFrame,
    key: str,
    after: str,
    upto: str,
    ts: str,
    value: str,
    total: str = "total",
    slice_seconds: int = 30 * 86_400,
) -> DataFrame:
    """``asked`` with ``total``: the sum of ``value`` over ``offered`` rows of its ``key`` with ``after < ts <= upto``.

    The sum is 0 where nothing lies in the span.  Rows of ``asked`` must differ
    from each other; those without a key or bound are left out.  Integers and
    decimals add up exactly; doubles may leave a tiny rest.
    """
    require_columns(asked, key, after, upto)
    require_columns(offered, key, ts, value)
    ends = F.array(
        F.struct(F.col(after).alias("_ts"), F.lit(False).alias("_end")), F.struct(F.col(upto).alias("_ts"), F.lit(True).alias("_end"))
    )
    probes = asked.dropna(subset=[key, after, upto]).select(F.col(key).alias("_key"), F.struct(*asked.columns).alias("_row"), F.inline(ends))
    values = offered.dropna(subset=[key, ts]).select(F.col(key).alias("_key"), F.col(ts).alias("_ts"), F.col(value).alias("_value"))
    rows = probes.unionByName(values, allowMissingColumns=True)
    rows = rows.withColumn("_slice", F.floor(F.unix_micros("_ts") / (slice_seconds * 1_000_000)))

    # Ordered by time alone, so that all values of one instant count at once.
    within = F.sum("_value").over(Window.partitionBy("_key", "_slice").orderBy("_ts"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy("_key", "_slice").agg(F.sum("_value").alias("_sum"))
    summary = summary.select("_key", "_slice", F.sum("_sum").over(earlier).alias("_before"))
    found = rows.withColumn("_within", within).where(F.col("_row").isNotNull()).join(summary, ["_key", "_slice"])

    # One number and the row itself is all that travels.
    so_far = F.coalesce("_within", F.lit(0)) + F.coalesce("_before", F.lit(0))
    gain = F.sum(F.when(F.col("_end"), so_far).otherwise(-so_far))
    return found.groupBy("_row").agg(gain.alias("_total")).select("_row.*", F.col("_total").alias(total))
