"""As-of join: to every row on the left, the latest row on the right at or before its time.

A window over all rows of a key would send one busy key to one task.  So time
is also cut into slices: the latest match within a slice is found where the
slice's rows meet, and what earlier slices hold comes from a summary with one
row per key and slice.  The result doesn't depend on the slices' width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns


def latest_before(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    tie: str,
    match_col: str = "match",
    slice_seconds: int = 86_400,
) -> DataFrame:
    """``left`` with ``match_col``: the ``right`` row of the same ``keys`` with the latest ``right_ts`` up to ``left_ts``.

    ``match_col`` is a struct of the right columns that aren't keys, NULL where
    nothing matches.  Of equal times the largest ``tie`` wins.  A right row may
    match several left ones; NULL keys and times match nothing.
    """
    keys = list(keys)
    require_columns(left, *keys, left_ts)
    require_columns(right, *keys, right_ts, tie)
    first = [right_ts, tie]
    found = F.struct(*first, *[c for c in right.columns if c not in [*keys, *first]])
    whole = left.withColumn("_row", F.struct(*left.columns))
    complete = F.lit(True)
    for column in [*keys, left_ts]:
        complete = complete & F.col(column).isNotNull()

    asked = whole.where(complete).select(*keys, F.col(left_ts).alias("_ts"), "_row")
    offered = right.dropna(subset=[*keys, right_ts]).select(*keys, F.col(right_ts).alias("_ts"), found.alias("_found"))
    rows = asked.unionByName(offered, allowMissingColumns=True)
    rows = rows.withColumn("_slice", F.floor(F.unix_micros("_ts") / (slice_seconds * 1_000_000)))

    # Ordered by time alone, so that rows of the same instant see each other.
    up_to_now = Window.partitionBy(*keys, "_slice").orderBy("_ts")
    near = rows.withColumn("_near", F.max("_found").over(up_to_now)).where(F.col("_row").isNotNull())
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = rows.groupBy(*keys, "_slice").agg(F.max("_found").alias("_last"))
    summary = summary.select(*keys, "_slice", F.max("_last").over(earlier).alias("_before"))
    matched = near.join(summary, [*keys, "_slice"]).select("_row.*", F.coalesce("_near", "_before").alias(match_col))

    nothing = F.lit(None).cast(matched.schema[match_col].dataType)
    return matched.unionByName(left.where(~complete).withColumn(match_col, nothing))
