"""Per-group ranking: row numbers, top-N and arg-max per group.

Top-N with a small N is a window plus a filter on the rank.  Catalyst plans
that as a ``WindowGroupLimit`` on both sides of the shuffle, so each map task
forwards at most N rows per group: a department or country holding a third
of all rows costs nothing extra.

Numbering *every* row of a group is different: a plain window sends a whole
group to one task.  With only a handful of departments that is a handful of
tasks, whatever the cluster size.  ``number_within_groups`` therefore ranges
the rows over many tasks by (group, order), numbers them inside each task,
and adds the row counts of the earlier tasks of the same group -- an exact
distributed prefix sum whose only extra state is one row per (task, group).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns, require_positive_int
from telesales.sources.storage import checkpoint_root


def _group_cols(groups: Sequence[str]) -> list[str]:
    return [groups] if isinstance(groups, str) else list(groups)


def _order_cols(df: DataFrame, order: Sequence[Column] | str) -> list[Column]:
    """Sort keys; a plain column name means that column, largest first, NULLs last."""
    if isinstance(order, str):
        require_columns(df, order)
        return [F.col(order).desc_nulls_last()]
    return list(order)


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str] | str,
    order: Sequence[Column] | str,
    n: int,
    rank_col: str = "rank",
    method: str = "row_number",
) -> DataFrame:
    """At most ``n`` rows per group, best first by ``order``, with their rank.

    ``order`` is a list of sort keys, or the name of one column to rank
    largest first.  ``method`` is ``row_number`` (every row its own
    position; ties cut by the later sort keys), ``rank`` or ``dense_rank``
    (equal values share a rank).  An existing column called ``rank_col`` is
    replaced.  A group smaller than ``n`` is kept whole.
    """
    groups = _group_cols(groups)
    require_columns(df, *groups)
    order = _order_cols(df, order)
    require_positive_int(n, "n")
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[method]
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, fn().over(window).cast("long"))
    return ranked.where(F.col(rank_col) <= n)


def best_per_group(
    df: DataFrame, groups: Sequence[str] | str, order: Sequence[Column] | str, rank_col: str = "rank"
) -> DataFrame:
    """The first row of each group in ``order`` (an arg-max), with rank 1."""
    return top_n_per_group(df, groups, order, 1, rank_col)


def number_within_groups(
    df: DataFrame,
    groups: Sequence[str] | str,
    order: Sequence[Column],
    rank_col: str = "rank",
    num_slices: int | None = None,
) -> DataFrame:
    """Number every row of each group from 1 in ``order``, with no gaps.

    ``order`` should make rows distinct within a group except for identical
    repeats; those get consecutive numbers.  NULL group values form one
    group.  Work is spread over ``num_slices`` range partitions (default:
    ``spark.sql.shuffle.partitions``) regardless of how many groups exist.

    The rows numbered inside their slice are checkpointed (eagerly, to the
    session's checkpoint folder) before the per-slice counts are taken from
    them: range bounds come from sampling, so two separate passes over the
    input could cut the slices differently.  Reading one persisted result
    keeps every row's slice and local number consistent, and survives lost
    executors.
    """
    groups = _group_cols(groups)
    require_columns(df, *groups)
    spark = df.sparkSession
    checkpoint_root(spark)
    slices = num_slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(g).asc_nulls_first() for g in groups]
    ranged = df.repartitionByRange(slices, *group_order, *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *groups).orderBy(*order))
    ).checkpoint()
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    keys = ["_slice", *groups]
    offsets = (
        local.groupBy(*keys)
        .agg(F.max("_local").alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
        .select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_offset")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    return local.join(offsets, cond, "inner").select(
        *[c for c in df.columns if c != rank_col],
        (F.col("_local") + F.col("_offset")).cast("long").alias(rank_col),
    )
