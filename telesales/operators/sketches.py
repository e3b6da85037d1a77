"""Random samples of exact size within groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.operators.checks import require_columns
from telesales.operators.ranking import number_within_groups


def stratified_sample(df: DataFrame, strata: str, key: str, fraction: float, seed: int = 17) -> DataFrame:
    """Exactly ``round(fraction * n)`` rows of each stratum of ``n`` rows, equally likely.

    Each row gets a pseudo-random number from a hash of its key and the
    seed, so the draw is reproducible and unaffected by partitioning or task
    retries; the rows with the smallest numbers in their stratum are kept.
    Numbering within strata is spread over many tasks, so a stratum holding
    a third of the rows is not one task's work.
    """
    require_columns(df, strata, key)
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    draw = df.withColumn("_draw", F.xxhash64(F.col(key), F.lit(seed)))
    sizes = df.groupBy(strata).agg(F.count(F.lit(1)).alias("_n"))
    numbered = number_within_groups(draw, strata, [F.col("_draw").asc(), F.col(key).asc()], rank_col="_pos")
    quota = F.round(F.col("_n") * F.lit(fraction)).cast("long")
    kept = numbered.join(sizes, numbered[strata].eqNullSafe(sizes[strata])).where(F.col("_pos") <= quota)
    return kept.select(*[numbered[c] for c in df.columns])
