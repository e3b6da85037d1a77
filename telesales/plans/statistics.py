"""Statistical views of employees and sales: outliers, standings, estimates, samples.

Department-level statistics are computed as aggregates (one row per
department or per distinct value) and joined back, never as a window over a
whole department, so a department with a third of all employees does not
become one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.functions import amount_as_money
from telesales.operators.dedup import keep_one_per_key
from telesales.operators.graph import bipartite_components
from telesales.operators.sketches import stratified_sample


def _rated(calls: DataFrame) -> DataFrame:
    usable = keep_one_per_key(calls, "id").where(
        F.col("area").isNotNull() & (F.col("calls_made") > 0) & F.col("calls_successful").isNotNull()
    )
    return usable.select("id", "area", (F.col("calls_successful") / F.col("calls_made")).alias("rate"))


def agent_anomalies(calls: DataFrame, z_limit: float = 3.0) -> DataFrame:
    """Employees whose success rate is more than ``z_limit`` standard deviations from their department's mean."""
    rated = _rated(calls)
    stats = rated.groupBy("area").agg(F.avg("rate").alias("_mean"), F.stddev_pop("rate").alias("_sd"))
    scored = rated.join(stats, "area").where(F.col("_sd") > 0)
    scored = scored.withColumn("z", (F.col("rate") - F.col("_mean")) / F.col("_sd"))
    return scored.where(F.abs("z") > z_limit).select("id", "area", "rate", "z")


def success_rate_percentile_rank(calls: DataFrame) -> DataFrame:
    """Each employee's success rate and percent rank within the department.

    The rank counts employees with a strictly lower rate.  It is computed on
    one row per (department, distinct rate) -- a running count over those --
    and joined back, so it stays cheap however large a department is.
    """
    rated = _rated(calls)
    per_rate = rated.groupBy("area", "rate").agg(F.count(F.lit(1)).alias("_at"))
    below = Window.partitionBy("area").orderBy("rate").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("area")
    per_rate = per_rate.select(
        "area",
        "rate",
        F.coalesce(F.sum("_at").over(below), F.lit(0)).alias("_lower"),
        F.sum("_at").over(whole).alias("_n"),
    )
    joined = rated.join(per_rate, ["area", "rate"])
    pct = F.when(F.col("_n") > 1, F.col("_lower") / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return joined.select("id", "area", "rate", pct.alias("pct_rank"))


def approx_distinct_companies_per_country(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact sale calls and a HyperLogLog++ estimate of distinct companies per country."""
    return facts.groupBy("country").agg(
        F.count(F.lit(1)).alias("sale_calls"),
        F.approx_count_distinct("company", rsd).cast("double").alias("companies"),
    )


def approx_amount_quantiles_per_area(calls: DataFrame, sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Employees with an amount, and approximate median and 90th percentile amount, per department.

    ``percentile_approx`` keeps a bounded sketch per department, with rank
    error at most ``n / accuracy``; the answers are amounts that occur.
    """
    people = keep_one_per_key(calls.select("id", "area"), "id").join(
        keep_one_per_key(sales.select("id", "sales_amount"), "id"), "id"
    )
    amounts = people.select("area", amount_as_money("sales_amount").alias("amount")).where(
        F.col("amount").isNotNull()
    )
    return amounts.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amount", 0.5, accuracy).alias("p50"),
        F.percentile_approx("amount", 0.9, accuracy).alias("p90"),
    )


def approx_top_products(facts: DataFrame, report_share: float = 0.0175, tracked: int = 10_000) -> DataFrame:
    """Products with an estimated share of sale calls of at least ``report_share``.

    Spark's frequent-items sketch keeps at most ``tracked`` counters per task,
    however many products there are; estimates are off by less than
    4 / ``tracked`` of all rows.
    """
    most = int(1 / report_share) + 1  # no more products than this can have such a share
    sold = facts.where(F.col("product_sold").isNotNull())
    top = sold.agg(F.expr(f"approx_top_k(product_sold, {2 * most}, {tracked})").alias("top"), F.count("*").alias("n"))
    items = top.select(F.explode("top").alias("top"), "n").select("top.item", "top.count", "n")
    return items.where(F.col("count") >= F.col("n") * report_share).select(F.col("item").alias("product_sold"), F.col("count").alias("est_rows"))


def stratified_sample_employees(calls: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the employees of every department, each equally likely."""
    return stratified_sample(keep_one_per_key(calls, "id"), "area", "id", fraction, seed)


def company_agent_components(facts: DataFrame) -> DataFrame:
    """Employees grouped by shared customers: component (smallest id) and its size."""
    links = facts.where(F.col("company").isNotNull()).select("caller_id", "company")
    labels = bipartite_components(links, "caller_id", "company")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("caller_id", "component", "size")
