"""Analyses of the sale-call log: per country, product, company, day and employee.

The log is the large table.  Every analysis aggregates it before anything
else: Spark's partial aggregation combines rows inside each task before the
shuffle, so one caller or country holding a third of the log turns into a
few rows per task.  Joins to the employee tables happen on those aggregates,
with each employee counted once (repeated employee rows are identical).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.functions import amount_as_money, month_start, name_key, utc_date
from telesales.operators.dedup import keep_one_per_key
from telesales.operators.ranking import top_n_per_group

# Country names as the company register spells them; other spellings are
# not counted by the country matrix.
CANONICAL_COUNTRIES = ["Netherlands", "Belgium", "Germany", "Luxembourg", "France"]


def _employee_areas(calls: DataFrame) -> DataFrame:
    return keep_one_per_key(calls.select("id", "area"), "id")


def employee_scorecard(calls: DataFrame, sales: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per employee id in either employee table, with sale-call activity."""
    activity = (
        facts.groupBy("caller_id", "company")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity"))
        .groupBy("caller_id")
        .agg(
            F.sum("rows").alias("sale_calls"),
            F.sum("quantity").alias("total_quantity"),
            F.count("company").alias("companies"),
        )
    )
    people = keep_one_per_key(calls, "id").join(
        keep_one_per_key(sales.select("id", "name", "sales_amount"), "id"), "id", "full_outer"
    )
    joined = people.join(activity, people["id"] == activity["caller_id"], "left")
    return joined.select(
        "id",
        "area",
        "name",
        "calls_made",
        "calls_successful",
        amount_as_money("sales_amount").alias("amount"),
        F.coalesce("sale_calls", F.lit(0)).alias("sale_calls"),
        "total_quantity",
        F.coalesce("companies", F.lit(0)).alias("companies"),
    )


def department_breakdown_by_country(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Sale calls, quantity and active callers per department and customer country."""
    per_caller = facts.groupBy("caller_id", "country").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("quantity").alias("quantity")
    )
    joined = per_caller.join(_employee_areas(calls), per_caller["caller_id"] == F.col("id"))
    return joined.groupBy("area", "country").agg(
        F.sum("rows").alias("sale_calls"),
        F.sum("quantity").alias("total_quantity"),
        F.count(F.lit(1)).alias("callers"),
    )


def daily_quantity_per_country(facts: DataFrame) -> DataFrame:
    """Sale calls and quantity per UTC call day and country; late rows go to their call day."""
    dated = facts.where(F.col("call_time").isNotNull()).withColumn("day", utc_date("call_time"))
    return dated.groupBy("day", "country").agg(
        F.count(F.lit(1)).alias("sale_calls"), F.sum("quantity").alias("total_quantity")
    )


def rolling_7day_quantity_per_product(facts: DataFrame, days: int = 7) -> DataFrame:
    """Per product and day: that day's quantity and the quantity of the ``days`` days ending it."""
    dated = facts.where(F.col("call_time").isNotNull() & F.col("product_sold").isNotNull())
    per_day = dated.groupBy("product_sold", utc_date("call_time").alias("day")).agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("day_quantity")
    )
    week = Window.partitionBy("product_sold").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    return per_day.withColumn("week_quantity", F.sum("day_quantity").over(week))


def monthly_growth_per_area(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Quantity per department and month with the change against the calendar month before."""
    dated = facts.where(F.col("call_time").isNotNull())
    per_caller = dated.groupBy("caller_id", month_start(utc_date("call_time")).alias("month")).agg(
        F.sum("quantity").alias("quantity")
    )
    joined = per_caller.join(_employee_areas(calls), per_caller["caller_id"] == F.col("id"))
    monthly = joined.groupBy("area", "month").agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"))
    by_month = Window.partitionBy("area").orderBy("month")
    prev_month = F.lag("month").over(by_month)
    prev_qty = F.lag("quantity").over(by_month)
    previous = F.when(prev_month == F.add_months("month", -1), prev_qty)
    with_prev = monthly.withColumn("previous", previous)
    growth = F.when(
        F.col("previous") != 0, (F.col("quantity") - F.col("previous")) / F.col("previous").cast("double")
    )
    return with_prev.select("area", "month", "quantity", growth.alias("growth"))


def country_product_matrix(facts: DataFrame, countries: Sequence[str] = tuple(CANONICAL_COUNTRIES)) -> DataFrame:
    """Products by country: quantity per product with one column per listed country.

    The pivot values are given, so Spark plans one aggregation without first
    collecting the distinct countries.
    """
    countries = list(countries)
    kept = facts.where(F.col("country").isin(countries))
    pivoted = kept.groupBy("product_sold").pivot("country", countries).agg(F.sum("quantity"))
    return pivoted.select(
        "product_sold", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c.lower()) for c in countries]
    )


def product_dense_rank_per_country(facts: DataFrame, ranks: int = 5) -> DataFrame:
    """Products per country by total quantity, equal totals sharing a rank, first ``ranks`` ranks."""
    totals = (
        facts.where(F.col("country").isNotNull() & F.col("product_sold").isNotNull())
        .groupBy("country", "product_sold")
        .agg(F.sum("quantity").alias("total_quantity"))
        .where(F.col("total_quantity").isNotNull())
    )
    order = [F.col("total_quantity").desc()]
    return top_n_per_group(totals, "country", order, ranks, method="dense_rank")


def top_companies_per_country(facts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with most sale calls per country."""
    totals = (
        facts.where(F.col("country").isNotNull() & F.col("company").isNotNull())
        .groupBy("country", "company")
        .agg(F.count(F.lit(1)).alias("sale_calls"), F.sum("quantity").alias("total_quantity"))
    )
    order = [F.col("sale_calls").desc(), F.col("company").asc()]
    return top_n_per_group(totals, "country", order, n)


def shared_companies(facts: DataFrame) -> DataFrame:
    """Companies sold to by two or more employees, with reach and first and last call."""
    per_pair = (
        facts.where(F.col("company").isNotNull())
        .groupBy("company", "caller_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("call_time").alias("first_call"),
            F.max("call_time").alias("last_call"),
        )
    )
    per_company = per_pair.groupBy("company").agg(
        F.count(F.lit(1)).alias("callers"),
        F.sum("rows").alias("sale_calls"),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    )
    return per_company.where(F.col("callers") >= 2)


def sales_cube(calls: DataFrame, facts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Sale calls, quantity and companies by department, country and product, with every subtotal.

    A column that a subtotal sums over is NULL; what isn't known is 'unknown'.
    """
    once = keep_one_per_key(facts.select("id", "caller_id", "company", "country", "product_sold", "quantity"), "id")
    # One row per caller and company first: a busy caller then meets the employee table with few rows.
    totals = [F.sum("sale_calls").alias("sale_calls"), F.sum("quantity").alias("quantity")]
    keys = ["caller_id", "country", name_key("product_sold").alias("product"), name_key("company").alias("company")]
    summed = once.groupBy(*keys).agg(F.count("*").alias("sale_calls"), F.sum("quantity").alias("quantity"))
    areas = _employee_areas(calls).select(F.col("id").alias("caller_id"), name_key("area").alias("area"))
    names = aliases.distinct().select(F.col("alias").alias("country"), F.col("country").alias("canonical"))
    found = summed.join(areas, "caller_id", "left").join(names, "country", "left")
    unknown = F.lit("unknown")
    cells = found.select(
        F.coalesce("area", unknown).alias("area"),
        F.coalesce("canonical", unknown).alias("country"),
        F.coalesce("product", unknown).alias("product"),
        "company",
        "sale_calls",
        "quantity",
    )
    cells = cells.groupBy("area", "country", "product", "company").agg(*totals)
    # Per subtotal and company first, then over companies: no set of names is ever held in one place.
    levels = ["area", "country", "product"]
    subtotals = [[*chosen, "company"] for n in range(len(levels) + 1) for chosen in combinations(levels, n)]
    by_company = cells.groupingSets(subtotals, *levels, "company").agg(F.grouping_id().alias("level"), *totals)
    return by_company.groupBy("level", *levels).agg(
        F.sum("sale_calls").alias("sale_calls"),
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"),
        F.count("company").alias("companies"),
    ).drop("level")
