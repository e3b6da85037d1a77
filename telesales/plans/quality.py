"""Data-quality and reconciliation checks across the four inputs.

Each check compares keys or profiles columns with aggregations only; the
skewed sale-call log is reduced per caller (partial aggregation, before any
shuffle) before it meets the employee tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.functions import POSTCODE_PATTERN
from telesales.operators.dedup import keep_one_per_key


def table_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and distinct non-NULL values for every column of every table.

    One aggregation per table counts rows, non-NULL values and distinct
    values of every column in a single pass, on the values' own types (text
    compares exactly, case and spaces included).  Spark plans the several
    distinct counts as one expanded two-phase aggregation, partially
    combined in every task before the shuffle.  The one-row result per table
    is then turned into one row per column.
    """
    parts = []
    for name, df in tables.items():
        totals = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(c).alias(f"filled_{i}") for i, c in enumerate(df.columns)],
            *[F.count_distinct(c).alias(f"distinct_{i}") for i, c in enumerate(df.columns)],
        )
        per_column = F.array(
            *[
                F.struct(
                    F.lit(c.lower()).alias("column_name"),
                    F.col(f"filled_{i}").alias("filled"),
                    F.col(f"distinct_{i}").alias("distinct"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            totals.select(F.lit(name).alias("table_name"), "rows", F.inline(per_column))
        )
    profile = reduce(DataFrame.unionByName, parts)
    return profile.select(
        "table_name", "column_name", "rows", (F.col("rows") - F.col("filled")).alias("nulls"), "distinct"
    )


def unmatched_employee_ids(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Ids present in exactly one employee table, with the table that has them."""
    # Numeric tags keep the per-id aggregation a hash aggregation.
    tagged = calls.select("id", F.lit(1).alias("tag")).unionByName(sales.select("id", F.lit(2).alias("tag")))
    per_id = tagged.groupBy("id").agg(F.min("tag").alias("lo"), F.max("tag").alias("hi"))
    name = F.when(F.col("lo") == 1, "employee_calls").otherwise("employee_sales")
    return per_id.where(F.col("lo") == F.col("hi")).select("id", name.alias("present_in"))


def employees_without_sale_calls(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Employees with call counts who never appear as caller of a sale call."""
    callers = facts.select(F.col("caller_id").alias("id")).distinct()
    return keep_one_per_key(calls, "id").join(callers, "id", "left_anti")


def orphan_sale_calls(calls: DataFrame, sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Sale calls whose caller is in neither employee table, summed per caller id."""
    per_caller = facts.groupBy("caller_id").agg(
        F.count(F.lit(1)).alias("sale_calls"), F.sum("quantity").alias("total_quantity")
    )
    known = calls.select("id").unionByName(sales.select("id")).distinct()
    return per_caller.join(known, per_caller["caller_id"] == known["id"], "left_anti")


def namesakes_per_department(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """(area, name) pairs held by two or more distinct employee ids, with those ids."""
    people = (
        calls.select("id", "area")
        .join(sales.select("id", "name"), "id")
        .where(F.col("area").isNotNull() & F.col("name").isNotNull())
        .distinct()
    )
    groups = people.groupBy("area", "name").agg(
        F.count(F.lit(1)).alias("employees"), F.sort_array(F.collect_list("id")).alias("ids")
    )
    return groups.where(F.col("employees") >= 2)


def postcode_quality_by_area(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Per department: employees, how many have an extractable postcode, and the share."""
    people = keep_one_per_key(calls.select("id", "area"), "id").join(
        keep_one_per_key(sales.select("id", "address"), "id"), "id"
    )
    has_code = F.coalesce(F.col("address").rlike(POSTCODE_PATTERN), F.lit(False))
    per_area = people.groupBy("area").agg(
        F.count(F.lit(1)).alias("employees"), F.sum(has_code.cast("long")).alias("with_postcode")
    )
    return per_area.withColumn("share", F.col("with_postcode") / F.col("employees"))
