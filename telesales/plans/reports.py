"""The eight department, product and country reports.

Each report takes the typed inputs as DataFrames and returns a lazy
DataFrame with the report's columns.  The reports' fixed constants
(department, country, threshold, sizes) are parameters with the published
values as defaults.  Inputs:

* ``calls`` -- employee call counts (``id, area, calls_made, calls_successful``)
* ``sales`` -- employee details (``id, name, address, sales_amount`` as text)
* ``facts`` -- sale calls (``id, caller_id, company, city, country,
  product_sold, quantity, age, call_time``)

Join semantics are those of a plain inner join -- every matching pair of
rows counts, so redelivered employee rows multiply -- but the sale-call log
is aggregated per caller *before* it meets the employee table.  The log is
the large, skewed side (one dialler account holds a tenth of it, and could
hold a third): partial aggregation shrinks every caller to a few rows per
task before any shuffle, and the join then multiplies each caller's totals by
the number of copies of its employee row, which gives exactly what the
row-level join gives.

Some reports exist twice.  The plain name keeps the report's published
definition, quirks included (text ordering of money, a count threshold where
a rate was meant, join fan-out), so its numbers stay comparable with earlier
issues; the ``_corrected`` variant computes what the report is meant to
show.  Ties are broken by key, so every result is deterministic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.functions import (
    POSTCODE_PATTERN,
    amount_as_money,
    extract_first_match,
    format_amount,
    ratio_percent,
    truncate_to_long,
)
from telesales.operators.checks import require_positive_int, require_values
from telesales.operators.dedup import collapse_copies
from telesales.operators.ranking import best_per_group, top_n_per_group
from telesales.operators.relational import filter_in_list, join_using

EMPLOYEE_COLUMNS = ["id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount"]


def _joined_employees(calls: DataFrame, sales: DataFrame) -> DataFrame:
    return join_using(calls, sales, ["id"])


def department_top_sellers(calls: DataFrame, sales: DataFrame, areas: Iterable[str] = ("IT",), k: int = 100) -> DataFrame:
    """A department's top ``k`` employees by sales amount, ordered as the amount's *text*.

    The published report orders the untyped amount text:
    '9999.5' ranks above '99653.96'.  NULL amounts go last, ties by id.
    Rows come back in report order (a top-k sort, no full sort).
    """
    require_positive_int(k, "k")
    kept = filter_in_list(_joined_employees(calls, sales), "area", require_values(areas, "areas"))
    order = [F.col("sales_amount").desc_nulls_last(), F.col("id").asc()]
    return kept.orderBy(*order).limit(k).select(*EMPLOYEE_COLUMNS)


def department_top_sellers_corrected(
    calls: DataFrame, sales: DataFrame, areas: Iterable[str] = ("IT",), k: int = 100
) -> DataFrame:
    """A department's top ``k`` employees by the amount's numeric value."""
    require_positive_int(k, "k")
    kept = filter_in_list(_joined_employees(calls, sales), "area", require_values(areas, "areas"))
    order = [amount_as_money("sales_amount").desc_nulls_last(), F.col("id").asc()]
    return kept.orderBy(*order).limit(k).select(*EMPLOYEE_COLUMNS)


def department_addresses(calls: DataFrame, sales: DataFrame, areas: Iterable[str] = ("Marketing",)) -> DataFrame:
    """A department's employees with their address and its Dutch postcode.

    The postcode is the first match of ``POSTCODE_PATTERN`` as found, ''
    when there is none and NULL for a NULL address.
    """
    kept = filter_in_list(calls, "area", require_values(areas, "areas"))
    joined = join_using(kept.select("id", "area"), sales.select("id", "name", "address"), ["id"])
    return joined.select(
        "id", "area", "name", "address", extract_first_match("address", POSTCODE_PATTERN).alias("postcode")
    )


def department_addresses_corrected(
    calls: DataFrame, sales: DataFrame, areas: Iterable[str] = ("Marketing",)
) -> DataFrame:
    """Only the address and postcode of a department's employees."""
    return department_addresses(calls, sales, areas).select("address", "postcode")


def department_breakdown(calls: DataFrame, sales: DataFrame) -> DataFrame:
    """Per department: sales total as text, call totals and the success percentage.

    The percentage is a ratio of sums (not a mean of ratios), truncated.
    Money is summed exactly as DECIMAL and rounded half to even only when
    formatted.
    """
    joined = _joined_employees(calls, sales.select("id", amount_as_money("sales_amount").alias("amount")))
    totals = joined.groupBy("area").agg(
        F.sum("amount").alias("total_sales_amount"),
        F.sum("calls_made").alias("total_calls_made"),
        F.sum("calls_successful").alias("total_calls_successful"),
    )
    return totals.select(
        "area",
        format_amount("total_sales_amount").alias("total_sales_amount"),
        "total_calls_made",
        "total_calls_successful",
        ratio_percent("total_calls_successful", "total_calls_made").alias("success_calls_perc"),
    )


def _performer_totals(calls: DataFrame, sales: DataFrame, keys: list[str]) -> DataFrame:
    joined = _joined_employees(
        calls, sales.select("id", "name", amount_as_money("sales_amount").alias("amount"))
    )
    return joined.groupBy(*keys).agg(
        F.sum("amount").alias("amount_total"),
        F.sum("calls_made").alias("total_calls_made"),
        F.sum("calls_successful").alias("total_calls_successful"),
    )


PERFORMER_COLUMNS = [
    "area", "name", "total_sales_amount", "total_calls_made",
    "total_calls_successful", "success_calls_perc", "rank",
]


def top_performers(calls: DataFrame, sales: DataFrame, threshold: int = 75, n: int = 3) -> DataFrame:
    """Top ``n`` (area, name) groups per department, ranked as the published report does.

    Namesakes in a department merge into one group; groups need more than
    ``threshold`` successful *calls* (a count, not a rate); ranking is on
    the formatted amount text ('99,252' before '9,999' before '100,000').
    """
    totals = _performer_totals(calls, sales, ["area", "name"])
    kept = totals.where(F.col("total_calls_successful") > F.lit(threshold))
    shaped = kept.select(
        "area",
        "name",
        format_amount("amount_total").alias("total_sales_amount"),
        "total_calls_made",
        "total_calls_successful",
        ratio_percent("total_calls_successful", "total_calls_made").alias("success_calls_perc"),
    )
    order = [F.col("total_sales_amount").desc_nulls_last(), F.col("name").asc_nulls_first()]
    return top_n_per_group(shaped, "area", order, n).select(*PERFORMER_COLUMNS)


def top_performers_corrected(calls: DataFrame, sales: DataFrame, threshold: int = 75, n: int = 3) -> DataFrame:
    """Top ``n`` employees per department by summed amount, success *rate* above ``threshold`` %.

    Employees are kept apart by id, the rate test is exact
    (``successful * 100 > threshold * made``) and ranking is numeric.
    """
    totals = _performer_totals(calls, sales, ["area", "id", "name"])
    kept = totals.where(F.col("total_calls_successful") * 100 > F.lit(threshold) * F.col("total_calls_made"))
    order = [
        F.col("amount_total").desc_nulls_last(),
        F.col("name").asc_nulls_first(),
        F.col("id").asc(),
    ]
    ranked = top_n_per_group(kept, "area", order, n)
    return ranked.select(
        "area",
        "name",
        format_amount("amount_total").alias("total_sales_amount"),
        "total_calls_made",
        "total_calls_successful",
        ratio_percent("total_calls_successful", "total_calls_made").alias("success_calls_perc"),
        "rank",
    )


def _employee_areas(calls: DataFrame) -> DataFrame:
    """One row per employee id with its department and its number of copies."""
    return collapse_copies(calls, "id", ["area"])


def sale_call_summary(facts: DataFrame) -> DataFrame:
    """The sale-call log reduced to one row per (caller, country, product).

    Carries the row count, the quantity sum (NULL when every quantity is
    NULL) and the sum and count of non-NULL ages: enough to answer every
    report over the log exactly, from a table far smaller than the log.
    """
    return facts.groupBy("caller_id", "country", "product_sold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("age").alias("age_sum"),
        F.count("age").alias("age_n"),
    )


def _is_summary(facts: DataFrame) -> bool:
    return "rows" in facts.columns and "age_n" in facts.columns


def _row_count(facts: DataFrame):
    """Number of sale-call rows behind a group, from the log or from its summary."""
    return F.sum("rows") if _is_summary(facts) else F.count(F.lit(1))


def top_products_per_department(
    calls: DataFrame, facts: DataFrame, countries: Iterable[str] = ("Netherlands",), n: int = 3
) -> DataFrame:
    """Top ``n`` products by quantity per department, over sale calls to ``countries``.

    ``facts`` is the sale-call log or its ``sale_call_summary``.
    """
    per_caller = (
        filter_in_list(facts, "country", require_values(countries, "countries"))
        .groupBy("caller_id", "product_sold")
        .agg(F.sum("quantity").alias("quantity"))
    )
    joined = per_caller.join(_employee_areas(calls), F.col("caller_id") == F.col("id"))
    totals = joined.groupBy("area", "product_sold").agg(
        F.sum(F.col("quantity") * F.col("copies")).alias("total_quantity")
    )
    order = [F.col("total_quantity").desc_nulls_last(), F.col("product_sold").asc_nulls_first()]
    return top_n_per_group(totals, "area", order, n).select("area", "product_sold", "total_quantity", "rank")


def _employee_amounts(sales: DataFrame) -> DataFrame:
    """One row per employee id with name, parsed amount and number of copies."""
    return collapse_copies(sales, "id", ["name", "sales_amount"]).select(
        "id", "name", amount_as_money("sales_amount").alias("amount"), "copies"
    )


def best_salesperson(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Per country, the caller with the largest amount summed over joined call rows.

    As in the published report, an employee's overall amount is added once
    per sale-call row (and per copy of the employee row): a join fan-out.
    The total is truncated to a whole number; the column keeps its published
    misspelt name ``total_sales_amounty``.  ``facts`` is the sale-call log
    or its ``sale_call_summary``.
    """
    calls_per_country = facts.groupBy("caller_id", "country").agg(_row_count(facts).alias("calls"))
    joined = calls_per_country.join(_employee_amounts(sales), F.col("caller_id") == F.col("id"))
    fan_out = (F.col("copies") * F.col("calls")).cast("decimal(19,0)")
    totals = joined.select(
        "caller_id", "name", "country", truncate_to_long(F.col("amount") * fan_out).alias("total_sales_amounty")
    )
    order = [F.col("total_sales_amounty").desc_nulls_last(), F.col("caller_id").asc()]
    return best_per_group(totals, "country", order).select(
        "caller_id", "name", "country", "total_sales_amounty", "rank"
    )


def best_salesperson_corrected(sales: DataFrame, facts: DataFrame) -> DataFrame:
    """Per country, the caller with the largest own amount, counted once per employee."""
    active = facts.select("caller_id", "country").distinct()
    joined = active.join(_employee_amounts(sales), F.col("caller_id") == F.col("id"))
    totals = joined.select(
        "caller_id", "name", "country", truncate_to_long("amount").alias("total_sales_amount")
    )
    order = [
        F.col("total_sales_amount").desc_nulls_last(),
        F.col("caller_id").asc(),
        F.col("name").asc_nulls_first(),
    ]
    return best_per_group(totals, "country", order).select(
        "caller_id", "name", "country", "total_sales_amount", "rank"
    )


def top_product_per_country(facts: DataFrame) -> DataFrame:
    """The product with the largest total quantity in each country.

    ``facts`` is the sale-call log or its ``sale_call_summary``.
    """
    totals = facts.groupBy("country", "product_sold").agg(F.sum("quantity").alias("total_quantity"))
    order = [F.col("total_quantity").desc_nulls_last(), F.col("product_sold").asc_nulls_first()]
    return best_per_group(totals, "country", order).select("country", "product_sold", "total_quantity", "rank")


def average_age_per_department(calls: DataFrame, facts: DataFrame) -> DataFrame:
    """Mean age of the people reached per department of the caller, truncated.

    Weighted by joined sale-call rows; the mean is carried as an exact sum
    and count through the per-caller pre-aggregation.  ``facts`` is the
    sale-call log or its ``sale_call_summary``.
    """
    if _is_summary(facts):
        ages = [F.sum("age_sum").alias("age_sum"), F.sum("age_n").alias("age_n")]
    else:
        ages = [F.sum("age").alias("age_sum"), F.count("age").alias("age_n")]
    per_caller = facts.groupBy("caller_id").agg(*ages)
    joined = per_caller.join(_employee_areas(calls), F.col("caller_id") == F.col("id"))
    totals = joined.groupBy("area").agg(
        F.sum(F.col("age_sum") * F.col("copies")).alias("age_sum"),
        F.sum(F.col("age_n") * F.col("copies")).alias("age_n"),
    )
    mean = F.try_divide(F.col("age_sum").cast("double"), F.col("age_n").cast("double"))
    return totals.select("area", truncate_to_long(mean).alias("avg_age"))
