"""Reports on hand-built inputs where the published reading and the corrected one differ."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telesales.plans import reports

# All employees, names, addresses and sales below are made up for the tests.
CALLS = "id long, area string, calls_made long, calls_successful long"
SALES = "id long, name string, address string, sales_amount string"
FACTS = ("id long, caller_id long, company string, city string, country string, product_sold string, "
         "quantity long, age long, call_time timestamp")


def _calls(spark, rows):
    return spark.createDataFrame(rows, CALLS)


def _sales(spark, rows):
    return spark.createDataFrame(rows, SALES)


def _facts(spark, rows):
    t = dt.datetime(2026, 2, 1, 10, 0)
    return spark.createDataFrame([(i, c, "Acme BV", "Oss", country, p, q, a, t) for i, (c, country, p, q, a) in enumerate(rows)], FACTS)


def test_top_sellers_text_order_versus_numeric_order(spark):
    calls = _calls(spark, [(1, "IT", 10, 5), (2, "IT", 10, 5), (3, "IT", 10, 5), (4, "HR", 1, 1)])
    sales = _sales(spark, [(1, "A", "x", "9999"), (2, "B", "x", "99252"), (3, "C", "x", "100000"), (4, "D", "x", "5")])
    coded = [r.sales_amount for r in reports.department_top_sellers(calls, sales, ["IT"], 3).collect()]
    fixed = [r.sales_amount for r in reports.department_top_sellers_corrected(calls, sales, ["IT"], 3).collect()]
    assert coded == ["9999", "99252", "100000"]
    assert fixed == ["100000", "99252", "9999"]


def test_top_sellers_puts_unparsable_and_null_amounts_last(spark):
    calls = _calls(spark, [(1, "IT", 1, 1), (2, "IT", 1, 1), (3, "IT", 1, 1)])
    sales = _sales(spark, [(1, "A", "x", None), (2, "B", "x", "n/a"), (3, "C", "x", "10")])
    fixed = [r.id for r in reports.department_top_sellers_corrected(calls, sales, ["IT"], 5).collect()]
    assert fixed == [3, 1, 2]


def test_top_performers_count_threshold_versus_rate(spark):
    # successful of made: 57/60, 76/200, 75/100, 151/200
    calls = _calls(spark, [(1, "IT", 60, 57), (2, "IT", 200, 76), (3, "IT", 100, 75), (4, "IT", 200, 151)])
    sales = _sales(spark, [(i, f"N{i}", "x", "100") for i in range(1, 5)])
    coded = sorted(r.name for r in reports.top_performers(calls, sales, 75, 10).collect())
    fixed = sorted(r.name for r in reports.top_performers_corrected(calls, sales, 75, 10).collect())
    assert coded == ["N2", "N4"]
    assert fixed == ["N1", "N4"]


def test_top_performers_ranks_formatted_text_as_coded(spark):
    calls = _calls(spark, [(1, "IT", 100, 80), (2, "IT", 100, 80), (3, "IT", 100, 80)])
    sales = _sales(spark, [(1, "A", "x", "9999"), (2, "B", "x", "99252"), (3, "C", "x", "100000")])
    coded = [(r.total_sales_amount, r.rank) for r in reports.top_performers(calls, sales).orderBy("rank").collect()]
    fixed = [(r.total_sales_amount, r.rank) for r in reports.top_performers_corrected(calls, sales).orderBy("rank").collect()]
    assert coded == [("99,252", 1), ("9,999", 2), ("100,000", 3)]
    assert fixed == [("100,000", 1), ("99,252", 2), ("9,999", 3)]


def test_top_performers_namesakes_merge_only_as_coded(spark):
    calls = _calls(spark, [(1, "IT", 100, 80), (2, "IT", 100, 80)])
    sales = _sales(spark, [(1, "Jan Smit", "x", "10"), (2, "Jan Smit", "x", "20")])
    assert reports.top_performers(calls, sales).count() == 1
    assert reports.top_performers(calls, sales).first().total_calls_made == 200
    assert reports.top_performers_corrected(calls, sales).count() == 2


def test_best_salesperson_fan_out_versus_once_per_employee(spark):
    sales = _sales(spark, [(1, "A", "x", "100"), (2, "B", "x", "200")])
    facts = _facts(spark, [(1, "NL", "P", 1, 30), (1, "NL", "P", 1, 30), (1, "NL", "P", 1, 30), (2, "NL", "P", 1, 30)])
    coded = reports.best_salesperson(sales, facts).first()
    fixed = reports.best_salesperson_corrected(sales, facts).first()
    assert (coded.name, coded.total_sales_amounty) == ("A", 300)
    assert (fixed.name, fixed.total_sales_amount) == ("B", 200)


def test_best_salesperson_counts_repeated_employee_rows(spark):
    sales = _sales(spark, [(1, "A", "x", "100.75"), (1, "A", "x", "100.75")])
    facts = _facts(spark, [(1, "NL", "P", 1, 30), (1, "NL", "P", 1, 30)])
    assert reports.best_salesperson(sales, facts).first().total_sales_amounty == 403
    assert reports.best_salesperson_corrected(sales, facts).first().total_sales_amount == 100


def test_addresses_corrected_keeps_two_columns(spark):
    calls = _calls(spark, [(1, "Marketing", 1, 1), (2, "marketing", 1, 1)])
    sales = _sales(spark, [(1, "A", "Dreef 1, 1234AB, Oss", "1"), (2, "B", "2345 CD, Ede", "1")])
    coded = reports.department_addresses(calls, sales).collect()
    fixed = reports.department_addresses_corrected(calls, sales).collect()
    assert [(r.id, r.postcode) for r in coded] == [(1, "1234AB")]
    assert [tuple(r) for r in fixed] == [("Dreef 1, 1234AB, Oss", "1234AB")]


def test_join_pre_aggregation_counts_repeated_employee_rows(spark):
    # Employee 1 is delivered twice: every sale call of theirs counts twice, as in a row-level join.
    calls = _calls(spark, [(1, "IT", 1, 1), (1, "IT", 1, 1), (2, "HR", 1, 1)])
    facts = _facts(spark, [(1, "Netherlands", "Mouse", 5, 20), (1, "Netherlands", "Mouse", None, 40),
                           (2, "Netherlands", "Pen", None, None), (3, "Netherlands", "Mouse", 9, 50)])
    top = {(r.area, r.product_sold): r.total_quantity for r in reports.top_products_per_department(calls, facts).collect()}
    assert top == {("IT", "Mouse"): 10, ("HR", "Pen"): None}
    ages = {r.area: r.avg_age for r in reports.average_age_per_department(calls, facts).collect()}
    assert ages == {"IT": 30, "HR": None}


def test_breakdown_sums_money_exactly(spark):
    calls = _calls(spark, [(i, "IT", 50, 29) for i in range(1, 4)])
    sales = _sales(spark, [(1, "A", "x", "0.10"), (2, "B", "x", "0.20"), (3, "C", "x", " 1234567.70 ")])
    row = reports.department_breakdown(calls, sales).first()
    assert (row.total_sales_amount, row.total_calls_made, row.success_calls_perc) == ("1,234,568", 150, 57)


@pytest.mark.parametrize("n", [0, -2, True])
def test_reports_reject_bad_limits(spark, n):
    calls = _calls(spark, [(1, "IT", 1, 1)])
    sales = _sales(spark, [(1, "A", "x", "1")])
    with pytest.raises(ValueError):
        reports.top_performers(calls, sales, 75, n)


def test_product_ties_break_by_name_with_null_first(spark):
    facts = _facts(spark, [(1, "BE", "b", 5, 1), (1, "BE", "a", 5, 1), (1, "BE", None, 5, 1)])
    row = reports.top_product_per_country(facts).first()
    assert row.product_sold is None and row.total_quantity == 5 and row.rank == 1
    assert reports.top_product_per_country(facts.where(F.col("product_sold").isNotNull())).first().product_sold == "a"


def test_reports_over_the_log_equal_those_over_its_summary(spark):
    calls = _calls(spark, [(1, "IT", 1, 1), (1, "IT", 1, 1), (2, "HR", 1, 1), (3, None, 1, 1)])
    sales = _sales(spark, [(1, "A", "x", "10.50"), (2, "B", "x", None), (3, "C", "x", "7")])
    facts = _facts(spark, [
        (1, "Netherlands", "Mouse", 5, 20), (1, "Netherlands", "Mouse", None, None), (1, "Belgium", "Pen", 2, 30),
        (2, "Netherlands", None, 3, 40), (2, None, "Mouse", None, 50), (3, "Netherlands", "Pen", 4, None),
        (9, "Netherlands", "Mouse", 8, 60), (1, "Netherlands", "Mouse", 5, 20),
    ])
    summary = reports.sale_call_summary(facts)
    for build in (
        lambda f: reports.top_products_per_department(calls, f),
        lambda f: reports.best_salesperson(sales, f),
        lambda f: reports.top_product_per_country(f),
        lambda f: reports.average_age_per_department(calls, f),
    ):
        assert sorted(build(facts).collect(), key=repr) == sorted(build(summary).collect(), key=repr)


def test_pre_aggregated_reports_match_row_level_joins_under_skew(spark):
    import random

    rnd = random.Random(21)
    calls = _calls(spark, [(i, rnd.choice(["IT", "HR", " HR", None]), 10, 5) for i in range(1, 40)] + [(1, "IT", 10, 5)])
    sales = _sales(spark, [(i, f"N{i % 7}", "x", rnd.choice(["10.25", "7", None, "n/a"])) for i in range(1, 45)]
                   + [(1, "N1", "x", "10.25")])
    # Caller 1 makes a third of all sale calls; callers above 40 are unknown.
    rows = [(1 if rnd.random() < 1 / 3 else rnd.randint(2, 50),
             rnd.choice(["Netherlands", "Belgium", None]), rnd.choice(["Mouse", "Pen", None]),
             rnd.choice([1, 2, 5, None]), rnd.choice([20, 35, None])) for _ in range(3000)]
    facts = _facts(spark, rows).repartition(8)

    joined = calls.join(facts, calls["id"] == facts["caller_id"])
    want_products = (
        joined.where(F.col("country") == "Netherlands").groupBy("area", "product_sold")
        .agg(F.sum("quantity").alias("q"))
    )
    got_products = reports.top_products_per_department(calls, facts, n=100).select(
        "area", "product_sold", F.col("total_quantity").alias("q")
    )
    assert sorted(got_products.collect(), key=repr) == sorted(want_products.collect(), key=repr)

    want_age = joined.groupBy("area").agg(F.avg("age").cast("long").alias("a"))
    got_age = reports.average_age_per_department(calls, facts).select("area", F.col("avg_age").alias("a"))
    assert sorted(got_age.collect(), key=repr) == sorted(want_age.collect(), key=repr)

    amount = F.regexp_extract("sales_amount", r"^\s*(-?[0-9]+(\.[0-9]{1,2})?)\s*$", 1)
    fan = sales.join(facts, sales["id"] == facts["caller_id"]).withColumn(
        "amount", F.when(amount != "", amount).cast("decimal(18,2)")
    )
    want_totals = fan.groupBy("caller_id", "name", "country").agg(F.sum("amount").cast("long").alias("t"))
    best = reports.best_salesperson(sales, facts).collect()
    totals = {(r.caller_id, r.country): r.t for r in want_totals.collect()}
    for row in best:
        assert row.total_sales_amounty == totals[(row.caller_id, row.country)]
        rivals = [t for (c, k), t in totals.items() if k == row.country and t is not None]
        assert row.total_sales_amounty is None and not rivals or row.total_sales_amounty == max(rivals)
