"""One function per query: ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the inputs as Parquet tables named
``employee_calls``, ``employee_sales``, ``sales_calls`` and
``call_attempts``.  Each function loads what it needs with the declared
schemas and returns the lazy result; queries that write (sinks, ingest, the
report run, streams) write below a fresh folder in the session's checkpoint
location and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telesales import functions as fx
from telesales.operators import dedup, ranking, relational
from telesales.plans import activity, batch, customers, models, quality, reports, sales, statistics
from telesales.sources import csv, ingest, storage, tables, warehouse

def _most_calls_first():
    return [F.col("calls_made").desc_nulls_last(), F.col("id").asc()]


def _largest_quantity_first():
    return [F.col("quantity").desc_nulls_last(), F.col("id").asc()]


def _calls(spark, d):
    return tables.employee_calls(spark, d)


def _sales(spark, d):
    return tables.employee_sales(spark, d)


def _facts(spark, d):
    return tables.sales_calls(spark, d)


def _attempts(spark, d):
    return tables.call_attempts(spark, d)


# ---------------------------------------------------------------- primitives


def csv_sink_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee call counts written as one CSV file and read back as text."""
    folder = storage.fresh_dir(spark, "csv_sink_single")
    csv.write_single_csv(_calls(spark, data_dir), folder)
    return csv.read_csv_text(spark, folder)


def csv_sink_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 employees with most calls written in order to one CSV file, read back numbered."""
    folder = storage.fresh_dir(spark, "csv_sink_ordered")
    top = relational.top_k(_calls(spark, data_dir), _most_calls_first(), 100)
    csv.write_single_csv(top, folder, ordered=True)
    return csv.read_back_numbered(spark, folder)


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees of the IT and Marketing departments, names matched exactly."""
    return relational.filter_in_list(_calls(spark, data_dir), "area", ["IT", "Marketing"])


def filter_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with more than 75 successful calls."""
    return relational.filter_threshold(_calls(spark, data_dir), "calls_successful", 75)


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee names and addresses only."""
    return relational.project_columns(_sales(spark, data_dir), "name", "address")


def derive_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call counts with the number of unsuccessful calls appended."""
    calls = _calls(spark, data_dir)
    return relational.derive_column(
        calls, "calls_unsuccessful", F.col("calls_made") - F.col("calls_successful")
    )


def alias_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale calls and quantity per country, under report column names."""
    return _facts(spark, data_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("sale_calls"), F.sum("quantity").alias("total_quantity")
    )


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of the people reached per country, truncated to a whole number."""
    return _facts(spark, data_dir).groupBy("country").agg(fx.truncate_to_long(F.avg("age")).alias("avg_age"))


def join_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two employee tables joined on id: key once, then call counts, then details."""
    return relational.join_using(_calls(spark, data_dir), _sales(spark, data_dir), ["id"])


def join_on_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees joined to each of their sale calls (sale id renamed ``sale_id``)."""
    facts = _facts(spark, data_dir).withColumnRenamed("id", "sale_id")
    return relational.join_on_keys(_calls(spark, data_dir), facts, "id", "caller_id")


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total calls made and successful per department as stored."""
    return relational.group_sum(
        _calls(spark, data_dir),
        ["area"],
        {"total_calls_made": "calls_made", "total_calls_successful": "calls_successful"},
    )


def group_sum_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per country and product."""
    return relational.group_sum(_facts(spark, data_dir), ["country", "product_sold"], {"total_quantity": "quantity"})


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of the people reached per country."""
    return relational.group_avg(_facts(spark, data_dir), ["country"], "age", "avg_age")


def row_number_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee numbered within its department, most calls first."""
    return ranking.number_within_groups(_calls(spark, data_dir), "area", _most_calls_first())


def top_n_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three employees with most calls per department."""
    return ranking.top_n_per_group(_calls(spark, data_dir), "area", _most_calls_first(), 3)


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The biggest sale call by quantity in each country."""
    return ranking.best_per_group(_facts(spark, data_dir), "country", _largest_quantity_first())


def sort_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee details sorted by name (code point order, NULLs first), then id."""
    return relational.sort_by_column(_sales(spark, data_dir), "name", ascending=True, tie_breakers=["id"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 sale calls with the largest quantity, in order."""
    return relational.top_k(_facts(spark, data_dir), _largest_quantity_first(), 100)


def regex_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The town part of each address: the text after its last comma."""
    return _sales(spark, data_dir).select(
        "id", "address", fx.extract_first_match("address", fx.TOWN_PATTERN).alias("town")
    )


def postcode_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first Dutch postcode found in each address."""
    return _sales(spark, data_dir).select(
        "id", "address", fx.extract_first_match("address", fx.POSTCODE_PATTERN).alias("postcode")
    )


def format_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales amounts as whole euros with thousands separators."""
    return _sales(spark, data_dir).select(
        "id", "sales_amount", fx.format_amount(fx.amount_as_money("sales_amount")).alias("amount_text")
    )


def ratio_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated success percentage per employee."""
    return _calls(spark, data_dir).select(
        "id",
        "calls_made",
        "calls_successful",
        fx.ratio_percent("calls_successful", "calls_made").alias("success_perc"),
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales amount text as a double, NULL where it is not a plain number."""
    return _sales(spark, data_dir).select("id", "sales_amount", fx.amount_as_double("sales_amount").alias("amount"))


# ------------------------------------------------------------------- reports


def department_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IT's 100 best sellers, ordered by the amount text as published."""
    return reports.department_top_sellers(_calls(spark, data_dir), _sales(spark, data_dir))


def department_top_sellers_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """IT's 100 best sellers by numeric amount."""
    return reports.department_top_sellers_corrected(_calls(spark, data_dir), _sales(spark, data_dir))


def department_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing employees with their address and postcode."""
    return reports.department_addresses(_calls(spark, data_dir), _sales(spark, data_dir))


def department_addresses_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marketing employees' addresses and postcodes only."""
    return reports.department_addresses_corrected(_calls(spark, data_dir), _sales(spark, data_dir))


def department_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: formatted sales total, call totals and success percentage."""
    return reports.department_breakdown(_calls(spark, data_dir), _sales(spark, data_dir))


def top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 (area, name) groups per department over 75 successful calls, as published."""
    return reports.top_performers(_calls(spark, data_dir), _sales(spark, data_dir))


def top_performers_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 employees per department with a success rate above 75 %."""
    return reports.top_performers_corrected(_calls(spark, data_dir), _sales(spark, data_dir))


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 3 products per department over sale calls to the Netherlands."""
    return reports.top_products_per_department(_calls(spark, data_dir), _facts(spark, data_dir))


def best_salesperson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the best salesperson with the published join fan-out."""
    return reports.best_salesperson(_sales(spark, data_dir), _facts(spark, data_dir))


def best_salesperson_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the best salesperson counting each amount once."""
    return reports.best_salesperson_corrected(_sales(spark, data_dir), _facts(spark, data_dir))


def top_product_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sold product in each country."""
    return reports.top_product_per_country(_facts(spark, data_dir))


def average_age_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean age of people reached per department."""
    return reports.average_age_per_department(_calls(spark, data_dir), _facts(spark, data_dir))


def report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight reports written as CSV below a fresh folder; rows written per report."""
    return batch.run_report_batch(
        spark,
        tables.table_path(data_dir, "employee_calls"),
        tables.table_path(data_dir, "employee_sales"),
        tables.table_path(data_dir, "sales_calls"),
        storage.fresh_dir(spark, "report_batch"),
    )


# -------------------------------------------------------------------- ingest


def ingest_employee_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated employee call counts, written with a quarantine, read back."""
    return ingest.ingest_employee_calls(
        spark, tables.table_path(data_dir, "employee_calls"), storage.fresh_dir(spark, "ingest_employee_calls")
    )


def ingest_employee_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated employee details with money amounts, written with a quarantine, read back."""
    return ingest.ingest_employee_sales(
        spark, tables.table_path(data_dir, "employee_sales"), storage.fresh_dir(spark, "ingest_employee_sales")
    )


def ingest_sales_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale calls once each with their key fields present, written with a quarantine, read back."""
    return ingest.ingest_sales_calls(
        spark, tables.table_path(data_dir, "sales_calls"), storage.fresh_dir(spark, "ingest_sales_calls")
    )


def ingest_call_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts once each with a known outcome, written with a quarantine, read back."""
    return ingest.ingest_call_attempts(
        spark, tables.table_path(data_dir, "call_attempts"), storage.fresh_dir(spark, "ingest_call_attempts")
    )


def conform_sale_call_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale calls under their country's canonical name, written with a quarantine of unknown spellings, read back."""
    folder = storage.fresh_dir(spark, "conform_sale_call_countries")
    return ingest.conform_sale_call_countries(_facts(spark, data_dir), tables.country_aliases(spark, data_dir), folder)


def load_sales_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale-call log loaded as a fact table with keys for companies and products; returns the facts."""
    folder = storage.fresh_dir(spark, "load_sales_star")
    return warehouse.load_sales_star(_facts(spark, data_dir), tables.country_aliases(spark, data_dir), folder)


# ------------------------------------------------------------ reconciliation

def table_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values of every input column."""
    return quality.table_quality_profile(
        {
            "employee_calls": _calls(spark, data_dir),
            "employee_sales": _sales(spark, data_dir),
            "sales_calls": _facts(spark, data_dir),
            "call_attempts": _attempts(spark, data_dir),
        }
    )


def unmatched_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee ids found in only one of the two employee tables."""
    return quality.unmatched_employee_ids(_calls(spark, data_dir), _sales(spark, data_dir))


def employees_without_sale_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with call counts but no sale call."""
    return quality.employees_without_sale_calls(_calls(spark, data_dir), _facts(spark, data_dir))


def orphan_sale_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale calls of callers unknown to both employee tables, per caller."""
    return quality.orphan_sale_calls(_calls(spark, data_dir), _sales(spark, data_dir), _facts(spark, data_dir))


def namesakes_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names shared by several employees within a department."""
    return quality.namesakes_per_department(_calls(spark, data_dir), _sales(spark, data_dir))


def postcode_quality_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department, the share of employees with an extractable postcode."""
    return quality.postcode_quality_by_area(_calls(spark, data_dir), _sales(spark, data_dir))


def dedup_sales_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale-call log with redelivered copies removed."""
    return dedup.keep_one_per_key(_facts(spark, data_dir), "id")


def dedup_call_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The attempt log with redelivered copies removed."""
    return activity.distinct_attempts(_attempts(spark, data_dir))


# --------------------------------------------------------------- sale calls


def employee_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per employee: call counts, amount and sale-call activity."""
    return sales.employee_scorecard(_calls(spark, data_dir), _sales(spark, data_dir), _facts(spark, data_dir))


def department_breakdown_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale calls, quantity and callers per department and country."""
    return sales.department_breakdown_by_country(_calls(spark, data_dir), _facts(spark, data_dir))


def daily_quantity_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale calls and quantity per UTC call day and country."""
    return sales.daily_quantity_per_country(_facts(spark, data_dir))


def rolling_7day_quantity_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and day, quantity that day and over the last seven days."""
    return sales.rolling_7day_quantity_per_product(_facts(spark, data_dir))


def monthly_growth_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per department and month with month-on-month growth."""
    return sales.monthly_growth_per_area(_calls(spark, data_dir), _facts(spark, data_dir))


def country_product_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity per product with one column per country."""
    return sales.country_product_matrix(_facts(spark, data_dir))


def product_dense_rank_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five quantity ranks of products per country, ties shared."""
    return sales.product_dense_rank_per_country(_facts(spark, data_dir))


def top_companies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with most sale calls per country."""
    return sales.top_companies_per_country(_facts(spark, data_dir))


def shared_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies sold to by two or more employees."""
    return sales.shared_companies(_facts(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by department, country and product with every subtotal."""
    return sales.sales_cube(_calls(spark, data_dir), _facts(spark, data_dir), tables.country_aliases(spark, data_dir))


# ------------------------------------------------------------- attempt log


def agent_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee and day: attempts, conversations, sales and talk time."""
    return activity.agent_daily_activity(_attempts(spark, data_dir))


def outcome_funnel_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per department: reach and sale rates of call attempts."""
    return activity.outcome_funnel_per_area(_calls(spark, data_dir), _attempts(spark, data_dir))


def hourly_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale rate by weekday and hour of call start."""
    return activity.hourly_conversion(_attempts(spark, data_dir))


def late_attempts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per call day, attempts logged more than an hour late."""
    return activity.late_attempts_daily(_attempts(spark, data_dir))


def first_last_call_per_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee: first and last attempt and active days."""
    return activity.first_last_call_per_agent(_attempts(spark, data_dir))


def agent_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working sessions per employee, split at pauses over 30 minutes."""
    return activity.agent_shift_sessions(_attempts(spark, data_dir))


def peak_concurrent_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the most calls in progress at once and when."""
    return customers.peak_concurrent_calls(_attempts(spark, data_dir))


def attempt_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about caller and company when each attempt was dialled, as training data."""
    return activity.attempt_history_features(_attempts(spark, data_dir))


# --------------------------------------------------------------- customers


def sale_call_attempt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale call with the successful attempt that led to it."""
    return customers.sale_call_attempt_match(_facts(spark, data_dir), _attempts(spark, data_dir))


def first_sale_by_attempt_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the n-th attempt to a company brings its first sale."""
    return customers.first_sale_by_attempt_number(_attempts(spark, data_dir))


def share_sale_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per employee, and the part of all sales that their conversations earned."""
    return customers.share_sale_credit(_facts(spark, data_dir), _attempts(spark, data_dir))


def callback_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies to call again: their last attempt reached nobody."""
    return customers.callback_list(_attempts(spark, data_dir))


def company_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies by month of first purchase, and how many of them buy in each later month."""
    return customers.company_retention_cohorts(_facts(spark, data_dir))


def company_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's recency, frequency and volume of purchases, scored 1 to 5."""
    return customers.company_value_scores(_facts(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for every company to offer next, learned from sale calls before June 2026."""
    return customers.recommend_products(_facts(spark, data_dir), until=dt.datetime(2026, 6, 1))


# -------------------------------------------------------------- statistics


def agent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose success rate is over three deviations from their department's."""
    return statistics.agent_anomalies(_calls(spark, data_dir))


def success_rate_percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success rate and percent rank within the department."""
    return statistics.success_rate_percentile_rank(_calls(spark, data_dir))


def approx_distinct_companies_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale calls and an estimate of distinct companies per country."""
    return statistics.approx_distinct_companies_per_country(_facts(spark, data_dir))


def approx_amount_quantiles_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile amount per department."""
    return statistics.approx_amount_quantiles_per_area(_calls(spark, data_dir), _sales(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a large share of sale calls, from a bounded summary."""
    return statistics.approx_top_products(_facts(spark, data_dir))


def stratified_sample_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 10 % sample of employees in every department."""
    return statistics.stratified_sample_employees(_calls(spark, data_dir))


def company_agent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees grouped by chains of shared customers."""
    return statistics.company_agent_components(_facts(spark, data_dir))


# ------------------------------------------------------------------ models


def predict_call_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale likelihood of attempts from May 2026, learned from earlier ones."""
    return models.predict_call_success(_attempts(spark, data_dir))


def agent_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees' behaviour profiles from k-means on their call figures."""
    return models.agent_clusters(_calls(spark, data_dir), _attempts(spark, data_dir))


def forecast_daily_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quantity forecast per country for four weeks after the data."""
    return models.forecast_daily_quantity(_facts(spark, data_dir))
