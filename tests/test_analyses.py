"""Analyses of sale calls and call attempts on a few rows, with the expected rows worked out by hand."""

import datetime as dt

import pytest

from telesales.plans import activity, quality, sales, statistics

# All employees, companies, calls and attempts below are made up for the tests.
CALLS = "id long, area string, calls_made long, calls_successful long"
FACTS = "caller_id long, company string, country string, product_sold string, quantity long, call_time timestamp"
ATTEMPTS = "attempt_id long, caller_id long, started_at timestamp, received_at timestamp, outcome string"


def _at(month, day, hour=10, minute=0):
    return dt.datetime(2026, month, day, hour, minute, tzinfo=dt.timezone.utc)


def _rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


@pytest.fixture(scope="module")
def calls(spark):
    rows = [(1, "IT", 10, 5), (1, "IT", 10, 5), (2, "IT", 10, 5), (3, "IT", 10, 9), (4, "HR", 4, 1), (5, "HR", 0, 0), (6, None, 9, 9)]
    return spark.createDataFrame(rows, CALLS)


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        (1, "Acme", "Belgium", "lamp", 10, _at(1, 31, 23, 59)),
        (2, "Acme", "Belgium", "lamp", 5, _at(2, 1, 0, 0)),
        (2, "Bolt", "Belgium", "desk", 15, _at(2, 6)),
        (1, "Bolt", "France", "lamp", 4, _at(2, 7)),
        (4, "Cato", "Atlantis", "lamp", 7, _at(1, 5)),
        (4, "Cato", "France", "lamp", 3, _at(3, 5)),
        (9, None, None, "lamp", None, _at(2, 7)),
        (1, "Acme", "Belgium", None, 2, None),
    ]
    return spark.createDataFrame(rows, FACTS)


@pytest.fixture(scope="module")
def attempts(spark):
    rows = [
        (1, 1, _at(2, 2, 9, 0), _at(2, 2, 10, 0), "sale"),  # a Monday; exactly an hour is in time
        (1, 1, _at(2, 2, 9, 0), _at(2, 2, 10, 0), "sale"),
        (2, 1, _at(2, 2, 9, 30), _at(2, 2, 10, 31), "no_sale"),
        (3, 1, _at(2, 2, 10, 1), _at(2, 2, 10, 1), "busy"),
        (4, 4, _at(2, 8, 23, 59), _at(2, 10, 23, 59), "busy"),
    ]
    return spark.createDataFrame(rows, ATTEMPTS)


def test_growth_needs_the_calendar_month_before(calls, facts):
    got = _rows(sales.monthly_growth_per_area(calls, facts), "area", "month", "quantity", "growth")
    jan, feb, mar = (dt.date(2026, m, 1) for m in (1, 2, 3))
    # HR sold nothing in February, so March has nothing to grow from; caller 9 is no employee.
    assert got == {("IT", jan, 10, None), ("IT", feb, 24, 1.4), ("HR", jan, 7, None), ("HR", mar, 3, None)}


def test_rolling_week_holds_seven_days_and_no_more(facts):
    got = _rows(sales.rolling_7day_quantity_per_product(facts), "product_sold", "day", "day_quantity", "week_quantity")
    lamp = [((1, 5), 7, 7), ((1, 31), 10, 10), ((2, 1), 5, 15), ((2, 7), 4, 9), ((3, 5), 3, 3)]
    assert got == {("lamp", dt.date(2026, *day), own, week) for day, own, week in lamp} | {("desk", dt.date(2026, 2, 6), 15, 15)}


def test_products_of_equal_quantity_share_a_rank(facts):
    got = _rows(sales.product_dense_rank_per_country(facts), "country", "product_sold", "total_quantity")
    assert got == {("Belgium", "lamp", 15), ("Belgium", "desk", 15), ("France", "lamp", 7), ("Atlantis", "lamp", 7)}
    assert len(_rows(sales.product_dense_rank_per_country(facts, ranks=1).where("country = 'Belgium'"), "product_sold")) == 2


def test_matrix_shows_listed_countries_only(facts):
    got = _rows(sales.country_product_matrix(facts, ["Belgium", "France"]), "product_sold", "belgium", "france")
    assert got == {("lamp", 15, 7), ("desk", 15, 0), (None, 2, 0)}


def test_shared_companies_have_two_callers(facts):
    got = _rows(sales.shared_companies(facts), "company", "callers", "sale_calls")
    assert got == {("Acme", 2, 3), ("Bolt", 2, 2)}


def test_department_breakdown_by_country_counts_employees_once(calls, facts):
    got = _rows(sales.department_breakdown_by_country(calls, facts), "area", "country", "sale_calls", "total_quantity", "callers")
    assert got == {("IT", "Belgium", 4, 32, 2), ("IT", "France", 1, 4, 1), ("HR", "Atlantis", 1, 7, 1), ("HR", "France", 1, 3, 1)}


def test_late_attempts_are_over_an_hour_behind(attempts):
    got = _rows(activity.late_attempts_daily(attempts), "day", "attempts", "late", "late_share", "max_lag_s")
    assert got == {(dt.date(2026, 2, 2), 3, 1, 1 / 3, 3660), (dt.date(2026, 2, 8), 1, 1, 1.0, 172_800)}


def test_conversion_by_weekday_and_hour(attempts):
    got = _rows(activity.hourly_conversion(attempts), "weekday", "hour", "attempts", "sales", "sale_rate")
    assert got == {(1, 9, 2, 1, 0.5), (1, 10, 1, 0, 0.0), (7, 23, 1, 0, 0.0)}


def test_funnel_without_conversations_has_no_sale_rate(calls, attempts):
    got = _rows(activity.outcome_funnel_per_area(calls, attempts), "area", "attempts", "reached", "sales", "reach_rate", "sale_rate")
    assert got == {("IT", 3, 2, 1, 2 / 3, 0.5), ("HR", 1, 0, 0, 0.0, None)}


def test_sessions_end_after_more_than_half_an_hour(attempts):
    got = _rows(activity.agent_shift_sessions(attempts).selectExpr("caller_id", "attempts", "sales", "hour(session_start) AS hour"), "*")
    assert got == {(1, 2, 1, 9), (1, 1, 0, 10), (4, 1, 0, 23)}


def test_percent_rank_counts_lower_rates(calls):
    got = _rows(statistics.success_rate_percentile_rank(calls), "id", "area", "rate", "pct_rank")
    assert got == {(1, "IT", 0.5, 0.0), (2, "IT", 0.5, 0.0), (3, "IT", 0.9, 1.0), (4, "HR", 0.25, 0.0)}


def test_anomalies_stand_off_from_their_department(spark):
    # Eleven at one half and one at nothing: the odd one lies sqrt(11) deviations below the mean.
    frame = spark.createDataFrame([(i, "IT", 10, 5 if i else 0) for i in range(12)], CALLS)
    (got,) = statistics.agent_anomalies(frame).collect()
    assert got.id == 0 and got.z == pytest.approx(-(11**0.5))


def test_callers_missing_from_either_side(spark, calls, facts):
    people = spark.createDataFrame([(1, "A"), (2, "B"), (7, "C")], "id long, name string")
    assert _rows(quality.unmatched_employee_ids(calls, people), "*") == {(i, "employee_calls") for i in (3, 4, 5, 6)} | {(7, "employee_sales")}
    assert _rows(quality.employees_without_sale_calls(calls, facts), "id") == {(3,), (5,), (6,)}
    assert _rows(quality.orphan_sale_calls(calls, people, facts), "caller_id", "sale_calls", "total_quantity") == {(9, 1, None)}
