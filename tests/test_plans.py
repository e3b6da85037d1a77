"""Physical plans have the shape the scale design relies on."""

import contextlib
import io

import pytest

from telesales import jobs

from . import support


@pytest.fixture(scope="module")
def folder():
    return support.data_dir("sf0.001")


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


_plan = _formatted


def test_top_k_does_not_sort_everything(spark, folder):
    assert "TakeOrderedAndProject" in _plan(jobs.top_k(spark, folder))
    assert "TakeOrderedAndProject" in _plan(jobs.department_top_sellers(spark, folder))


@pytest.mark.parametrize("name", ["top_n_per_group", "top_performers", "top_products_per_department",
                                  "best_salesperson", "top_product_per_country", "top_companies_per_country"])
def test_small_top_n_limits_groups_before_the_shuffle(spark, folder, name):
    plan = _formatted(getattr(jobs, name)(spark, folder).select("rank"))
    assert "WindowGroupLimit" in plan, name


def test_department_filter_reaches_the_scan(spark, folder):
    plan = _formatted(jobs.department_top_sellers(spark, folder))
    assert "PushedFilters: [IsNotNull(area), EqualTo(area,IT)" in plan
    plan = _formatted(jobs.top_products_per_department(spark, folder))
    assert "EqualTo(country,Netherlands)" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = _formatted(jobs.top_product_per_country(spark, folder))
    assert "ReadSchema: struct<country:string,product_sold:string,quantity:bigint>" in plan


@pytest.mark.parametrize("name", ["department_breakdown", "top_performers", "best_salesperson",
                                  "average_age_per_department", "employee_scorecard", "agent_daily_activity"])
def test_reports_run_without_python(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "Python" not in plan and "ArrowEval" not in plan, name


def test_sale_call_log_is_aggregated_before_joining_employees(spark, folder):
    plan = _formatted(jobs.average_age_per_department(spark, folder))
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:], "the log side of the join should be a partial aggregate"
