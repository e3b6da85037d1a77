"""Every query with reference SQL returns what its SQL states, on the sf0.01 tables and the dirty copy."""

import pytest

from telesales import jobs
from telesales.plans import sql

from . import support

NAMES = sql.available()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return support.data_dir(request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return support.duckdb_over(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, folder, duck, name):
    got = support.spark_rows(getattr(jobs, name)(spark, folder))
    want = support.sql_rows(duck, sql.load(name))
    assert support.diff(got, want) is None, support.diff(got, want)


def test_every_sql_file_names_a_query():
    assert all(callable(getattr(jobs, name, None)) for name in NAMES)


def test_ordered_reports_come_back_in_order(spark, folder, duck):
    for name in ("department_top_sellers", "department_top_sellers_corrected", "top_k", "sort_by_column"):
        got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
        want = duck.execute(sql.load(name)).fetchall()
        assert [support.normalise([r]) for r in got] == [support.normalise([r]) for r in want], name
