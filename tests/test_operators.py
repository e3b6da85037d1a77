"""Relational, ranking and dedup operators on small hand-built tables."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from telesales.operators import dedup, ranking, relational

CALLS = "id long, area string, calls_made long, calls_successful long"


@pytest.fixture
def calls(spark):
    rows = [
        (1, "IT", 10, 5),
        (2, "Marketing", 20, 10),
        (3, "Marketing", 30, 3),
        (4, "it", 40, 4),
        (5, " IT", 50, 5),
        (6, None, 60, 6),
        (7, "IT", None, None),
        (7, "IT", None, None),
    ]
    return spark.createDataFrame(rows, CALLS)


def test_filter_in_list_is_exact(calls):
    ids = sorted(r.id for r in relational.filter_in_list(calls, "area", ["IT", "Marketing"]).collect())
    assert ids == [1, 2, 3, 7, 7]


def test_filter_in_list_empty_list_keeps_nothing(calls):
    assert relational.filter_in_list(calls, "area", []).count() == 0


def test_filter_in_list_rejects_bad_arguments(calls):
    with pytest.raises(ValueError, match="Area"):
        relational.filter_in_list(calls, "Area", ["IT"])
    with pytest.raises(ValueError):
        relational.filter_in_list(calls, "area", "IT")


def test_filter_threshold_drops_nulls(calls):
    assert sorted(r.id for r in relational.filter_threshold(calls, "calls_successful", 4).collect()) == [1, 2, 5, 6]


def test_join_using_multiplies_repeats_and_drops_unmatched(spark, calls):
    sales = spark.createDataFrame(
        [(7, "Ann", "a", "1"), (7, "Ann", "a", "1"), (1, "Bo", "b", "2"), (99, "Cy", "c", "3"), (None, "Nil", "n", "4")],
        "id long, name string, address string, sales_amount string",
    )
    joined = relational.join_using(calls, sales, ["id"])
    assert joined.columns == ["id", "area", "calls_made", "calls_successful", "name", "address", "sales_amount"]
    assert sorted(r.id for r in joined.collect()) == [1, 7, 7, 7, 7]


def test_join_on_keys_requires_distinct_column_names(spark, calls):
    facts = spark.createDataFrame([(1, 1), (2, 1)], "id long, caller_id long")
    with pytest.raises(ValueError, match="rename"):
        relational.join_on_keys(calls, facts, "id", "caller_id")
    out = relational.join_on_keys(calls, facts.withColumnRenamed("id", "sale_id"), "id", "caller_id")
    assert sorted(r.sale_id for r in out.collect()) == [1, 2]


def test_sort_by_column_puts_nulls_first_ascending_and_last_descending(calls):
    asc = [r.id for r in relational.sort_by_column(calls, "calls_made", True, ["id"]).collect()]
    desc = [r.id for r in relational.sort_by_column(calls, "calls_made", False, ["id"]).collect()]
    assert asc == [7, 7, 1, 2, 3, 4, 5, 6]
    assert desc == [6, 5, 4, 3, 2, 1, 7, 7]


def test_sort_by_column_checks_the_column(calls):
    with pytest.raises(ValueError):
        relational.sort_by_column(calls, "missing")


def test_top_k_keeps_order_and_rejects_bad_k(calls):
    order = [F.col("calls_made").desc_nulls_last(), F.col("id").asc()]
    assert [r.id for r in relational.top_k(calls, order, 3).collect()] == [6, 5, 4]
    for bad in (0, -1, True, 2.0):
        with pytest.raises(ValueError):
            relational.top_k(calls, order, bad)


def test_group_sum_keeps_null_group_and_null_sum(calls):
    got = {r.area: r.total for r in relational.group_sum(calls, ["area"], {"total": "calls_made"}).collect()}
    assert got[None] == 60
    assert got["IT"] == 10
    solo = calls.where(F.col("id") == 7)
    assert relational.group_sum(solo, ["area"], {"total": "calls_made"}).first().total is None


def test_top_n_per_group_ties_small_groups_and_existing_rank(spark):
    df = spark.createDataFrame(
        [(1, "a", 5.0, 9), (2, "a", 5.0, 9), (3, "a", 4.0, 9), (4, "b", 1.0, 9), (5, None, 2.0, 9)],
        "id long, g string, v double, rank long",
    )
    out = ranking.top_n_per_group(df, "g", [F.col("v").desc(), F.col("id").asc()], 2)
    got = sorted((r.g or "", r.id, r.rank) for r in out.collect())
    assert got == [("", 5, 1), ("a", 1, 1), ("a", 2, 2), ("b", 4, 1)]


def test_top_n_per_group_dense_rank_shares_ranks(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 5), (3, "a", 4), (4, "a", 3)], "id long, g string, v long")
    out = ranking.top_n_per_group(df, "g", [F.col("v").desc()], 2, method="dense_rank")
    assert sorted((r.id, r.rank) for r in out.collect()) == [(1, 1), (2, 1), (3, 2)]


def test_top_n_per_group_checks_arguments(calls):
    with pytest.raises(ValueError):
        ranking.top_n_per_group(calls, "nope", [F.col("id")], 1)
    with pytest.raises(ValueError):
        ranking.top_n_per_group(calls, "area", [F.col("id")], True)


def test_number_within_groups_matches_a_plain_window(spark):
    rnd = random.Random(5)
    # One group holds most rows, as a hot department would.
    rows = [(i, "hot" if rnd.random() < 0.7 else rnd.choice(["x", "y", None]), rnd.randint(0, 40)) for i in range(3000)]
    rows += [rows[10], rows[10], rows[11]]  # identical repeats
    df = spark.createDataFrame(rows, "id long, g string, v long")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = ranking.number_within_groups(df, "g", order, num_slices=13)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())
    assert got.columns == ["id", "g", "v", "rank"]


def test_keep_one_per_key_and_collapse_copies(calls):
    assert dedup.keep_one_per_key(calls, "id").count() == 7
    copies = {r.id: r.copies for r in dedup.collapse_copies(calls, "id", ["area"]).collect()}
    assert copies[7] == 2 and copies[1] == 1


def test_top_n_per_group_by_column_name(spark):
    df = spark.createDataFrame([(1, "a", 5.0), (2, "a", None), (3, "a", 7.0), (4, "b", 1.0)], "id long, g string, v double")
    got = sorted((r.g, r.id, r.rank) for r in ranking.top_n_per_group(df, "g", "v", 2).collect())
    assert got == [("a", 1, 2), ("a", 3, 1), ("b", 4, 1)]
    with pytest.raises(ValueError, match="V"):
        ranking.top_n_per_group(df, "g", "V", 2)
