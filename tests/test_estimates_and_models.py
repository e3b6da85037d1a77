"""Approximate, sampled and learned queries, checked against exact answers or held-out data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import functions as F

from telesales import jobs
from telesales.functions import amount_as_money
from telesales.plans import models
from telesales.sources import tables

from . import support


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return support.data_dir(request.param)


def test_approx_distinct_companies_within_five_percent(spark, folder):
    duck = support.duckdb_over(folder)
    exact = dict(duck.execute("SELECT country, count(DISTINCT company) FROM sales_calls GROUP BY 1").fetchall())
    for row in jobs.approx_distinct_companies_per_country(spark, folder).collect():
        assert abs(row.companies - exact[row.country]) <= 0.05 * exact[row.country] + 1e-9


def test_approx_quantiles_are_amounts_near_the_right_rank(spark, folder):
    people = (
        jobs._calls(spark, folder).dropDuplicates(["id"]).join(jobs._sales(spark, folder).dropDuplicates(["id"]), "id")
        .select("area", amount_as_money("sales_amount").alias("a")).where("a IS NOT NULL").collect()
    )
    by_area = defaultdict(list)
    for r in people:
        by_area[r.area].append(r.a)
    for row in jobs.approx_amount_quantiles_per_area(spark, folder).collect():
        values = sorted(by_area[row.area])
        assert row.n == len(values)
        for q, got in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * len(values))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * len(values) + 1


def test_approx_top_products_meet_the_share_bounds(spark, folder):
    rows = jobs._facts(spark, folder).where("product_sold IS NOT NULL").select("product_sold").collect()
    truth = Counter(r.product_sold for r in rows)
    n = sum(truth.values())
    got = {r.product_sold: r.est_rows for r in jobs.approx_top_products(spark, folder).collect()}
    for product, count in truth.items():
        if count >= 0.02 * n:
            assert product in got
        if count < 0.015 * n:
            assert product not in got
    for product, est in got.items():
        assert abs(est - truth[product]) <= 0.005 * n


def test_stratified_sample_sizes(spark, folder):
    sample = jobs.stratified_sample_employees(spark, folder).collect()
    everyone = jobs._calls(spark, folder).dropDuplicates(["id"]).collect()
    n = Counter(r.area for r in everyone)
    k = Counter(r.area for r in sample)
    assert len({r.id for r in sample}) == len(sample)
    for area, size in n.items():
        assert abs(k.get(area, 0) - 0.1 * size) <= 3 * math.sqrt(0.09 * size) + 1


def test_components_agree_with_union_find(spark, folder):
    from .test_sessions_sketches_graph import _brute_components

    edges = [(r.caller_id, r.company) for r in jobs._facts(spark, folder).where("company IS NOT NULL").collect()]
    want = _brute_components(edges)
    sizes = Counter(want.values())
    got = jobs.company_agent_components(spark, folder).collect()
    assert {r.caller_id: r.component for r in got} == want
    assert all(r.size == sizes[r.component] for r in got)


def test_predicted_sales_rank_well_on_the_later_period(spark, folder):
    scores = jobs.predict_call_success(spark, folder)
    labels = (
        jobs._attempts(spark, folder).dropDuplicates(["attempt_id"])
        .select("attempt_id", (F.col("outcome") == "sale").cast("double").alias("label"))
    )
    joined = scores.join(labels, "attempt_id")
    assert joined.count() == scores.count()
    assert joined.where((F.col("p_sale") < 0) | (F.col("p_sale") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_sale", labelCol="label").evaluate(joined)
    assert auc >= 0.6


def test_forecast_beats_the_overall_mean_on_held_out_weeks(spark, folder):
    # Daily series are dense: a day without sale calls sold 0.
    facts = jobs._facts(spark, folder)
    cut = "2026-06-02"
    history = facts.where(F.col("call_time") < F.lit(cut).cast("timestamp"))
    forecast = models.forecast_daily_quantity(history, horizon_days=28)
    actual = models.daily_quantity(facts).where(F.col("day") >= F.lit(cut).cast("date"))
    mean = models.daily_quantity(history).groupBy("country").agg(F.avg("quantity").alias("mean"))
    scored = actual.join(forecast, ["country", "day"]).join(mean, "country")
    errors = scored.agg(
        F.avg(F.abs(F.col("quantity") - F.col("forecast_quantity"))).alias("model"),
        F.avg(F.abs(F.col("quantity") - F.col("mean"))).alias("mean"),
    ).first()
    assert scored.count() > 0
    assert errors.model <= errors.mean


def test_clusters_cover_each_profiled_employee_once(spark, folder):
    clusters = jobs.agent_clusters(spark, folder)
    rows = clusters.collect()
    assert {r.id for r in rows} == {r.id for r in tables.employee_calls(spark, folder).select("id").collect()}
    assert len({r.id for r in rows}) == len(rows) > 0
    assert {r.cluster for r in rows} <= set(range(4))
    assert len({r.cluster for r in rows}) >= 2


def test_clusters_separate_profiles_better_than_chance(spark, folder):
    clusters = jobs.agent_clusters(spark, folder)
    raw = VectorAssembler(inputCols=models.PROFILE_FEATURES, outputCol="raw").transform(clusters)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(raw).transform(raw)
    evaluator = ClusteringEvaluator(featuresCol="features", predictionCol="cluster")
    found = evaluator.evaluate(scaled)
    chance = evaluator.evaluate(scaled.withColumn("cluster", (F.rand(3) * 4).cast("int")))
    assert found >= 0.2
    assert found - chance >= 0.2
