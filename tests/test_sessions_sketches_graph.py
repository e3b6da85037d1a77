"""Sessions, frequent products, stratified samples and components against brute force."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from telesales.operators.graph import bipartite_components
from telesales.operators.sessions import session_starts
from telesales.operators.sketches import stratified_sample
from telesales.plans.statistics import approx_top_products

T0 = dt.datetime(2026, 1, 5, 7, 0)  # naive UTC, the session time zone of the tests


def _brute_sessions(events, gap):
    by_key = defaultdict(list)
    for key, t in events:
        by_key[key].append(t)
    starts = {}
    for key, times in by_key.items():
        times.sort()
        current = None
        prev = None
        for t in times:
            if prev is None or (t - prev).total_seconds() > gap:
                current = t
            starts[(key, t)] = current
            prev = t
    return starts


def test_session_starts_match_brute_force_across_slices(spark):
    rnd = random.Random(11)
    events = []
    for _ in range(2500):
        key = 7 if rnd.random() < 0.4 else rnd.randint(1, 20)  # caller 7 is hot
        t = T0 + dt.timedelta(seconds=rnd.choice([0, 1800, 1801]) + rnd.randint(0, 3 * 86400))
        events.append((key, t))
    events += [(3, T0), (3, T0), (3, T0 + dt.timedelta(minutes=30)), (3, T0 + dt.timedelta(minutes=61))]
    df = spark.createDataFrame(events, "k long, t timestamp")
    want = _brute_sessions(events, 1800)
    for slice_seconds in (60, 600, 86400):
        got = session_starts(df, "k", "t", 1800, slice_seconds).collect()
        assert len(got) == len(events)
        for row in got:
            assert row.session_start == want[(row.k, row.t)], (slice_seconds, row)


def test_top_products_bounds_hold_with_many_products(spark):
    rnd = random.Random(3)
    values = ["big" if (r := rnd.random()) < 0.3 else ("mid" if r < 0.4 else f"tail{rnd.randint(0, 30000)}") for _ in range(60000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)] * 50, "product_sold string").repartition(7)
    truth = Counter(values)
    got = {r.product_sold: r.est_rows for r in approx_top_products(df, tracked=4096).collect()}
    assert set(got) == {"big", "mid"}
    assert all(abs(est - truth[value]) <= 0.005 * len(values) for value, est in got.items())
    assert approx_top_products(df.where("false")).count() == 0


def test_stratified_sample_sizes_and_reproducibility(spark):
    rows = [(i, "big" if i % 10 < 7 else ("small" if i % 10 < 9 else None)) for i in range(5000)] + [(99999, "solo")]
    df = spark.createDataFrame(rows, "id long, area string")
    first = stratified_sample(df, "area", "id", 0.1, seed=3)
    again = stratified_sample(df.repartition(5), "area", "id", 0.1, seed=3)
    picked = first.collect()
    assert sorted(picked) == sorted(again.collect())
    sizes = Counter(r.area for r in picked)
    n = Counter(a for _, a in rows)
    for area, count in n.items():
        assert sizes.get(area, 0) == round(0.1 * count)
    assert len({r.id for r in picked}) == len(picked)


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_right = defaultdict(list)
    for left, right in edges:
        parent.setdefault(left, left)
        by_right[right].append(left)
    for lefts in by_right.values():
        for other in lefts[1:]:
            a, b = find(lefts[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {x: find(x) for x in parent}
    smallest = {}
    for x, root in comp.items():
        smallest[root] = min(smallest.get(root, x), x)
    return {x: smallest[root] for x, root in comp.items()}


def test_bipartite_components_match_union_find(spark):
    rnd = random.Random(9)
    edges = [(rnd.randint(1, 400), f"c{rnd.randint(1, 300)}") for _ in range(500)]
    # a long chain, so several rounds are needed
    edges += [(1000 + i, f"chain{i}") for i in range(12)] + [(1000 + i + 1, f"chain{i}") for i in range(12)]
    df = spark.createDataFrame(edges + [(5, None)], "caller long, company string")
    got = {r.caller: r.component for r in bipartite_components(df, "caller", "company").collect()}
    assert got == _brute_components(edges)
    assert got[1012] == 1000
    assert math.isfinite(len(got))


def test_components_of_a_long_chain_with_small_ids_at_both_ends(spark):
    callers = [2 * i if i < 500 else 2 * (999 - i) + 1 for i in range(1000)]
    edges = [(c, f"c{i + step}") for i, c in enumerate(callers) for step in (0, 1)]
    got = bipartite_components(spark.createDataFrame(edges, "caller long, company string"), "caller", "company").collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}


def test_session_starts_drop_null_times(spark):
    df = spark.createDataFrame([(1, None), (1, T0)], "k long, t timestamp")
    assert session_starts(df, "k", "t", 60).where(F.col("t").isNull()).count() == 0
