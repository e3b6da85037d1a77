"""Analyses per customer company against hand-written rows.  All calls, companies and products are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from telesales import schemas
from telesales.operators.asof import latest_before
from telesales.operators.events import rows_to_event
from telesales.operators.intervals import daily_peaks, merge_intervals
from telesales.operators.spans import sums_between
from telesales.plans import activity, customers, sales
from telesales.sources import ingest, warehouse

T0 = dt.datetime(2026, 3, 2, 8, 0)  # naive UTC, the session time zone of the tests


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def attempts(spark, *rows):
    """Attempts from ``(id, caller, company, minute, outcome, seconds)``; the first one is redelivered."""
    full = [(i, caller, company, "Belgium", at(m), seconds, outcome, at(m + 5), None) for i, caller, company, m, outcome, seconds in rows]
    return spark.createDataFrame(full + full[:1], schemas.CALL_ATTEMPTS).repartition(3)


def sale_calls(spark, *rows):
    """Sale calls from ``(id, caller, company, product, quantity, time)``; the first one is redelivered."""
    full = [(i, caller, company, "Oss", "Belgium", product, quantity, 30, time) for i, caller, company, product, quantity, time in rows]
    return spark.createDataFrame(full + full[:1], schemas.SALES_CALLS).repartition(3)


def test_sale_calls_match_the_latest_earlier_success(spark):
    log = attempts(
        spark,
        (1, 7, "Acme", 0, "sale", 60),
        (2, 7, " ACME ", 10, "sale", 60),
        (3, 7, "acme", 10, "sale", 60),  # same instant: the larger id counts
        (4, 7, "Acme", 20, "no_sale", 60),
        (5, 8, "Acme", 25, "sale", 60),
        (6, 7, None, 25, "sale", 60),
    )
    facts = sale_calls(
        spark,
        (1, 7, "Acme", "pen", 1, at(10)),
        (2, 7, "acme", "pen", 1, at(9)),
        (3, 7, "Acme ", "pen", 1, at(3 * 24 * 60)),
        (4, 7, "Acme", "pen", 1, at(-1)),
        (5, 7, None, "pen", 1, at(30)),
        (6, 7, "Acme", "pen", 1, None),
        (7, 8, "Other", "pen", 1, at(30)),
    )
    got = {r.id: (r.attempt_id, r.started_at, r.lag_s) for r in customers.sale_call_attempt_match(facts, log).collect()}
    none = (None, None, None)
    assert got == {1: (3, at(10), 0), 2: (1, at(0), 540), 3: (3, at(10), 4310 * 60), 4: none, 5: none, 6: none, 7: none}


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**7])
def test_latest_before_is_the_same_for_any_slices(spark, slice_seconds):
    rnd = random.Random(1)
    asked = [(i, rnd.choice("ab"), at(rnd.randint(0, 300))) for i in range(60)]
    held = [(i, rnd.choice("abc"), at(rnd.randint(0, 300))) for i in range(40)]
    left = spark.createDataFrame(asked, "n long, key string, seen timestamp")
    right = spark.createDataFrame(held, "id long, key string, made timestamp")
    got = {r.n: r.match and r.match.id for r in latest_before(left, right, ["key"], "seen", "made", "id", slice_seconds=slice_seconds).collect()}
    want = {n: max(((made, i) for i, k, made in held if k == key and made <= seen), default=(None, None))[1] for n, key, seen in asked}
    assert got == want


def test_peaks_count_calls_past_midnight_and_not_those_that_touch(spark):
    late = 16 * 60 - 10  # ten minutes before midnight
    log = attempts(
        spark,
        (1, 7, "a", 0, "sale", 600),
        (2, 8, "a", 10, "busy", 600),  # starts as the first one ends
        (3, 7, "a", 15, None, 60),
        (4, 7, "a", late, "sale", 1200),
        (5, 8, "a", late + 5, "sale", 600),
        (6, 9, "a", late + 20, "sale", 0),
        (7, 9, "a", 3 * 24 * 60 + late, "sale", 600),  # ends at midnight
    )
    got = {r.day: (r.peak_calls, r.peak_at) for r in customers.peak_concurrent_calls(log).collect()}
    day = T0.date()
    assert got == {
        day: (2, at(15)),
        day + dt.timedelta(1): (2, dt.datetime(2026, 3, 3)),
        day + dt.timedelta(3): (1, at(3 * 24 * 60 + late)),
    }


@pytest.mark.parametrize("slice_seconds", [7, 600, 10**6])
def test_peaks_are_the_same_for_any_slices(spark, slice_seconds):
    rnd = random.Random(2)
    calls = [(start := rnd.randint(0, 4000), start + rnd.randint(-1, 3000)) for _ in range(150)]
    table = spark.createDataFrame([(at(a), at(b)) for a, b in calls] + [(None, at(1)), (at(1), None)], "low timestamp, high timestamp")
    want = {}
    for minute in range(7001):
        n = sum(a <= minute < b for a, b in calls)
        if n > want.get(at(minute).date(), (0,))[0]:
            want[at(minute).date()] = n, at(minute)
    assert {r.day: (r.peak, r.peak_at) for r in daily_peaks(table, "low", "high", slice_seconds).collect()} == want


def test_first_sales_by_attempt_number(spark):
    log = attempts(
        spark,
        (1, 7, "won at once", 0, "sale", 60),
        (2, 7, "won at once", 5, "sale", 60),
        (3, 7, "won at third", 5, None, 60),
        (4, 8, "won at third", 5, "busy", 60),
        (5, 9, "won at third", 90, "sale", 60),
        (6, 7, "never", 9, "busy", 60),
        (7, 7, None, 9, "sale", 60),
    )
    got = sorted(tuple(r) for r in customers.first_sale_by_attempt_number(log).collect())
    assert got == [(1, 3, 1, 1 / 3), (2, 1, 0, 0.0), (3, 1, 1, 1.0)]
    assert customers.first_sale_by_attempt_number(log.where("false")).count() == 0


@pytest.mark.parametrize("latest_first", [False, True])
def test_a_key_with_most_rows_is_counted_in_slices(spark, latest_first):
    rnd = random.Random(3)
    rows = [(i, "hot" if i % 4 else f"k{i % 20}", at(rnd.randint(0, 600)), rnd.random() < 0.02) for i in range(800)]
    table = spark.createDataFrame(rows, "id long, key string, ts timestamp, hit boolean")
    want = {}
    for key in {r[1] for r in rows}:
        own = [r[3] for r in sorted((r for r in rows if r[1] == key), key=lambda r: (r[2], r[0]), reverse=latest_first)]
        want[key] = (own.index(True) + 1, True) if True in own else (len(own), False)
    got = rows_to_event(table, "key", "ts", "id", F.col("hit"), latest_first, slice_seconds=1800)
    assert {r.key: (r.rows, r.found) for r in got.collect()} == want


def test_callbacks_count_tries_since_the_last_answer(spark):
    log = attempts(
        spark,
        (1, 7, "answered once", 0, "no_sale", 60),
        (2, 7, "answered once", 10, "busy", 0),
        (3, 8, "answered once", 500, "voicemail", 0),
        (4, 7, "never reached", 5, "busy", 0),
        (5, 9, "never reached", 5, "no_answer", 0),
        (6, 7, "reached last", 5, "busy", 0),
        (7, 7, "reached last", 6, "sale", 60),
        (8, 7, "reached last", 7, None, 60),
        (9, 7, None, 7, "busy", 0),
    )
    got = {tuple(r) for r in customers.callback_list(log).collect()}
    assert got == {
        ("answered once", 2, at(0), at(500), 8, "voicemail"),
        ("never reached", 2, None, at(5), 9, "no_answer"),
    }


def test_cohorts_join_name_variants_and_leave_out_returns(spark):
    jan, feb, apr = (dt.datetime(2026, m, 10) for m in (1, 2, 4))
    facts = sale_calls(
        spark,
        (1, 7, "Acme", "pen", 1, jan),
        (2, 7, " acme", "pen", 1, apr),
        (3, 7, "Bolt", "pen", 1, jan),
        (4, 7, "Bolt", "pen", -1, feb),
        (5, 7, "Cogs", "pen", -1, jan),
        (6, 7, "Cogs", "pen", 2, feb),
        (7, 7, None, "pen", 2, feb),
        (8, 7, "Dune", "pen", None, feb),
    )
    got = sorted(tuple(r) for r in customers.company_retention_cohorts(facts).collect())
    assert got == [(jan.date().replace(day=1), 0, 2, 2, 1.0), (jan.date().replace(day=1), 3, 2, 1, 0.5), (feb.date().replace(day=1), 0, 1, 1, 1.0)]


def test_recommendations_follow_what_is_bought_together(spark):
    day = dt.datetime(2026, 5, 1)
    baskets = {f"office {i}": ["desk", "chair", "lamp"] for i in range(9)} | {f"kitchen {i}": ["pan", "knife"] for i in range(12)}
    baskets |= {"New Office": ["Desk ", "chair"], "all": ["desk", "chair", "lamp", "pan", "knife"]}
    rows = [(c, p) for c, products in baskets.items() for p in products]
    facts = sale_calls(spark, *((i, 7, c, p, 1, day) for i, (c, p) in enumerate(rows)), (900, 7, "late", "desk", 1, dt.datetime(2026, 6, 1)))
    got = customers.recommend_products(facts, until=dt.datetime(2026, 6, 1), n=2, prior=1.0).collect()
    offers = {}
    for r in sorted(got, key=lambda r: r.rank):
        offers.setdefault(r.company, []).append(r.product)
    assert offers["new office"][0] == "lamp" and len(offers["new office"]) == 2
    assert offers["kitchen 3"] == ["chair", "desk"]
    assert "all" not in offers and "late" not in offers
    assert all(product not in baskets.get(company, []) for company, products in offers.items() for product in products)


def test_countries_are_conformed_once_and_for_all(spark, scratch):
    rows = [(1, "NL"), (2, "Netherlands"), (3, "nl"), (4, None), (5, "Congo"), (6, "Atlantis")]
    facts = spark.createDataFrame([(i, 7, None, None, c, None, None, None, None) for i, c in rows + rows[:2]], schemas.SALES_CALLS)
    names = [("NL", "Netherlands"), ("NL", "Netherlands"), ("Netherlands", "Netherlands"), ("Congo", None)]
    aliases = spark.createDataFrame(names, schemas.COUNTRY_ALIASES)
    valid = ingest.conform_sale_call_countries(facts, aliases, f"{scratch}/a")
    assert sorted((r.id, r.country) for r in valid.collect()) == [(1, "Netherlands"), (2, "Netherlands")]
    aside = ingest.read_quarantine(spark, f"{scratch}/a").collect()
    assert {r.id: r.country for r in aside} == {3: "nl", 4: None, 5: "Congo", 6: "Atlantis"}
    again = ingest.conform_sale_call_countries(valid, aliases, f"{scratch}/b")
    assert sorted(again.collect()) == sorted(valid.collect())
    assert ingest.read_quarantine(spark, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("slice_seconds", [600, 86_400])
def test_merged_intervals_are_the_same_for_any_slices(spark, slice_seconds):
    rnd = random.Random(4)
    rows = [(rnd.randint(1, 3), start := rnd.randint(0, 4000), start + rnd.choice([5, 30, 700])) for _ in range(90)]
    want = []
    for key in (1, 2, 3):
        for _, low, high in sorted(r for r in rows if r[0] == key):
            if want and want[-1][0] == key and low <= want[-1][2]:
                want[-1][2], want[-1][3] = max(want[-1][2], high), want[-1][3] + 1
            else:
                want.append([key, low, high, 1])
    table = spark.createDataFrame([(k, at(a), at(b), 1) for k, a, b in rows], "key long, low timestamp, high timestamp, n long")
    got = merge_intervals(table, "key", "low", "high", "n", slice_seconds).collect()
    assert sorted(map(tuple, got)) == [(k, at(a), at(b), n) for k, a, b, n in want]


def test_companies_are_scored_by_fifths(spark):
    facts = sale_calls(spark, *((i, 7, f"c{i:02}", "pen", min(i, 5), at(i)) for i in range(1, 11)), (90, 7, "gone", "pen", -1, at(0)))
    got = {r.company: (r.recency_score, r.frequency_score, r.volume_score) for r in customers.company_value_scores(facts).collect()}
    volume = [1, 1, 2, 2, 3, 3, 3, 3, 3, 3]
    assert got == {f"c{i:02}": ((i - 1) // 2 + 1, 1, volume[i - 1]) for i in range(1, 11)}
    assert customers.company_value_scores(facts.where("false")).count() == 0


def test_history_knows_only_what_was_received(spark):
    rows = [  # id, caller, company, started, received, outcome
        (1, 7, "Acme", 0, 10, "sale"),
        (2, 7, "Acme", 5, 500, "no_sale"),  # received long after
        (3, 8, "Acme", 10, 11, "busy"),  # starts as the first one is received
        (4, 7, None, 12, 13, "sale"),
        (5, 8, "Acme", 200, 201, None),
        (6, 7, "Acme", 600, 601, "sale"),
    ]
    log = spark.createDataFrame([(i, c, k, None, at(s), 1, o, at(r), None) for i, c, k, s, r, o in rows + rows[:2]], schemas.CALL_ATTEMPTS)
    got = {r[0]: tuple(r[1:]) for r in activity.attempt_history_features(log).collect()}
    assert got == {
        1: (0, 0, 0, 0, None),
        2: (0, 0, 0, 0, None),
        3: (0, 0, 0, 0, None),
        4: (1, 1, 0, 0, None),
        5: (1, 0, 2, 1, "busy"),
        6: (3, 2, 4, 1, None),
    }


def test_every_subtotal_counts_companies_once(spark):
    facts = sale_calls(spark, (1, 7, "Acme", "Pen", 2, at(0)), (2, 7, "acme ", "pen", None, at(0)), (3, 9, "Bolt", None, 5, at(0)))
    calls = spark.createDataFrame([(7, " IT", 1, 1), (7, " IT", 1, 1)], schemas.EMPLOYEE_CALLS)
    aliases = spark.createDataFrame([("Belgium", "Belgium")], schemas.COUNTRY_ALIASES)
    got = {tuple(r[:3]): tuple(r[3:]) for r in sales.sales_cube(calls, facts, aliases).collect()}
    pens, rest, both = (2, 2, 1), (1, 5, 1), (3, 7, 2)
    want = {}
    for country in ("Belgium", None):
        want |= {(area, country, product): pens for area in ("it", None) for product in ("pen", None)}
        want |= {(area, country, product): rest for area in ("unknown", None) for product in ("unknown", None)}
        want[None, country, None] = both
    assert got == want


def test_names_keep_their_keys_in_later_loads(spark, scratch):
    aliases = spark.createDataFrame([("Belgium", "Belgium"), ("BE", None)], schemas.COUNTRY_ALIASES)
    first = sale_calls(spark, (1, 7, "Acme", "pen", 1, at(0)), (2, 7, " ACME", None, 1, None))
    later = first.union(sale_calls(spark, (3, 7, "acme", "Pen ", 1, at(0)), (4, 7, "Bolt", "ink", 1, at(0))))
    warehouse.load_sales_star(first, aliases, scratch, 0)
    before = {r.name: r.key for r in warehouse.read_names(spark, scratch, "companies").collect()}
    for _ in range(2):  # the second load runs again, as after a failure
        facts = {r.id: r for r in warehouse.load_sales_star(later, aliases, scratch, 1).collect()}
    names = {r.name: r.key for r in warehouse.read_names(spark, scratch, "companies").collect()}
    assert before.keys() == {"acme"} and names["acme"] == before["acme"] > 0 and names.keys() == {"acme", "bolt"}
    assert [facts[i].company_key for i in (1, 2, 3, 4)] == [names["acme"]] * 3 + [names["bolt"]]
    assert facts[2].product_key == 0 and facts[1].product_key == facts[3].product_key != facts[4].product_key
    assert len(facts) == warehouse.read_sales(spark, scratch).count() == 4


def test_sale_credit_goes_to_those_who_talked_before(spark):
    days = 24 * 60
    log = attempts(
        spark,
        (1, 7, "Acme", 0, "no_sale", 60),
        (2, 8, " ACME ", 10, "sale", 60),
        (3, 8, "Acme", 20, "sale", 60),  # after the first sale
        (4, 9, "Acme", 5, "busy", 0),
        (5, 9, None, 5, "sale", 60),
    )
    facts = sale_calls(
        spark,
        (1, 8, "acme", "pen", 10, at(10)),
        (2, 8, "Acme", "pen", 6, at(30 * days)),  # the first conversation is exactly 30 days old
        (3, 5, "Acme", "pen", 4, at(-1)),
        (4, 5, None, "pen", 3, at(15)),
        (5, 5, "Acme", "pen", 2, None),
        (6, 6, "Acme", "pen", -5, at(15)),
    )
    got = {r.caller_id: (r.credit, r.sold) for r in customers.share_sale_credit(facts, log).collect()}
    assert got == {7: (5.0, 0), 8: (11.0, 16), 5: (9.0, 9)}


@pytest.mark.parametrize("slice_seconds", [60, 3600, 10**7])
def test_sums_between_match_brute_force(spark, slice_seconds):
    draw = random.Random(4)
    values = [(draw.choice("aab"), draw.randrange(600), draw.randrange(9)) for _ in range(200)] + [(None, 3, 5)]
    asked = [(i, draw.choice("abc"), low := draw.randrange(600), low + draw.randrange(300)) for i in range(60)]
    offered = spark.createDataFrame([(k, at(m), n) for k, m, n in values], "key string, ts timestamp, n long")
    spans = spark.createDataFrame([(i, k, at(a), at(b)) for i, k, a, b in asked], "id long, key string, low timestamp, high timestamp")
    got = {r.id: r.total for r in sums_between(spans, offered, "key", "low", "high", "ts", "n", slice_seconds=slice_seconds).collect()}
    assert got == {i: sum(n for key, m, n in values if key == k and a < m <= b) for i, k, a, b in asked}
