"""Analyses per customer company: whom to call, what to offer, who comes back.

A few companies are called or buy far more often than others.  Everything here
is combined inside each task before it is shuffled, or cut into slices of time
as well as by company, so that no task holds all rows of one company.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.functions import month_start, name_key, utc_date
from telesales.operators.asof import latest_before
from telesales.operators.dedup import keep_one_per_key
from telesales.operators.events import rows_to_event
from telesales.operators.intervals import daily_peaks
from telesales.operators.ranking import number_within_groups, top_n_per_group
from telesales.operators.spans import sums_between
from telesales.plans.activity import distinct_attempts
from telesales.sources.storage import checkpoint_root

REACHED = ["sale", "no_sale"]
NOT_REACHED = ["no_answer", "busy", "voicemail"]


def sale_call_attempt_match(facts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every sale call with the latest successful attempt by its caller to its company up to then.

    Company names match whatever their case and surrounding spaces.
    """
    calls = keep_one_per_key(facts.select("id", "caller_id", "company", "call_time"), "id")
    calls = calls.select("id", "caller_id", "call_time", name_key("company").alias("company"))
    won = distinct_attempts(attempts.where(F.col("outcome") == "sale"), "caller_id", "company", "started_at")
    won = won.select("attempt_id", "caller_id", name_key("company").alias("company"), "started_at")
    matched = latest_before(calls, won, ["caller_id", "company"], "call_time", "started_at", "attempt_id")
    lag = F.unix_micros("call_time") - F.unix_micros("match.started_at")
    return matched.select(
        "id", "caller_id", "call_time", "match.attempt_id", "match.started_at", F.floor(lag / 1_000_000).cast("long").alias("lag_s")
    )


def share_sale_credit(facts: DataFrame, attempts: DataFrame, days: int = 30) -> DataFrame:
    """``(caller_id, credit, sold)``: each sale's quantity shared by the conversations that led up to it.

    A conversation with the company counts if it started at or before the sale
    call, but less than ``days`` before.  Sales without any, or without a
    company or time, are credited to their own caller.  Returns don't count.
    """
    checkpoint_root(facts.sparkSession)
    span = days * 86_400_000_000

    def moved(column: str, micros: int):
        return F.timestamp_micros(F.unix_micros(column) + F.lit(micros))

    sales = facts.where(F.col("quantity") > 0).select("id", "caller_id", name_key("company").alias("company"), "call_time", "quantity")
    sales = keep_one_per_key(sales, "id")
    talks = distinct_attempts(attempts.where(F.col("outcome").isin(REACHED)), "caller_id", "company", "started_at")
    talks = talks.select("attempt_id", "caller_id", name_key("company").alias("company"), "started_at", F.lit(1).cast("long").alias("one"))

    asked = sales.withColumn("since", moved("call_time", -span))
    counted = sums_between(asked, talks, "company", "since", "call_time", "started_at", "one", "talks").checkpoint()
    # Decimals, so that running totals cancel out exactly.
    share = F.col("quantity").cast("decimal(19,0)") / F.col("talks").cast("decimal(19,0)")
    shares = counted.where("talks > 0").select("company", "call_time", share.cast("decimal(28,18)").alias("share"))
    earning = talks.select(
        "attempt_id", "caller_id", "company", moved("started_at", -1).alias("after"), moved("started_at", span - 1).alias("upto")
    )
    earned = sums_between(earning, shares, "company", "after", "upto", "call_time", "share", "credit").where("credit > 0")

    alone = counted.where("talks = 0").select("caller_id", "quantity")
    alone = alone.union(sales.where("company is null or call_time is null").select("caller_id", "quantity"))
    nothing = F.lit(0).cast("long").alias("sold")
    parts = earned.select("caller_id", "credit", nothing)
    parts = parts.union(alone.select("caller_id", F.col("quantity").cast("decimal(19,0)"), nothing))
    parts = parts.union(sales.select("caller_id", F.lit(0).cast("decimal(19,0)"), F.col("quantity").cast("long")))
    return parts.groupBy("caller_id").agg(F.sum("credit").cast("double").alias("credit"), F.sum("sold").alias("sold"))


def peak_concurrent_calls(attempts: DataFrame) -> DataFrame:
    """Per UTC day, the most calls in progress at one instant, and the first such instant."""
    calls = distinct_attempts(attempts.where(F.col("duration_s") > 0), "started_at", "duration_s")
    ended = F.timestamp_micros(F.unix_micros("started_at") + F.col("duration_s") * 1_000_000)
    peaks = daily_peaks(calls.select("started_at", ended.alias("ended_at")), "started_at", "ended_at")
    return peaks.select("day", F.col("peak").alias("peak_calls"), "peak_at")


def first_sale_by_attempt_number(attempts: DataFrame) -> DataFrame:
    """How many companies got an n-th attempt before their first sale, and for how many it was that sale."""
    known = distinct_attempts(attempts.where(F.col("company").isNotNull()), "company", "started_at", "outcome")
    reach = rows_to_event(known, "company", "started_at", "attempt_id", F.col("outcome") == "sale")
    ended = reach.groupBy(F.col("rows").alias("attempt_no")).agg(F.count("*").alias("ended"), F.count_if("found").alias("won"))
    # Companies that end at a number were called at every smaller one too.  A row per number, however many companies.
    most = ended.agg(F.max("attempt_no").alias("most")).where("most > 0")
    numbers = most.select(F.explode(F.sequence(F.lit(1).cast("long"), "most")).alias("attempt_no"))
    later = Window.orderBy(F.desc("attempt_no")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_numbers = numbers.join(ended, "attempt_no", "left").select(
        "attempt_no", F.sum("ended").over(later).alias("companies"), F.coalesce("won", F.lit(0)).cast("long").alias("won")
    )
    return all_numbers.withColumn("win_rate", F.col("won") / F.col("companies"))


def callback_list(attempts: DataFrame) -> DataFrame:
    """Companies whose last attempt reached nobody, with the tries since they last answered."""
    known = attempts.where(F.col("company").isNotNull() & F.col("outcome").isin(REACHED + NOT_REACHED))
    known = distinct_attempts(known, "company", "started_at", "outcome", "caller_id")
    reached = F.col("outcome").isin(REACHED)
    last = known.groupBy("company").agg(
        F.max(F.when(reached, F.col("started_at"))).alias("last_reached_at"),
        F.max(F.struct("started_at", "attempt_id", "caller_id", "outcome")).alias("last"),
    )
    waiting = last.where(F.col("last.outcome").isin(NOT_REACHED))
    tries = rows_to_event(known, "company", "started_at", "attempt_id", reached, latest_first=True)
    return waiting.join(tries, "company").select(
        "company",
        (F.col("rows") - F.col("found").cast("long")).alias("tries"),
        "last_reached_at",
        F.col("last.started_at").alias("last_tried_at"),
        F.col("last.caller_id").alias("last_caller_id"),
        F.col("last.outcome").alias("last_outcome"),
    )


def company_retention_cohorts(facts: DataFrame) -> DataFrame:
    """Of the companies that first bought in a month, how many bought again in each later month; returns don't count."""
    bought = facts.where(F.col("company").isNotNull() & F.col("call_time").isNotNull() & (F.col("quantity") > 0))
    months = bought.select(name_key("company").alias("company"), month_start(utc_date("call_time")).alias("month")).distinct()
    first = months.withColumn("cohort", F.min("month").over(Window.partitionBy("company")))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    active = first.groupBy("cohort", since.cast("long").alias("months_since")).agg(F.count("*").alias("active"))
    # Every company of a cohort buys in its first month.
    companies = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    sized = active.withColumn("companies", companies)
    return sized.select("cohort", "months_since", "companies", "active", (F.col("active") / F.col("companies")).alias("retention"))


def recommend_products(
    facts: DataFrame, until: dt.datetime, n: int = 5, partners: int = 30, prior: float = 20.0
) -> DataFrame:
    """Up to ``n`` products for every company that it hasn't bought before ``until``, likeliest first.

    A product counts for a company by how often it is bought together with
    each product that the company has, drawn towards its share of all
    companies by ``prior`` companies' worth.  Only the ``partners`` closest
    products of each one are looked at; where these give too few, the most
    widely bought products follow.  Names count in lower case without
    surrounding spaces.
    """
    micros = int(until.replace(tzinfo=until.tzinfo or dt.timezone.utc).timestamp()) * 1_000_000
    before = facts.where(F.col("company").isNotNull() & F.col("product_sold").isNotNull() & (F.unix_micros("call_time") < micros))
    owned = before.select(name_key("company").alias("company"), name_key("product_sold").alias("product")).distinct()

    companies = owned.agg(F.count_distinct("company")).first()[0]
    buyers = owned.groupBy("product").agg(F.count("*").alias("buyers"))
    # A company has at most the whole catalogue, so its pairs are bounded.
    pairs = owned.join(owned.select("company", F.col("product").alias("partner")), "company").where("product != partner")
    pairs = pairs.groupBy("product", "partner").agg(F.count("*").alias("both"))
    pairs = pairs.join(buyers, "product").join(buyers.select(F.col("product").alias("partner"), F.col("buyers").alias("of_partner")), "partner")
    share = F.col("of_partner") / F.lit(max(companies, 1))
    chance = (F.col("both") + prior * share) / (F.col("buyers") + prior)
    near = top_n_per_group(pairs.withColumn("chance", chance), "product", [F.desc("chance"), F.col("partner")], partners)
    together = owned.join(near.select("product", "partner", "chance"), "product").select("company", F.col("partner").alias("product"), "chance")

    # A company lacks at least n of the (its own number of products + n) most widely bought ones.
    popular = buyers.withColumn("place", F.row_number().over(Window.orderBy(F.desc("buyers"), "product")))
    needed = owned.groupBy("company").agg(F.count("*").alias("own"))
    places = needed.select("company", F.explode(F.sequence(F.lit(1), (F.col("own") + n).cast("int"))).alias("place"))
    fallback = places.join(popular, "place").select("company", "product", (F.col("buyers") / F.lit(max(companies, 1)) * 1e-6).alias("chance"))

    offers = together.union(fallback).groupBy("company", "product").agg(F.sum("chance").alias("chance"))
    new = offers.join(owned, ["company", "product"], "left_anti")
    best = top_n_per_group(new, "company", [F.desc(F.round("chance", 12)), F.col("product")], n)
    return best.select("company", "rank", "product")


def company_value_scores(facts: DataFrame) -> DataFrame:
    """Every customer company scored 1 to 5 on how recently, how often and how much it bought; returns don't count."""
    bought = facts.where(F.col("company").isNotNull() & F.col("call_time").isNotNull() & (F.col("quantity") > 0))
    once = keep_one_per_key(bought.select("id", name_key("company").alias("company"), "call_time", "quantity"), "id")
    checkpoint_root(facts.sparkSession)
    companies = once.groupBy("company").agg(
        F.max("call_time").alias("last_bought_at"), F.count("*").alias("purchases"), F.sum("quantity").alias("quantity")
    ).checkpoint()
    n = companies.count()
    # A company has at least k fifths of all companies below it if it lies above the one in that place.
    places = [-(-k * n // 5) for k in range(1, 5)]

    def score(column: str):
        values = companies.select(column, F.lit(1).alias("_all"))
        numbered = number_within_groups(values, "_all", [F.col(column)], "place").where(F.col("place").isin(places))
        marks = {r["place"]: r[column] for r in numbered.select("place", F.col(column)).collect()}
        return sum((F.when(F.col(column) > F.lit(marks[p]), 1).otherwise(0) for p in places if p in marks), F.lit(1)).cast("long")

    return companies.select(
        "*",
        score("last_bought_at").alias("recency_score"),
        score("purchases").alias("frequency_score"),
        score("quantity").alias("volume_score"),
    )
