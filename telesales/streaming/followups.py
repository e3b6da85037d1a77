"""Attempts that reached nobody and whose company wasn't called again in time.

Two tables are kept, both cut by day.  ``contacts`` holds the first and the
last call to a company on each day, which is enough to tell whether any call
lies within a number of whole days after an attempt.  ``waiting`` holds the
attempts that nothing has followed up so far.  A follow-up never goes away, so
a batch only has to look at the attempts of its own days and of those just
before, and drops what is settled.

An attempt becomes an alert once the log has moved past its due time.  A late
row that shows a follow-up takes it out again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telesales.functions import utc_date
from telesales.plans.customers import NOT_REACHED
from telesales.streaming import versioned

CONTACTS = T.StructType().add("company", "string").add("day", "date").add("first_at", "timestamp").add("last_at", "timestamp")
WAITING = (
    T.StructType()
    .add("attempt_id", "long")
    .add("company", "string")
    .add("caller_id", "long")
    .add("started_at", "timestamp")
    .add("due_at", "timestamp")
)


def _around(days: set[dt.date], first: int, last: int) -> set[dt.date]:
    return {day + dt.timedelta(n) for day in days for n in range(first, last + 1)}


def _next_calls(contacts: DataFrame, within: int) -> DataFrame:
    """``(company, day, last_at, next_at)``: the last call of a day, and the first one of the ``within`` days after it."""
    seen = contacts.withColumn("ahead", F.explode(F.array(*[F.lit(n) for n in range(within + 1)])))
    return seen.groupBy("company", F.date_sub("day", F.col("ahead")).alias("day")).agg(
        F.max(F.when(F.col("ahead") == 0, F.col("last_at"))).alias("last_at"),
        F.min(F.when(F.col("ahead") > 0, F.col("first_at"))).alias("next_at"),
    )


def track_followups(root: str, within: int) -> Callable[[DataFrame, int], None]:
    """A batch step that keeps the tables below ``root``; ``within`` is the number of days to call again."""

    def track(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, utc_date("started_at")
        batch = batch.persist()
        newest = batch.agg(F.max(F.unix_micros("received_at"))).first()[0]
        calls = batch.where(F.col("company").isNotNull() & F.col("started_at").isNotNull())
        days = {r["day"] for r in calls.select(day.alias("day")).distinct().collect()}

        state = versioned.read_state(spark, f"{root}/contacts", before=batch_id)
        changed = [str(d) for d in days]
        known = versioned.read_parts(spark, f"{root}/contacts", CONTACTS, state, changed)
        new = calls.groupBy("company", day.alias("day")).agg(F.min("started_at").alias("first_at"), F.max("started_at").alias("last_at"))
        merged = known.union(new).groupBy("company", "day").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        contacts = versioned.write_parts(merged, f"{root}/contacts", batch_id, state, changed, part=F.col("day"))

        # A call can settle attempts of its own day and of the days before it.
        state = versioned.read_state(spark, f"{root}/waiting", before=batch_id)
        open_days = _around(days, -within, 0)
        changed = [str(d) for d in open_days]
        due = F.timestamp_micros(F.unix_micros("started_at") + F.lit(within * 86_400_000_000))
        missed = calls.where(F.col("outcome").isin(NOT_REACHED)).withColumn("due_at", due).select(*WAITING.fieldNames())
        waiting = versioned.read_parts(spark, f"{root}/waiting", WAITING, state, changed).union(missed).withColumn("day", day)
        near = [str(d) for d in _around(open_days, 0, within)]
        calls_after = _next_calls(versioned.read_parts(spark, f"{root}/contacts", CONTACTS, contacts, near), within)
        settled = (F.col("last_at") > F.col("started_at")) | (F.col("next_at") <= F.col("due_at"))
        waiting = waiting.join(calls_after, ["company", "day"], "left").where(~F.coalesce(settled, F.lit(False)))
        versioned.write_parts(waiting.select(*WAITING.fieldNames()), f"{root}/waiting", batch_id, state, changed, part=day)

        # Written last: readers may see newer attempts than this time, never older ones.
        latest = versioned.read_state(spark, f"{root}/progress", before=batch_id).get("latest_us")
        latest = max((t for t in (latest, newest) if t is not None), default=None)
        versioned.write_state(spark, f"{root}/progress", batch_id, {"latest_us": latest})
        batch.unpersist()

    return track


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """``(attempt_id, company, caller_id, started_at, due_at)`` of every attempt that is overdue by now."""
    latest = versioned.read_state(spark, f"{root}/progress").get("latest_us")
    waiting = versioned.read_table(spark, f"{root}/waiting", WAITING)
    return waiting.where(F.unix_micros("due_at") <= F.lit(latest).cast("long"))
