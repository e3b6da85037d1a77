"""Analyses of the phone system's attempt log.

The log is redelivered: rows sharing an ``attempt_id`` are identical copies.
Each analysis first keeps one row per attempt over just the columns it
needs -- a hash aggregation keyed by the attempt, spread evenly whatever the
caller -- and then aggregates with partial aggregation before the next
shuffle, so a caller holding a large share of the log costs a few rows per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telesales.functions import iso_weekday, utc_date, utc_hour
from telesales.operators.dedup import keep_one_per_key
from telesales.operators.sessions import session_starts

_HOUR_MICROS = 3_600_000_000


def distinct_attempts(attempts: DataFrame, *columns: str) -> DataFrame:
    """One row per attempt id, with ``columns`` (all columns when none are named)."""
    if columns:
        attempts = attempts.select("attempt_id", *[c for c in columns if c != "attempt_id"])
    return keep_one_per_key(attempts, "attempt_id")


def _outcome_counts():
    reached = F.col("outcome").isin("sale", "no_sale")
    sold = F.col("outcome") == "sale"
    return [
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(reached, 1)).alias("reached"),
        F.count(F.when(sold, 1)).alias("sales"),
    ]


def agent_daily_activity(attempts: DataFrame) -> DataFrame:
    """Per employee and UTC day: attempts, conversations, sales and talk time."""
    once = distinct_attempts(attempts, "caller_id", "started_at", "outcome", "duration_s")
    once = once.withColumn("day", utc_date("started_at"))
    return once.groupBy("caller_id", "day").agg(
        *_outcome_counts(), F.coalesce(F.sum("duration_s"), F.lit(0)).alias("talk_s")
    )


def outcome_funnel_per_area(calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per department: attempts, reached, sales, reach rate and sale rate."""
    per_caller = distinct_attempts(attempts, "caller_id", "outcome").groupBy("caller_id").agg(*_outcome_counts())
    areas = keep_one_per_key(calls.select("id", "area"), "id")
    joined = per_caller.join(areas, per_caller["caller_id"] == areas["id"])
    per_area = joined.groupBy("area").agg(
        F.sum("attempts").alias("attempts"), F.sum("reached").alias("reached"), F.sum("sales").alias("sales")
    )
    return per_area.select(
        "area",
        "attempts",
        "reached",
        "sales",
        (F.col("reached") / F.col("attempts")).alias("reach_rate"),
        F.try_divide(F.col("sales").cast("double"), F.col("reached").cast("double")).alias("sale_rate"),
    )


def hourly_conversion(attempts: DataFrame) -> DataFrame:
    """Sale rate by ISO weekday and UTC hour of the call start."""
    once = distinct_attempts(attempts, "started_at", "outcome")
    per_slot = once.groupBy(
        iso_weekday(utc_date("started_at")).alias("weekday"), utc_hour("started_at").alias("hour")
    ).agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("outcome") == "sale", 1)).alias("sales"))
    return per_slot.withColumn("sale_rate", F.col("sales") / F.col("attempts"))


def late_attempts_daily(attempts: DataFrame, lag_seconds: int = 3600) -> DataFrame:
    """Per call day: attempts, those logged more than ``lag_seconds`` late, share, worst lag."""
    once = distinct_attempts(attempts, "started_at", "received_at")
    lag = F.unix_micros("received_at") - F.unix_micros("started_at")
    per_day = once.groupBy(utc_date("started_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(lag > F.lit(lag_seconds * 1_000_000), 1)).alias("late"),
        F.max(lag).alias("max_lag_us"),
    )
    return per_day.select(
        "day",
        "attempts",
        "late",
        (F.col("late") / F.col("attempts")).alias("late_share"),
        F.expr("CAST(max_lag_us DIV 1000000 AS BIGINT)").alias("max_lag_s"),
    )


def first_last_call_per_agent(attempts: DataFrame) -> DataFrame:
    """Per employee: first and last attempt start, attempts and active UTC days.

    Aggregated per (caller, day) first; an attempt's copies share both, so
    distinct attempts per day add up to distinct attempts overall.
    """
    per_day = attempts.groupBy("caller_id", utc_date("started_at").alias("day")).agg(
        F.min("started_at").alias("first"),
        F.max("started_at").alias("last"),
        F.count_distinct("attempt_id").alias("attempts"),
    )
    return per_day.groupBy("caller_id").agg(
        F.min("first").alias("first_started_at"),
        F.max("last").alias("last_started_at"),
        F.sum("attempts").alias("attempts"),
        F.count(F.lit(1)).alias("active_days"),
    )


def agent_shift_sessions(attempts: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Working sessions per employee, split where a pause exceeds ``gap_minutes``."""
    once = distinct_attempts(attempts, "caller_id", "started_at", "outcome").drop("attempt_id")
    starts = session_starts(once, "caller_id", "started_at", gap_minutes * 60)
    return starts.groupBy("caller_id", "session_start").agg(
        F.max("started_at").alias("session_end"),
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == "sale", 1)).alias("sales"),
    ).select("caller_id", "session_start", "session_end", "attempts", "sales")


def _known_before(log: DataFrame, key: str, slice_seconds: int = 30 * 86_400) -> DataFrame:
    """Per attempt with a ``key``: how many of the key's attempts, and sales, had been received when it started.

    ``last`` is the one of them that started last.  Attempts are counted within
    slices of time; a summary per key and slice adds what came before.  Slices
    are long enough for most keys to have several attempts in each, so that the
    summary stays small.
    """
    attempt = F.struct("started_at", F.col("attempt_id").alias("id"), "outcome")
    sale = F.coalesce((F.col("outcome") == "sale").cast("int"), F.lit(0))
    asked = [F.col("started_at"), F.lit(0), F.lit(None).cast("int"), F.col("attempt_id"), F.when(F.lit(False), attempt)]
    known = [F.col("received_at"), F.lit(1), sale, F.lit(None).cast("long"), attempt]
    names = ["_ts", "_known", "_sale", "attempt_id", "_attempt"]
    events = F.array(*(F.struct(*(c.alias(n) for c, n in zip(event, names))) for event in (asked, known)))
    # Rows without the key give no events.
    rows = log.select(key, F.inline_outer(F.when(F.col(key).isNotNull(), events))).where(F.col("_known").isNotNull())
    rows = rows.withColumn("_slice", F.floor(F.unix_micros("_ts") / (slice_seconds * 1_000_000)))

    totals = {"attempts": (F.sum, "_known"), "sales": (F.sum, "_sale"), "last": (F.max, "_attempt")}
    slices = rows.groupBy(key, "_slice").agg(*(total(column).alias(name) for name, (total, column) in totals.items()))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "_slice", *(total(name).over(earlier).alias(f"_{name}") for name, (total, _) in totals.items()))
    # At the same instant an attempt starts before others are received.
    so_far = Window.partitionBy(key, "_slice").orderBy("_ts", "_known").rowsBetween(Window.unboundedPreceding, -1)
    near = rows.select(key, "_slice", "attempt_id", *(total(column).over(so_far).alias(name) for name, (total, column) in totals.items()))
    both = near.where(F.col("attempt_id").isNotNull()).join(carried, [key, "_slice"])
    added = [(F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in ("attempts", "sales")]
    return both.select("attempt_id", *added, F.greatest("last", "_last").alias("last"))


def attempt_history_features(attempts: DataFrame) -> DataFrame:
    """For every attempt, what the log showed about its caller and company when it was dialled.

    An attempt that started earlier but was received later isn't known yet.
    """
    log = distinct_attempts(attempts, "caller_id", "company", "started_at", "received_at", "outcome")
    caller = _known_before(log, "caller_id").select("attempt_id", F.col("attempts").alias("caller_attempts"), F.col("sales").alias("caller_sales"))
    company = _known_before(log, "company").select(
        "attempt_id", F.col("attempts").alias("company_attempts"), F.col("sales").alias("company_sales"), F.col("last.outcome").alias("company_last_outcome")
    )
    return caller.join(company, "attempt_id", "left").fillna(0, ["company_attempts", "company_sales"])
