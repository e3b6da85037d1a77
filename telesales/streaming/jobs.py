"""Streaming jobs: dedup, ingest, live aggregates, upserts and sessions.

Sources are file streams of Parquet files landing in a folder, read with
the declared schemas; ``files_per_batch`` sets the micro-batch size.  Every
job keeps its progress in a checkpoint folder, so a stopped job restarts
where it left off, and writes either through Spark's exactly-once file sink
or through ``foreachBatch`` steps that are idempotent per batch id.

The attempt log is redelivered: copies of an attempt share its
``attempt_id`` *and* its ``received_at``, and may land at any time.  Each job
therefore keeps the keys it has taken in beside its checkpoint (see ``seen``),
so a file that lands days late is still counted once and its repeats are still
dropped.

Every job takes ``trigger`` -- the keyword arguments of
``DataStreamWriter.trigger``, e.g. ``{"processingTime": "1 minute"}`` for a
continuously running job.  The default, ``availableNow``, processes what has
landed and stops, the way a scheduled streaming job runs; ``run_available``
waits for that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from telesales import schemas
from telesales.functions import utc_date
from telesales.operators.dedup import keep_one_per_key
from telesales.operators.intervals import merge_intervals
from telesales.sources.ingest import call_attempts_rules, failed_rule
from telesales.streaming import versioned
from telesales.streaming.followups import track_followups
from telesales.streaming.seen import for_new_attempts

def read_attempt_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schemas.CALL_ATTEMPTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def read_sales_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(schemas.SALES_CALLS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait until the query has processed everything available and stopped."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc
    return query


def _writer(df: DataFrame, checkpoint: str, mode: str = "append", trigger: dict | None = None):
    """A stream writer with its checkpoint; ``trigger`` defaults to ``availableNow``."""
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )


# ------------------------------------------------------------- dedup, ingest


def dedup_attempts(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each attempt exactly once to the Parquet table at ``sink``."""

    def append(fresh: DataFrame, batch_id: int) -> None:
        fresh.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(for_new_attempts(checkpoint, append)).start()


def read_attempts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.schema(schemas.CALL_ATTEMPTS).parquet(sink).select(*schemas.CALL_ATTEMPTS.fieldNames())


def ingest_attempts(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land attempts once each, split into ``status=valid`` and ``status=quarantine``."""

    def append(fresh: DataFrame, batch_id: int) -> None:
        classified = fresh.withColumn("failed_rule", failed_rule(call_attempts_rules()))
        status = F.when(F.col("failed_rule").isNull(), "valid").otherwise("quarantine")
        classified.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(f"{sink}/batch={batch_id}")

    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(for_new_attempts(checkpoint, append)).start()


def read_ingested(spark: SparkSession, sink: str, status: str = "valid") -> DataFrame:
    columns = [f.name for f in schemas.CALL_ATTEMPTS.fields]
    if status == "quarantine":
        columns = columns + ["failed_rule"]
    return spark.read.parquet(sink).where(F.col("status") == status).select(*columns)


# --------------------------------------------------------- live aggregates


HOURLY_COUNTS = (
    T.StructType()
    .add("window_start", "timestamp")
    .add("window_end", "timestamp")
    .add("country", "string")
    .add("attempts", "long")
    .add("sales", "long")
)
COUNTRY_TOTALS = T.StructType().add("country", "string").add("sale_calls", "long").add("total_quantity", "long")
AREA_TOTALS = T.StructType().add("area", "string").add("day", "date").add("sale_calls", "long").add("total_quantity", "long")


def _add_totals(delta: DataFrame, keys: list[str], schema: T.StructType, target: str, batch_id: int, day: Column | None = None) -> None:
    """Add the totals ``delta`` to the table at ``target``; with ``day`` only the days in ``delta`` are rewritten."""
    spark = delta.sparkSession
    state = versioned.read_state(spark, target, before=batch_id)
    changed = [versioned.WHOLE]
    if day is not None:
        delta = delta.persist()
        changed = [str(r["day"]) for r in delta.select(day.alias("day")).distinct().collect()]
    current = versioned.read_parts(spark, target, schema, state, changed)
    sums = [F.sum(c).alias(c) for c in schema.fieldNames() if c not in keys]
    totals = current.unionByName(delta).groupBy(*keys).agg(*sums).select(*schema.fieldNames())
    versioned.write_parts(totals, target, batch_id, state, changed, part=day)
    delta.unpersist()


def attempts_hourly_per_country(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly attempt and sale counts per country by call start, late rows included."""

    def add(fresh: DataFrame, batch_id: int) -> None:
        hour = F.window("started_at", "1 hour")
        counts = fresh.groupBy(hour, "country").agg(F.count("*").alias("attempts"), F.count_if(F.col("outcome") == "sale").alias("sales"))
        counts = counts.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "country", "attempts", "sales"
        )
        _add_totals(counts, ["window_start", "window_end", "country"], HOURLY_COUNTS, target, batch_id, day=utc_date("window_start"))

    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(for_new_attempts(checkpoint, add)).start()


def read_hourly_counts(spark: SparkSession, target: str) -> DataFrame:
    return versioned.read_table(spark, target, HOURLY_COUNTS)


def running_quantity_per_country(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running sale calls and quantity per country, every row counted as delivered."""

    def add(batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy("country").agg(F.count("*").alias("sale_calls"), F.sum("quantity").alias("total_quantity"))
        _add_totals(totals, ["country"], COUNTRY_TOTALS, target, batch_id)

    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(add).start()


def read_country_totals(spark: SparkSession, target: str) -> DataFrame:
    return versioned.read_table(spark, target, COUNTRY_TOTALS)


def sale_calls_area_daily(
    stream: DataFrame,
    calls: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Streamed sale calls with the caller's department from the static employee table, per department and UTC day."""

    def add(batch: DataFrame, batch_id: int) -> None:
        # Totalled per caller first: one dialler account makes a tenth of all calls.
        dated = batch.where(F.col("call_time").isNotNull()).groupBy("caller_id", utc_date("call_time").alias("day"))
        per_caller = dated.agg(F.count("*").alias("sale_calls"), F.sum("quantity").alias("total_quantity"))
        areas = keep_one_per_key(calls.select(F.col("id").alias("caller_id"), "area"), "caller_id")
        _add_totals(per_caller.join(areas, "caller_id").drop("caller_id"), ["area", "day"], AREA_TOTALS, target, batch_id, day=F.col("day"))

    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(add).start()


def read_area_totals(spark: SparkSession, target: str) -> DataFrame:
    return versioned.read_table(spark, target, AREA_TOTALS)


# ---------------------------------------------------------------- upserts

AGENT_TOTALS = T.StructType(
    [
        T.StructField("caller_id", T.LongType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("sales", T.LongType()),
        T.StructField("talk_s", T.LongType()),
        T.StructField("last_started_at", T.TimestampType()),
    ]
)


def _merge_agent_totals(target: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        delta = batch.groupBy("caller_id").agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count(F.when(F.col("outcome") == "sale", 1)).alias("sales"),
            F.coalesce(F.sum("duration_s"), F.lit(0)).alias("talk_s"),
            F.max("started_at").alias("last_started_at"),
        )
        state = versioned.read_state(spark, target, before=batch_id)
        current = versioned.read_parts(spark, target, AGENT_TOTALS, state)
        merged = current.alias("t").join(delta.alias("d"), "caller_id", "full_outer").select(
            "caller_id",
            (F.coalesce("t.attempts", F.lit(0)) + F.coalesce("d.attempts", F.lit(0))).alias("attempts"),
            (F.coalesce("t.sales", F.lit(0)) + F.coalesce("d.sales", F.lit(0))).alias("sales"),
            (F.coalesce("t.talk_s", F.lit(0)) + F.coalesce("d.talk_s", F.lit(0))).alias("talk_s"),
            F.greatest("t.last_started_at", "d.last_started_at").alias("last_started_at"),
        )
        versioned.write_parts(merged, target, batch_id, state, [versioned.WHOLE])

    return merge


def upsert_agent_totals(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-employee totals, merged into the target table after every batch.

    A repeat of an attempt is dropped even when it arrives in a later batch,
    so it is never added twice.
    """
    merge = _merge_agent_totals(target)
    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(for_new_attempts(checkpoint, merge)).start()


def read_agent_totals(spark: SparkSession, target: str) -> DataFrame:
    return versioned.read_table(spark, target, AGENT_TOTALS)


# --------------------------------------------------------------- sessions

SESSIONS = T.StructType(
    [
        T.StructField("caller_id", T.LongType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("attempts", T.LongType()),
    ]
)


def _day_start(part: str) -> int:
    """The first microsecond (UTC) of a part named by its day."""
    return (dt.date.fromisoformat(part) - dt.date(1970, 1, 1)).days * 86_400_000_000


def _merge_sessions(target: str, closed: str, gap_micros: int, lateness_micros: int):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.select(
            "caller_id",
            F.col("started_at").alias("session_start"),
            F.timestamp_micros(F.unix_micros("started_at") + F.lit(gap_micros)).alias("session_end"),
            F.lit(1).cast("long").alias("attempts"),
        ).persist()
        day = utc_date("session_start")
        bounds = events.groupBy(day.alias("day")).agg(F.min(F.unix_micros("session_start")), F.max(F.unix_micros("session_end")))
        spans = {str(day): (low, high) for day, low, high in bounds.collect()}

        # Sessions lie in the part of the day they start on.  Only days that get
        # new attempts, or whose sessions reach into the span of such a day, can change.
        state = versioned.read_state(spark, target, before=batch_id)
        reached = lambda p: any(_day_start(p) <= high and state[p]["reach"] >= low for low, high in spans.values())
        changed = [p for p in state if p in spans or reached(p)]
        current = versioned.read_parts(spark, target, SESSIONS, state, changed)
        merged = merge_intervals(current.unionByName(events), "caller_id", "session_start", "session_end", "attempts")
        new_state = versioned.write_parts(merged.select(*SESSIONS.fieldNames()), target, batch_id, state, changed, day, "session_end")

        # Sessions that can no longer change end before the newest attempt
        # minus the lateness allowance; those closed by earlier batches are
        # published already, unless this batch's attempts made or changed them.
        low, high = (max((s["reach"] for s in x.values()), default=None) for x in (state, new_state))
        if high is not None:
            low = -(1 << 62) if low is None else low - gap_micros - lateness_micros
            high -= gap_micros + lateness_micros
            due = [p for p, s in new_state.items() if _day_start(p) < high and (s["reach"] >= low or s["version"] == batch_id)]
            end = F.unix_micros("session_end")
            span = events.groupBy("caller_id").agg(F.min("session_start").alias("_lo"), F.max("session_end").alias("_hi"))
            within = F.coalesce((F.col("session_end") >= F.col("_lo")) & (F.col("session_start") <= F.col("_hi")), F.lit(False))
            ended = versioned.read_parts(spark, target, SESSIONS, new_state, due).where(end < F.lit(high))
            done = ended.join(span, "caller_id", "left").where((end >= F.lit(low)) | within)
            done.select(*SESSIONS.fieldNames()).write.mode("overwrite").parquet(f"{closed}/batch={batch_id}")
        events.unpersist()

    return merge


def agent_sessions(
    stream: DataFrame,
    target: str,
    closed: str,
    checkpoint: str,
    gap_minutes: int = 30,
    lateness_days: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Activity sessions per employee: an attempt at ``t`` covers ``[t, t + gap)``.

    Each batch's attempts are merged, as intervals, with the stored sessions of
    the days that they reach; all other days stay as they are.  Late attempts
    are merged wherever they fall, so none is dropped.  Sessions that end more than ``lateness_days`` before the newest
    attempt are published to ``closed``; those that even later attempts make or
    change are published again, see ``read_closed_sessions``.
    """
    merge = _merge_sessions(target, closed, gap_minutes * 60_000_000, lateness_days * 86_400_000_000)
    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(for_new_attempts(checkpoint, merge)).start()


def read_closed_sessions(spark: SparkSession, closed: str) -> DataFrame:
    """Closed sessions, each once: a later batch's session replaces those that it covers.

    A caller has few sessions a day, however many attempts: the gap between them bounds their number.
    """
    published = spark.read.schema(T.StructType([*SESSIONS.fields, T.StructField("batch", T.LongType())])).parquet(closed)
    order = Window.partitionBy("caller_id").orderBy("session_start", F.desc("session_end"), F.desc("batch"))
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    latest = published.withColumn("_reach", reach).where(F.col("_reach").isNull() | (F.col("session_end") > F.col("_reach")))
    return latest.select(*SESSIONS.fieldNames())


def read_sessions(spark: SparkSession, target: str) -> DataFrame:
    return versioned.read_table(spark, target, SESSIONS)


# -------------------------------------------------------- missed follow-ups


def missed_followups(stream: DataFrame, target: str, checkpoint: str, within_days: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Alerts for attempts that reached nobody and whose company wasn't called again within ``within_days``.

    An alert appears as soon as the log has moved past its due time, and goes
    when a late row shows a follow-up in time; see ``followups.read_alerts``.
    """
    track = track_followups(target, within_days)
    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(for_new_attempts(checkpoint, track)).start()


# ------------------------------------------------- watermark with late table

def _split_at_watermark(out_root: str, delay_micros: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        progress = f"{out_root}/_watermark"
        mark = versioned.read_state(spark, progress, before=batch_id).get("watermark_us")
        start_us, hour = F.unix_micros("started_at"), 3_600_000_000
        window_end = start_us - F.pmod(start_us, F.lit(hour)) + hour
        if mark is None:
            on_time, late = batch, batch.where(F.lit(False))
        else:
            on_time, late = batch.where(window_end > F.lit(mark)), batch.where(window_end <= F.lit(mark))
        counts = on_time.groupBy(F.window("started_at", "1 hour"), "country").agg(
            F.count(F.lit(1)).alias("attempts"), F.count(F.when(F.col("outcome") == "sale", 1)).alias("sales")
        )
        counts.write.mode("overwrite").parquet(f"{out_root}/counts/batch={batch_id}")
        late.write.mode("overwrite").parquet(f"{out_root}/late/batch={batch_id}")
        newest = batch.agg(F.max(start_us)).first()[0]
        candidates = [v for v in (mark, None if newest is None else newest - delay_micros) if v is not None]
        new_mark = max(candidates) if candidates else None
        versioned.write_state(spark, progress, batch_id, {"watermark_us": new_mark})
        batch.unpersist()

    return process


def late_attempts_watermark(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    delay_hours: int = 2,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hourly attempt counts per country that close at a watermark; later rows go to a late table.

    The watermark is the newest call start seen in earlier batches minus
    ``delay_hours``, as Spark defines it.  Windows ending at or before the
    watermark are closed; rows of a window closed before their batch are not
    counted but appended to ``late``.  Spark drops such
    rows silently, so the split is done in an idempotent batch step.
    """
    process = _split_at_watermark(out_root, delay_hours * 3_600_000_000)
    return _writer(stream, checkpoint, trigger=trigger).foreachBatch(for_new_attempts(checkpoint, process)).start()


def closed_hourly_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """Hourly counts of windows the final watermark has closed."""
    mark = versioned.read_state(spark, f"{out_root}/_watermark").get("watermark_us")
    counts = spark.read.parquet(f"{out_root}/counts")
    totals = counts.groupBy("window", "country").agg(
        F.sum("attempts").alias("attempts"), F.sum("sales").alias("sales")
    )
    closed = totals.where(F.unix_micros("window.end") <= F.lit(-1 if mark is None else mark))
    return closed.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "country",
        "attempts",
        "sales",
    )


def late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Attempts that arrived after their hour had been closed."""
    return spark.read.parquet(f"{out_root}/late").drop("batch")
