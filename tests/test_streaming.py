"""Streaming jobs on small logs landed batch by batch, with restarts in between."""

import datetime as dt

from pyspark.sql import functions as F

from telesales import schemas
from telesales.sources import storage
from telesales.streaming import jobs as sj
from telesales.streaming import followups, seen, versioned

T0 = dt.datetime(2026, 3, 2, 8, 0)  # naive UTC, the session time zone of the tests
# The call attempts below are made up for the tests.


def _attempt(aid, caller, start_minute, received_minute, outcome="sale", duration=60):
    """An attempt log row; the log arrives in ``received_at`` order and repeats share it."""
    start = T0 + dt.timedelta(minutes=start_minute)
    received = T0 + dt.timedelta(minutes=received_minute)
    return (aid, caller, "Acme BV", "Netherlands", start, duration, outcome, received, None)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, schemas.CALL_ATTEMPTS).coalesce(1).write.mode("append").parquet(folder)


BATCHES = [
    [_attempt(1, 7, 0, 30), _attempt(2, 7, 10, 30, "no_sale"), _attempt(3, 8, 5, 30, None)],
    # attempt 2 is redelivered one batch later; attempt 4 is logged long after its call
    [_attempt(2, 7, 10, 30, "no_sale"), _attempt(5, 7, 40, 100), _attempt(4, 8, 20, 100, "busy")],
    [_attempt(6, 7, 70, 700, "voicemail", None), _attempt(7, 9, 500, 700), _attempt(6, 7, 70, 700, "voicemail", None)],
]


def _run_in_two_parts(spark, scratch, start):
    landing = f"{scratch}/landing"
    for rows in BATCHES[:2]:
        _land(spark, landing, rows)
    sj.run_available(start(sj.read_attempt_stream(spark, landing)))
    _land(spark, landing, BATCHES[2])
    sj.run_available(start(sj.read_attempt_stream(spark, landing)))


def test_dedup_keeps_each_attempt_once_across_batches_and_restarts(spark, scratch):
    _run_in_two_parts(spark, scratch, lambda s: sj.dedup_attempts(s, f"{scratch}/sink", f"{scratch}/cp"))
    ids = sorted(r.attempt_id for r in sj.read_attempts(spark, f"{scratch}/sink").collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7]


def test_ingest_splits_unknown_outcomes(spark, scratch):
    _run_in_two_parts(spark, scratch, lambda s: sj.ingest_attempts(s, f"{scratch}/sink", f"{scratch}/cp"))
    valid = sorted(r.attempt_id for r in sj.read_ingested(spark, f"{scratch}/sink").collect())
    rejected = sorted(r.attempt_id for r in sj.read_ingested(spark, f"{scratch}/sink", "quarantine").collect())
    assert valid == [1, 2, 4, 5, 6, 7] and rejected == [3]


def test_upsert_totals_count_each_attempt_once(spark, scratch):
    _run_in_two_parts(spark, scratch, lambda s: sj.upsert_agent_totals(s, f"{scratch}/t", f"{scratch}/cp"))
    got = {r.caller_id: (r.attempts, r.sales, r.talk_s) for r in sj.read_agent_totals(spark, f"{scratch}/t").collect()}
    assert got == {7: (4, 2, 180), 8: (2, 0, 120), 9: (1, 1, 60)}


def test_hourly_counts_include_late_rows(spark, scratch):
    _run_in_two_parts(spark, scratch, lambda s: sj.attempts_hourly_per_country(s, f"{scratch}/o", f"{scratch}/cp"))
    got = {(r.window_start, r.country): (r.attempts, r.sales) for r in sj.read_hourly_counts(spark, f"{scratch}/o").collect()}
    assert got == {
        (T0, "Netherlands"): (5, 2),
        (T0 + dt.timedelta(hours=1), "Netherlands"): (1, 0),
        (T0 + dt.timedelta(hours=8), "Netherlands"): (1, 1),
    }


def test_sessions_merge_touching_intervals_and_late_rows(spark, scratch):
    _run_in_two_parts(
        spark, scratch, lambda s: sj.agent_sessions(s, f"{scratch}/t", f"{scratch}/closed", f"{scratch}/cp")
    )
    got = sorted((r.caller_id, r.session_start, r.session_end, r.attempts)
                 for r in sj.read_sessions(spark, f"{scratch}/t").collect())
    def m(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    assert got == [
        (7, m(0), m(100), 4),
        (8, m(5), m(50), 2),
        (9, m(500), m(530), 1),
    ]


def test_late_rows_are_diverted_after_the_watermark(spark, scratch):
    landing = f"{scratch}/landing"
    _land(spark, landing, [_attempt(1, 7, 0, 1), _attempt(2, 7, 600, 601)])
    # The watermark stands at 480 minutes: 479 lies in a closed hour, 485 in an open one.
    _land(spark, landing, [_attempt(3, 7, 30, 700), _attempt(4, 7, 590, 700), _attempt(5, 7, 479, 700), _attempt(6, 7, 485, 700)])
    sj.run_available(sj.late_attempts_watermark(sj.read_attempt_stream(spark, landing), f"{scratch}/o", f"{scratch}/cp"))
    late = [r.attempt_id for r in sj.late_rows(spark, f"{scratch}/o").collect()]
    closed = {r.window_start: r.attempts for r in sj.closed_hourly_counts(spark, f"{scratch}/o").collect()}
    assert sorted(late) == [3, 5]
    assert closed == {T0: 1}


def test_running_totals_count_repeats(spark, scratch):
    landing = f"{scratch}/landing"
    row = (1, 7, "Acme", "Oss", "Belgium", "Pen", 2, 30, T0)
    for _ in range(2):
        spark.createDataFrame([row, row], schemas.SALES_CALLS).coalesce(1).write.mode("append").parquet(landing)
        sj.run_available(sj.running_quantity_per_country(sj.read_sales_stream(spark, landing), f"{scratch}/o", f"{scratch}/cp"))
    got = sj.read_country_totals(spark, f"{scratch}/o").first()
    assert (got.country, got.sale_calls, got.total_quantity) == ("Belgium", 4, 8)
    assert sj.read_country_totals(spark, f"{scratch}/o").where(F.col("country") == "Belgium").count() == 1


def test_late_attempts_bridge_two_stored_sessions(spark, scratch):
    landing = f"{scratch}/landing"

    def start(s):
        return sj.agent_sessions(s, f"{scratch}/t", f"{scratch}/closed", f"{scratch}/cp")

    _land(spark, landing, [_attempt(1, 5, 0, 1), _attempt(2, 5, 70, 71), _attempt(3, 6, 500, 501)])
    sj.run_available(start(sj.read_attempt_stream(spark, landing)))
    # logged late: 30 touches the first session, 40 reaches the second one
    _land(spark, landing, [_attempt(4, 5, 30, 600), _attempt(5, 5, 40, 600)])
    sj.run_available(start(sj.read_attempt_stream(spark, landing)))
    got = sorted((r.caller_id, r.session_start, r.session_end, r.attempts)
                 for r in sj.read_sessions(spark, f"{scratch}/t").collect())
    def m(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    assert got == [(5, m(0), m(100), 4), (6, m(500), m(530), 1)]


def test_replaying_a_batch_id_does_not_apply_it_twice(spark, scratch):
    # A batch re-run after a failure arrives with the same id; the merge must be idempotent.
    first = spark.createDataFrame([_attempt(1, 7, 0, 1), _attempt(2, 8, 5, 6)], schemas.CALL_ATTEMPTS)
    second = spark.createDataFrame([_attempt(3, 7, 10, 11, "no_sale", 30)], schemas.CALL_ATTEMPTS)
    merge_totals = sj._merge_agent_totals(f"{scratch}/totals")
    merge_sessions = sj._merge_sessions(f"{scratch}/sessions", f"{scratch}/closed", 30 * 60_000_000, 0)
    for merge in (merge_totals, merge_sessions):
        merge(first, 0)
        merge(second, 1)
    before = (sorted(sj.read_agent_totals(spark, f"{scratch}/totals").collect()),
              sorted(sj.read_sessions(spark, f"{scratch}/sessions").collect()))
    for merge in (merge_totals, merge_sessions):
        merge(second, 1)
    after = (sorted(sj.read_agent_totals(spark, f"{scratch}/totals").collect()),
             sorted(sj.read_sessions(spark, f"{scratch}/sessions").collect()))
    assert before == after
    assert [(r.caller_id, r.attempts, r.sales, r.talk_s) for r in after[0]] == [(7, 2, 1, 90), (8, 1, 1, 60)]


def test_a_file_landing_days_late_is_taken_in_once(spark, scratch):
    landing, day = f"{scratch}/landing", 24 * 60

    def run():
        sj.run_available(sj.dedup_attempts(sj.read_attempt_stream(spark, landing), f"{scratch}/sink", f"{scratch}/cp"))

    for rows in ([_attempt(1, 7, 0, 9 * day)], [_attempt(2, 7, 0, 5)], [_attempt(2, 7, 0, 5), _attempt(1, 7, 0, 9 * day)]):
        _land(spark, landing, rows)
        run()
    assert sorted(r.attempt_id for r in sj.read_attempts(spark, f"{scratch}/sink").collect()) == [1, 2]


def test_very_late_attempts_reach_the_closed_sessions(spark, scratch):
    merge = sj._merge_sessions(f"{scratch}/t", f"{scratch}/closed", 30 * 60_000_000, 0)
    batches = [[0, 100, 200, 225, 1000], [20, 60, 210], [1100]]
    for i, minutes in enumerate(batches):
        rows = [_attempt(10 * i + k, 7, m, 2000) for k, m in enumerate(minutes)]
        merge(spark.createDataFrame(rows, schemas.CALL_ATTEMPTS), i)
    closed = sj.read_closed_sessions(spark, f"{scratch}/closed").collect()
    got = sorted(((r.session_start - T0).seconds // 60, (r.session_end - T0).seconds // 60, r.attempts) for r in closed)
    assert got == [(0, 50, 2), (60, 90, 1), (100, 130, 1), (200, 255, 3), (1000, 1030, 1)]


def test_closed_sessions_are_published_once(spark, scratch):
    merge = sj._merge_sessions(f"{scratch}/t", f"{scratch}/closed", 30 * 60_000_000, 0)
    for i in range(4):
        merge(spark.createDataFrame([_attempt(i, 7, 100 * i, 100 * i + 1)], schemas.CALL_ATTEMPTS), i)
    closed = [r.session_start for r in sj.read_closed_sessions(spark, f"{scratch}/closed").collect()]
    assert sorted(closed) == [T0 + dt.timedelta(minutes=100 * i) for i in range(3)]


def test_keys_of_a_day_are_compacted():
    names = ["keys=3-new", "keys=0-new", "keys=12-new", "keys=7-all", "keys=20-new", "_temporary"]
    assert seen.key_folders(names, 20) == ["keys=7-all", "keys=12-new"]
    assert seen.key_folders(names, 7) == ["keys=0-new", "keys=3-new"]
    assert seen.key_folders([], 1) == []


def test_copies_are_dropped_after_many_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr(seen, "MOST_FOLDERS", 2)
    taken = []
    step = seen.for_new_attempts(f"{scratch}/cp", lambda fresh, _: taken.append(sorted(r.attempt_id for r in fresh.collect())))
    for i in range(5):
        rows = [_attempt(i, 7, 0, 1), _attempt(0, 7, 0, 1), _attempt(max(i - 1, 0), 7, 0, 1)]
        step(spark.createDataFrame(rows, schemas.CALL_ATTEMPTS), i)
    step(spark.createDataFrame([_attempt(4, 7, 0, 1)], schemas.CALL_ATTEMPTS), 4)  # the last batch again
    assert taken == [[0], [1], [2], [3], [4], [4]]
    assert any(n.endswith("-all") for n in storage.list_dirs(spark, f"{scratch}/cp/seen_attempts/day=2026-03-02"))


def test_a_batch_rewrites_only_its_own_days(spark, scratch):
    merge, day = sj._merge_sessions(f"{scratch}/t", f"{scratch}/closed", 30 * 60_000_000, 0), 24 * 60
    batches = [[0, 2 * day, 4 * day], [2 * day + 20], [16 * 60 - 10], [16 * 60 + 15]]
    for i, minutes in enumerate(batches):
        merge(spark.createDataFrame([_attempt(10 * i + k, 7, m, 9 * day) for k, m in enumerate(minutes)], schemas.CALL_ATTEMPTS), i)
    state = versioned.read_state(spark, f"{scratch}/t")
    # The last call, just after midnight, joins the session of the evening before.
    assert {p: s["version"] for p, s in state.items()} == {"2026-03-02": 3, "2026-03-04": 1, "2026-03-06": 0}
    got = sorted((r.session_start, r.attempts) for r in sj.read_sessions(spark, f"{scratch}/t").collect())
    assert got == [(T0 + dt.timedelta(minutes=m), n) for m, n in [(0, 1), (16 * 60 - 10, 2), (2 * day, 2), (4 * day, 1)]]


def test_readers_pass_over_a_state_cut_off_by_a_failure(spark, scratch):
    versioned.write_state(spark, scratch, 9, {"a": 1})
    versioned.write_state(spark, scratch, 10, {"a": 2})
    storage.write_text(spark, f"{scratch}/_state/11.json", '{"a"')
    assert versioned.read_state(spark, scratch) == {"a": 2}
    assert versioned.read_state(spark, scratch, before=10) == {"a": 1}
    assert versioned.read_state(spark, scratch, before=9) == {}


def test_missed_followups_are_raised_when_due_and_withdrawn_by_late_rows(spark, scratch):
    day = 24 * 60

    def call(aid, company, start, received, outcome="busy"):
        row = _attempt(aid, 7, start, received, outcome)
        return (*row[:2], company, *row[3:])

    def alerts_after(*rows):
        _land(spark, f"{scratch}/landing", list(rows))
        stream = sj.read_attempt_stream(spark, f"{scratch}/landing")
        sj.run_available(sj.missed_followups(stream, f"{scratch}/out", f"{scratch}/cp"))
        return sorted(r.attempt_id for r in followups.read_alerts(spark, f"{scratch}/out").collect())

    # Acme is called again after exactly three days, Best a minute too late, Core twice at once, Dorp was reached.
    first = [call(1, "Acme", 0, 5), call(2, "Best", 0, 5), call(3, "Core", 0, 5), call(4, "Core", 0, 5), call(5, "Dorp", 0, 5, "sale")]
    assert alerts_after(*first) == []
    assert alerts_after(call(6, "Acme", 3 * day, 3 * day, None), call(7, "Best", 3 * day + 1, 3 * day + 1, "sale")) == [2, 3, 4]
    # A call to Core on the second day is logged late, and attempt 2 is delivered again.
    assert alerts_after(call(8, "Core", day, 4 * day, "sale"), call(2, "Best", 0, 5)) == [2]
    # A missed attempt may itself land after its follow-up, or after its due time; calls to no company count for the time only.
    assert alerts_after(call(9, "Core", day - 5, 5 * day), call(10, "Dorp", 10, 5 * day), call(11, None, 5 * day, 5 * day)) == [2, 10]
