"""States and counts do not depend on the order in which things arrive.

Every submission and event here is made up for the test.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ledgerline import schemas, settings
from ledgerline.operators import replay, reports
from ledgerline.streaming import gauges, lifecycle
from ledgerline.streaming.common import read_latest_batch, run_to_end
from tests.compare import spark_rows

T0 = datetime(2024, 1, 10, 9)


def ledger_row(key: str, status: str = "Submitted", at: datetime = T0) -> tuple:
    return (key.upper(), "svc", "http://svc.mdtp/cb", status, (f"sdes/svc/{key}.zip", 3, "AAAA", at), None, None, key, at, at, None)


def happenings(seed: int, submissions: int = 12, each: int = 7) -> list[tuple[str, tuple]]:
    """Ledger rows and random events as ``(table, row)``."""
    draw = random.Random(seed)
    found = [("ledger", ledger_row(f"c{i}")) for i in range(submissions)]
    for n in range(submissions * each):
        key, at = f"c{draw.randrange(submissions + 1)}", T0 + timedelta(seconds=draw.choice([20, 3600, 40_000]) * draw.randint(1, 9))
        kind = draw.choice(["file_ready", "file_ready", "callback", "notification", "notification", "retry"])
        code = draw.choice([200, 204, 503]) if kind in replay.ANSWERED else None
        outcome = draw.choice(["FileProcessed", "FileProcessingFailure", "FileReady"])
        body = f'{{"notification":"{outcome}","filename":"f","correlationID":"{key}"}}' if kind == "notification" else None
        retried = ("svc", key.upper(), "ops") if kind == "retry" else (None, None, None)
        found.append(("activity_log", (n, at, kind, key if kind in replay.ANSWERED else None, code, body, *retried)))
    return found


def add(spark, tables: str, rows: list[tuple[str, tuple]]) -> None:
    """Append rows to the tables, one file each."""
    for name in ("ledger", "activity_log"):
        spark.createDataFrame([row for table, row in rows if table == name], schemas.TABLES[name]).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")


def replayed(spark, found: list[tuple[str, tuple]]):
    """All changes and final states from one batch replay."""
    log = spark.createDataFrame([row for table, row in found if table == "activity_log"], schemas.ACTIVITY_LOG)
    ledger = spark.createDataFrame([row for table, row in found if table == "ledger"], schemas.LEDGER)
    starts = replay.stored_submissions(ledger)
    notes = lifecycle.feed.valid_notifications(lifecycle.feed.classify_feed(log.where("kind = 'notification'")))
    events = replay.send_events(log.withColumn("at", F.col("received_at"))).unionByName(replay.notification_events(notes)).unionByName(replay.retry_events(log.where("kind = 'retry'").drop("correlation_id"), starts))
    clock = max(row[1] for table, row in found if table == "activity_log").replace(tzinfo=timezone.utc)
    return replay.replay(starts, events, clock).cache()


def test_batches_in_any_order_give_the_same_changes_and_states(spark, scratch):
    found = happenings(1)
    # The clock of the last moment must not depend on valid bodies alone.
    found.append(("activity_log", (9999, T0 + timedelta(days=6), "callback", "c0", 503, None, None, None, None)))
    want = replayed(spark, found)
    random.Random(1).shuffle(found)
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    for start in range(0, len(found), -(-len(found) // 4)):
        add(spark, tables, found[start : start + -(-len(found) // 4)])
        run_to_end(lifecycle.start_lifecycle_stream(spark, lifecycle.activity_rows(spark, tables), out))
    columns = ["correlation_id", "step", "at", "from_status", "to_status", "cause", "failure_type", "failure_reason"]
    changes = want.where("cause is not null").withColumn("to_status", F.col("status"))
    assert sorted(spark_rows(lifecycle.changes_written(spark, out).select(*columns))) == sorted(spark_rows(changes.select(*columns)))
    states = replay.states(want).drop("seen")
    assert sorted(spark_rows(lifecycle.current_states(spark, out).drop("seen"))) == sorted(spark_rows(states))


def test_an_answer_before_its_submission_counts_when_the_row_arrives(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    sent = ("activity_log", (1, T0 + timedelta(minutes=1), "file_ready", "c1", 204, None, None, None, None))
    retried = ("activity_log", (2, T0 + timedelta(minutes=2), "retry", None, None, None, "svc", "C1", "ops"))
    for rows in ([sent, retried], [("ledger", ledger_row("c1"))], [("ledger", ledger_row("c1"))]):
        add(spark, tables, rows)
        run_to_end(lifecycle.start_lifecycle_stream(spark, lifecycle.activity_rows(spark, tables), out))
    assert [(c.step, c.to_status) for c in lifecycle.changes_written(spark, out).orderBy("step").collect()] == [(1, "Forwarded"), (2, "Submitted")]


def test_a_newer_stored_row_replaces_the_state(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    sent = ("activity_log", (1, T0 + timedelta(minutes=1), "file_ready", "c1", 204, None, None, None, None))
    note = '{"notification":"FileProcessed","filename":"f","correlationID":"c1"}'
    processed = ("activity_log", (2, T0 + timedelta(minutes=9), "notification", None, None, note, None, None, None))
    for rows in ([("ledger", ledger_row("c1")), sent, processed], [("ledger", ledger_row("c1", "Failed", T0 + timedelta(minutes=5)))]):
        add(spark, tables, rows)
        run_to_end(lifecycle.start_lifecycle_stream(spark, lifecycle.activity_rows(spark, tables), out))
    assert [(c.from_status, c.to_status) for c in lifecycle.changes_written(spark, out).orderBy("step").collect()] == [("Submitted", "Forwarded"), ("Failed", "Processed")]
    assert [s.status for s in lifecycle.current_states(spark, out).collect()] == ["Processed"]


def test_events_are_found_once_by_id_or_by_name(spark):
    names = "correlation_id string, owner string, id string"
    # One submission is stored under two ids, two share a name, and one has no owner.
    submissions = spark.createDataFrame([("c1", "svc", "A"), ("c1", "svc", "B"), ("c2", "svc", "B"), ("c3", None, "C"), ("c4", "svc", "D"), ("c4", "svc", "D")], names)
    events = spark.createDataFrame([("c1", None, None), ("c9", None, None), (None, "svc", "B"), (None, None, "C"), (None, "svc", "D"), (None, "svc", "E")], names)
    found = sorted((r.correlation_id or "", r.id or "", r.found) for r in lifecycle._named(events, submissions).collect())
    assert found == [("", "C", False), ("", "E", False), ("c1", "", True), ("c1", "B", True), ("c2", "B", True), ("c4", "D", True), ("c9", "", False)]


def test_gauges_follow_changed_rows(spark, scratch):
    tables, out, daily = f"{scratch}/tables", f"{scratch}/out", f"{scratch}/daily"
    batches = [
        [ledger_row("c1"), ledger_row("c2"), ledger_row("c3")],
        # One row moves on, one comes again as it was, one is new, and one turns up in an older version.
        [ledger_row("c1", "Forwarded", T0 + timedelta(hours=1)), ledger_row("c2"), ledger_row("c4", "Completed"), ledger_row("c3", "Failed", T0 - timedelta(hours=1))],
        [ledger_row("c1", "Completed", T0 + timedelta(hours=3)), ledger_row("c1", "Processed", T0 + timedelta(hours=2)), ledger_row("c2", "archived", T0 + timedelta(hours=2))],
    ]
    for rows in batches:
        add(spark, tables, [("ledger", (*row[:8], T0, *row[9:])) for row in rows])
        run_to_end(gauges.start_status_counts(spark, f"{tables}/ledger.parquet", out))
        run_to_end(gauges.start_daily_outcome_summary(spark, f"{tables}/ledger.parquet", daily))
    counts = {r.metric.split(".")[1]: r["count"] for r in read_latest_batch(spark, f"{out}/gauges").collect()}
    assert counts == {"submitted": 1, "forwarded": 0, "processed": 0, "failed": 0, "completed": 2}
    assert [tuple(r)[2:] for r in read_latest_batch(spark, f"{daily}/daily_outcome_summary").collect()] == [(1, 2, 0)]


def test_hourly_gauges_match_a_plain_count(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    found = happenings(3)
    start, end = T0.replace(tzinfo=timezone.utc), (T0 + timedelta(days=31)).replace(tzinfo=timezone.utc)
    add(spark, tables, found)
    got = {(r.at, r.metric.split(".")[1]): r["count"] for r in gauges.stream_gauge_history(spark, tables, start, end, out).collect()}
    timelines: dict[str, list] = {}
    log_end = replayed(spark, found)
    finished = replay.replay(replay.states(log_end), spark.createDataFrame([], lifecycle.EVENT), end)
    for r in log_end.unionByName(finished).where("cause is not null").orderBy("at", "step").collect():
        timelines.setdefault(r.correlation_id, [(T0, "Submitted")]).append((r.at, r.status))
    hours = [T0 + timedelta(hours=h) for h in range(31 * 24 + 1)]
    want = {(h, s.lower()): 0 for h in hours for s in settings.STATUSES}
    for steps in timelines.values():
        for h in hours:
            status = [s for at, s in steps if at <= h][-1]
            if status:
                want[h, status.lower()] += 1
    assert len(timelines) == 12 and got == want
    current = {r.metric: r["count"] for r in read_latest_batch(spark, f"{out}/gauges").collect()}
    assert current == {r.metric: r["count"] for r in reports.status_counts(lifecycle.current_states(spark, out)).collect()}
