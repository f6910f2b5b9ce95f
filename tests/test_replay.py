"""The lifecycle state machine on small histories, and the jobs that use it.

Every event here is made up for the test.
"""

from __future__ import annotations

import os
import tracemalloc
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators import replay
from ledgerline.plans import replay as jobs

T0 = datetime(2024, 1, 10, 9, 0, 0, tzinfo=timezone.utc)
EVENTS = "correlation_id string, at timestamp, seq bigint, kind string, status string, failure_reason string"
PROCESSED, FAILED = ("notification", "Processed"), ("notification", "Failed")
FORWARDED, COMPLETED, UNSENT, UNCALLED = ("file_ready", "Forwarded"), ("callback", "Completed"), ("file_ready", None), ("callback", None)
RETRIED = ("retry", "Submitted")


def run(spark, *events, until=60 * 86_400):
    """Replay ``(seconds after intake, (kind, status), reason)`` events on one submission."""
    rows = [("c1", T0 + timedelta(seconds=e[0]), n, *e[1], e[2] if len(e) > 2 else None) for n, e in enumerate(events)]
    start = spark.createDataFrame([("c1", "svc", "ABCDEFGHIJKL", T0)], "correlation_id string, owner string, id string, received_at timestamp")
    changes = replay.replay(replay.new_submissions(start), spark.createDataFrame(rows, EVENTS), T0 + timedelta(seconds=until)).cache()
    seconds = (F.unix_micros("at") / 1e6 - T0.timestamp()).alias("s")
    steps = [(r.s, r.to_status, r.cause) for r in replay.history(changes).select("*", seconds).orderBy("step").collect()]
    assert steps[0] == (0, "Submitted", "intake")
    return steps[1:], replay.states(changes).first()


def test_processed_then_completed(spark):
    steps, state = run(spark, (60, FORWARDED), (360, PROCESSED, "note"), (420, COMPLETED), until=1000)
    assert steps == [(60, "Forwarded", "file_ready"), (360, "Processed", "notification"), (420, "Completed", "callback")]
    assert (state.status, state.failure_type, state.failure_reason) == ("Completed", None, "note")


def test_failure_is_kept_on_completion_and_cleared_by_a_retry(spark):
    history = (60, FORWARDED), (360, FAILED, "bad"), (420, COMPLETED)
    _, state = run(spark, *history, until=1000)
    assert (state.status, state.failure_type, state.failure_reason) == ("Completed", "sdes", "bad")
    steps, state = run(spark, *history, (500, RETRIED), (510, RETRIED), until=1000)
    assert steps[-1] == (500, "Submitted", "retry")
    assert (state.failure_type, state.failure_reason) == (None, None)
    assert state.last_updated.replace(tzinfo=timezone.utc) == T0 + timedelta(seconds=510)


def test_silent_submission_times_out_after_a_day(spark):
    steps, state = run(spark, (60, FORWARDED), until=60 + 86_400)
    assert steps[-1] == (60 + 86_400, "Failed", "timeout")
    assert (state.failure_type, state.failure_reason) == ("timeout", settings.TIMEOUT_REASON)
    assert run(spark, (60, FORWARDED), until=59 + 86_400)[1].status == "Forwarded"
    # A notification at that very moment finds the submission failed already.
    assert [s[1] for s in run(spark, (60, FORWARDED), (60 + 86_400, PROCESSED), until=90_000)[0]] == ["Forwarded", "Failed", "Processed"]


def test_notifications_wait_for_the_lock_to_end(spark):
    steps, state = run(spark, (60, UNSENT), (70, PROCESSED), (75, FAILED, "bad"), (76, FAILED, "worse"), until=1000)
    assert steps == [(90, "Processed", "notification"), (90, "Failed", "notification")]
    assert state.failure_reason == "worse" and state.locked_at is not None
    # One that comes as the lock ends applies after those that waited.
    assert [s[1] for s in run(spark, (60, UNSENT), (70, FAILED), (90, PROCESSED), until=1000)[0]] == ["Failed", "Processed"]
    # Another failed send prolongs the lock, and a successful one ends it.
    assert run(spark, (60, UNSENT), (70, PROCESSED), (80, UNSENT), until=1000)[0] == [(110, "Processed", "notification")]
    assert run(spark, (60, UNSENT), (70, PROCESSED), (80, FORWARDED), until=1000)[0] == [(80, "Forwarded", "file_ready"), (80, "Processed", "notification")]
    # A lock that has not ended yet keeps them waiting.
    assert run(spark, (60, UNSENT), (70, PROCESSED), until=80)[1].waiting[0].status == "Processed"


def test_answers_count_only_in_their_statuses(spark):
    steps, state = run(spark, (10, COMPLETED), (20, UNCALLED), (30, FORWARDED), (40, UNSENT), (50, FORWARDED), until=1000)
    assert steps == [(30, "Forwarded", "file_ready")] and state.locked_at is None


def test_nothing_happens_from_the_expiry_on(spark):
    month = 30 * 86_400
    assert run(spark, (month - 1, FAILED), (month, RETRIED))[0] == [(month - 1, "Failed", "notification")]
    assert run(spark, (month - 86_400, FORWARDED))[0] == [(month - 86_400, "Forwarded", "file_ready")]
    assert run(spark, (month - 10, UNSENT), (month - 5, PROCESSED)) == ([], None)


def test_events_without_a_submission_are_ignored(spark):
    start = spark.createDataFrame([], "correlation_id string, owner string, id string, received_at timestamp")
    events = spark.createDataFrame([("c9", T0, 1, "notification", "Failed", None), ("c9", T0, 2, "retry", "Submitted", None)], EVENTS)
    assert replay.replay(replay.new_submissions(start), events, T0).isEmpty()


def test_ledger_history_journeys_and_dossiers_agree(spark, sf_dir, scratch):
    out = os.path.join(scratch, "replay")
    for _ in range(2):
        ledger = jobs.rebuild_ledger(spark, sf_dir, out_dir=out).cache()
        assert ledger.count() == ledger.select("correlation_id").distinct().count() > 0
    assert ledger.where("object_summary.content_md5 is null or object_summary.content_length is null").isEmpty()
    history = jobs.transition_history(spark, sf_dir).cache()
    last = history.groupBy("correlation_id").agg(F.max_by("to_status", "step").alias("last"))
    assert ledger.join(last, "correlation_id").where("status = last").count() == ledger.count()
    journeys = jobs.submission_journeys(spark, sf_dir)
    submissions = history.where("cause = 'intake'").count()
    assert journeys.agg(F.sum("submissions")).first()[0] == submissions
    assert spark.read.parquet(f"{out}/audit_submissions").count() == submissions
    documents = jobs.customer_dossier(spark, sf_dir).select(F.explode("documents").alias("d")).select("d.*")
    columns = ["owner", "id", "correlation_id", "created", "status", "failure_type"]
    assert documents.count() == ledger.count() and documents.select(*columns).exceptAll(ledger.select(*columns)).isEmpty()
    unmatched = spark.read.parquet(f"{out}/unmatched_activity")
    assert unmatched.count() == unmatched.select("seq").distinct().count() > 0


def test_rows_are_read_a_few_at_a_time_as_plain_values():
    moment, n = datetime(2024, 1, 15, 12, tzinfo=timezone.utc), 3 * replay.HELD_ROWS
    waiting = [{"status": "Failed", "reason": None}]
    batch = pa.table({"at": pa.array([moment, None] * n, pa.timestamp("us", "Europe/London")), "seq": [2**60 + 1, None] * n, "kind": ["x", None] * n, "waiting": [waiting, None] * n, "none": pa.nulls(2 * n)}).to_batches()[0]
    tracemalloc.start()
    found = [next(rows := replay.event_rows(batch)), next(rows)]
    held = tracemalloc.get_traced_memory()[1]
    rows = list(rows)
    assert held < tracemalloc.get_traced_memory()[0] / 2
    tracemalloc.stop()
    assert found == [{"at": moment.replace(tzinfo=None), "seq": 2**60 + 1, "kind": "x", "waiting": waiting, "none": None}, dict.fromkeys(["at", "seq", "kind", "waiting", "none"])]
    assert len(rows) == 2 * n - 2 and type(found[0]["seq"]) is int
