"""Notifications that meet a lock wait and are settled once. Every event here is made up for the test."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ledgerline import schemas
from ledgerline.operators import replay, runs
from ledgerline.plans import replay as jobs
from ledgerline.plans import tracking

T0 = datetime(2024, 1, 10, 9, 0, 0, tzinfo=timezone.utc)
EVENTS = "seq bigint, correlation_id string, at timestamp, kind string, status string, notification string, filename string, failure_reason string"


def settled(spark, *events, until=3600):
    """Settle ``(seconds after intake, kind, status or notification)`` events; give seconds, held and status by seq."""
    rows = [(n, "c1", T0 + timedelta(seconds=s), kind, None if kind == "notification" else what, what if kind == "notification" else None, "f", None) for n, (s, kind, what) in enumerate(events)]
    start = spark.createDataFrame([("c1", "svc", "ABCDEFGHIJKL", T0)], "correlation_id string, owner string, id string, received_at timestamp")
    found = runs.settle_in_runs(replay.new_submissions(start), spark.createDataFrame(rows, EVENTS), T0 + timedelta(seconds=until)).collect()
    return {r.seq: (r.settled_at and (r.settled_at.replace(tzinfo=timezone.utc) - T0).total_seconds(), r.held, r.status) for r in found}


def test_runs_settle_in_order_and_hold_back_what_is_locked(spark):
    # Settled at the next full minute, one that arrives on it at once.
    assert settled(spark, (10, "notification", "FileReady"), (60, "notification", "FileProcessed")) == {0: (60, 0, "Submitted"), 1: (60, 0, "Processed")}
    # A failed send at 0:45 locks until 1:15, another one at 1:40 until 2:10.
    locked = [(45, "file_ready", None), (50, "notification", "FileProcessed"), (100, "file_ready", None), (110, "notification", "FileProcessingFailure")]
    assert settled(spark, *locked) == {1: (180, 2, "Processed"), 3: (180, 1, "Failed")}
    # A lock that ends with the run does not hold it back, and one that begins with it does.
    assert settled(spark, (30, "file_ready", None), (40, "notification", "FileReceived"))[1] == (60, 0, "Submitted")
    assert settled(spark, (40, "notification", "FileReceived"), (60, "file_ready", None))[0] == (120, 1, "Submitted")
    # The timeout after a day comes before the run of the same moment.
    day = 86_400
    assert settled(spark, (60, "file_ready", "Forwarded"), (50 + day, "notification", "FileReady"), until=2 * day)[1] == (60 + day, 0, "Failed")
    # What a run has not settled by the end waits on; nothing is settled after 30 days.
    assert settled(spark, (70, "notification", "FileProcessed"), until=119) == {0: (None, 0, None)}
    assert settled(spark, (30 * day - 30, "notification", "FileProcessed"), until=31 * day) == {}


def test_every_notification_is_settled_once(spark, small_dir, scratch):
    for _ in range(2):
        found = jobs.notification_runs(spark, small_dir, out_dir=scratch).cache()
    assert found.count() == found.select("seq").distinct().count() == spark.read.parquet(f"{scratch}/audit_notifications").count() > 0
    assert found.where("held > 0").count() > 0 and found.where("second(settled_at) != 0 or status is null").isEmpty()


def test_held_notifications_apply_once_in_a_later_run(spark, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    now = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)
    made = (now - timedelta(days=1)).replace(tzinfo=None)

    def store(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{tables}/{name}.parquet")
        spark.catalog.refreshByPath(f"{tables}/{name}.parquet")

    def note(seq, key):
        return (seq, made, f'{{"notification":"FileProcessed","filename":"f","correlationID":"{key}"}}')

    rows = [(key.upper(), "svc", "http://u", "Forwarded", ("p", 1, "AAAA", made), None, None, key, made, made, locked) for key, locked in (("c1", None), ("c2", (now - timedelta(seconds=10)).replace(tzinfo=None)))]
    store("ledger", rows, schemas.LEDGER)
    store("notification_feed", [note(1, "c1"), note(2, "c2")], schemas.NOTIFICATION_FEED)
    ledger = tracking.process_notifications(spark, tables, now, out)
    assert {r.correlation_id: r.status for r in ledger.collect()} == {"c1": "Processed", "c2": "Forwarded"}

    # The next run works on the ledger that this one gave and on a longer feed.
    ledger.write.parquet(f"{scratch}/next/ledger.parquet")
    store("notification_feed", [note(3, "c9")], schemas.NOTIFICATION_FEED)
    os.makedirs(f"{scratch}/next/notification_feed.parquet")
    for name in os.listdir(f"{tables}/notification_feed.parquet"):
        shutil.copyfile(f"{tables}/notification_feed.parquet/{name}", f"{scratch}/next/notification_feed.parquet/{name}")
    later = now + timedelta(minutes=1)
    for _ in range(2):
        after = tracking.process_notifications(spark, f"{scratch}/next", later, out).collect()
        assert {r.correlation_id: (r.status, r.last_updated.replace(tzinfo=timezone.utc)) for r in after} == {"c1": ("Processed", now), "c2": ("Processed", later)}
    audit = spark.read.parquet(f"{out}/audit_notifications")
    assert sorted(r.seq for r in audit.select("seq").collect()) == [1, 2]
    assert spark.read.parquet(f"{out}/unmatched_notifications").agg(F.collect_list("seq")).first()[0] == [3]
