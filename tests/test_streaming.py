"""Streams give the batch result, across several files, batches and a restart."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from ledgerline.operators import reports
from ledgerline.plans import intake, tracking
from ledgerline.plans.common import scanned_ledger
from ledgerline.sources.tables import read_table
from ledgerline.streaming import feeds, gauges
from ledgerline.streaming.common import read_latest_batch, run_to_end
from ledgerline.streaming.intake import start_intake_stream
from tests.compare import spark_rows


def split_table(src_dir: str, name: str, dest: str, pieces: int) -> list[str]:
    """Write the table as numbered files in ``dest``; return their paths in order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    os.makedirs(dest, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def hold_back(paths: list[str], keep: int) -> list[tuple[str, str]]:
    """Move the later files aside so that a first run sees only ``keep`` of them."""
    moved = []
    for p in paths[keep:]:
        folder = os.path.join(os.path.dirname(os.path.dirname(p)), "later-" + os.path.basename(os.path.dirname(p)))
        os.makedirs(folder, exist_ok=True)
        aside = os.path.join(folder, os.path.basename(p))
        os.rename(p, aside)
        moved.append((aside, p))
    return moved


def same(a, b) -> bool:
    return sorted(spark_rows(a)) == sorted(spark_rows(b))


def test_notification_stream_restart(spark, sf_dir, scratch):
    src = os.path.join(scratch, "feed")
    paths = split_table(sf_dir, "notification_feed", src, 4)
    later = hold_back(paths, 2)
    out = os.path.join(scratch, "out")
    run_to_end(feeds.start_notification_stream(spark, src, out, max_files_per_trigger=1))
    for aside, path in later:
        os.rename(aside, path)
    run_to_end(feeds.start_notification_stream(spark, src, out, max_files_per_trigger=1))
    assert same(feeds.notifications_written(spark, out), tracking.ingest_notifications(spark, sf_dir))
    assert same(feeds.rejects_written(spark, out), tracking.notification_rejects(spark, sf_dir))


def test_gauge_streams_restart(spark, sf_dir, scratch):
    src = os.path.join(scratch, "ledger")
    paths = split_table(sf_dir, "ledger", src, 3)
    later = hold_back(paths, 1)
    out1, out2 = os.path.join(scratch, "g"), os.path.join(scratch, "d")
    run_to_end(gauges.start_status_counts(spark, src, out1))
    run_to_end(gauges.start_daily_outcome_summary(spark, src, out2))
    for aside, path in later:
        os.rename(aside, path)
    run_to_end(gauges.start_status_counts(spark, src, out1))
    run_to_end(gauges.start_daily_outcome_summary(spark, src, out2))
    ledger = scanned_ledger(spark, sf_dir)
    assert same(read_latest_batch(spark, f"{out1}/gauges"), reports.status_counts(ledger))
    assert same(read_latest_batch(spark, f"{out2}/daily_outcome_summary"), reports.daily_outcome_summary(ledger))


def test_intake_stream_matches_batch(spark, small_dir, scratch):
    src = os.path.join(scratch, "requests")
    split_table(small_dir, "requests", src, 1)
    out = os.path.join(scratch, "intake")
    run_to_end(start_intake_stream(spark, src, small_dir, out))
    run_to_end(start_intake_stream(spark, src, small_dir, out))
    streamed = spark.read.parquet(f"{out}/intake_results").drop("batch")
    assert same(streamed, intake.intake_batch(spark, small_dir))
    accepted = streamed.where("accepted").count()
    assert spark.read.parquet(f"{out}/ledger").count() == accepted


def test_dispatch_stream_matches_outboxes(spark, sf_dir, scratch):
    from pyspark.sql import functions as F

    from ledgerline.operators import messages
    from ledgerline.streaming import dispatch

    src = os.path.join(scratch, "ledger")
    paths = split_table(sf_dir, "ledger", src, 2)
    later = hold_back(paths, 1)
    out = os.path.join(scratch, "dispatch")
    run_to_end(dispatch.start_dispatch_stream(spark, src, out))
    for aside, path in later:
        os.rename(aside, path)
    run_to_end(dispatch.start_dispatch_stream(spark, src, out))
    ledger = scanned_ledger(spark, sf_dir)
    got = dispatch.messages_written(spark, out)
    want_ready = messages.file_ready_outbox(ledger).select("correlation_id")
    want_cb = messages.callback_outbox(ledger).select("correlation_id")
    assert same(got.where(F.col("channel") == "file_ready").select("correlation_id"), want_ready)
    assert same(got.where(F.col("channel") == "callback").select("correlation_id"), want_cb)


def test_lifecycle_stream_late_notification_and_retry(spark, scratch):
    from datetime import datetime

    import pyarrow as pa

    from ledgerline import schemas
    from ledgerline.streaming import lifecycle

    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    t = datetime(2024, 1, 20, 10, 0, 0)
    summary = {"location": "sdes/svc/c1.zip", "content_length": 10, "content_md5": "aGFzaA==", "last_modified": t}
    ledger = [
        {"id": "ABCDEFGHIJKL", "owner": "svc", "callback_url": "http://svc.mdtp/cb", "status": "Completed", "object_summary": summary,
         "failure_type": None, "failure_reason": None, "correlation_id": "c1", "created": t, "last_updated": t, "locked_at": None},
    ]
    later = datetime(2024, 1, 21, 10, 0, 0)
    # Made-up exchange notifications and an operator retry for the test.
    feed_rows = [{"seq": 1, "received_at": later, "body": '{"notification":"FileProcessed","filename":"c1.zip","correlationID":"c1"}'}]
    retries = [{"seq": 1, "owner": "svc", "id": "ABCDEFGHIJKL", "user": "ops", "received_at": datetime(2024, 1, 22, 10, 0, 0)}]
    for name, rows in [("ledger", ledger), ("notification_feed", feed_rows), ("retry_requests", retries), ("send_outcomes", [])]:
        schema = spark.createDataFrame([], schemas.TABLES[name]).toArrow().schema
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(tables, f"{name}.parquet"))
    out = os.path.join(scratch, "life")
    changes = lifecycle.stream_lifecycle(spark, tables, out).orderBy("step").collect()
    assert [(c["from_status"], c["to_status"], c["cause"]) for c in changes] == [
        ("Completed", "Processed", "notification"),
        ("Processed", "Submitted", "retry"),
    ]


def test_intake_stream_over_several_batches_and_a_restart(spark, sf_dir, scratch):
    src = os.path.join(scratch, "requests")
    paths = split_table(sf_dir, "requests", src, 3)
    later = hold_back(paths, 1)
    out = os.path.join(scratch, "intake")
    run_to_end(start_intake_stream(spark, src, sf_dir, out, max_files_per_trigger=1))
    for aside, path in later:
        os.rename(aside, path)
    run_to_end(start_intake_stream(spark, src, sf_dir, out, max_files_per_trigger=1))
    streamed = spark.read.parquet(f"{out}/intake_results").drop("batch")
    assert streamed.select("request_id").distinct().count() == streamed.count()
    assert same(streamed, intake.intake_batch(spark, sf_dir))
    rows = spark.read.parquet(f"{out}/ledger")
    assert rows.count() == streamed.where("accepted").count()
    assert rows.select("owner", "id").distinct().count() == rows.count()


def test_lifecycle_stream_carries_state_across_a_restart(spark, scratch):
    from datetime import datetime

    import pyarrow as pa

    from ledgerline import schemas
    from ledgerline.streaming import lifecycle

    tables = os.path.join(scratch, "tables")
    os.makedirs(tables)
    t = datetime(2024, 1, 20, 10, 0, 0)
    summary = {"location": "sdes/svc/c1.zip", "content_length": 10, "content_md5": "aGFzaA==", "last_modified": t}
    ledger = [
        {"id": "ABCDEFGHIJKL", "owner": "svc", "callback_url": "http://svc.mdtp/cb", "status": "Forwarded", "object_summary": summary,
         "failure_type": None, "failure_reason": None, "correlation_id": "c1", "created": t, "last_updated": t, "locked_at": None},
    ]

    def write(name, rows, folder=False, part=0):
        schema = spark.createDataFrame([], schemas.TABLES[name]).toArrow().schema
        target = os.path.join(tables, f"{name}.parquet")
        if folder:
            os.makedirs(target, exist_ok=True)
            target = os.path.join(target, f"part-{part}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), target)

    write("ledger", ledger)
    write("retry_requests", [])
    write("send_outcomes", [])
    # Made-up exchange notifications, one per run.
    first = {"seq": 1, "received_at": datetime(2024, 1, 20, 11, 0, 0),
             "body": '{"notification":"FileProcessed","filename":"c1.zip","correlationID":"c1"}'}
    second = {"seq": 2, "received_at": datetime(2024, 1, 20, 12, 0, 0),
              "body": '{"notification":"FileProcessingFailure","filename":"c1.zip","correlationID":"c1","failureReason":"bad"}'}
    write("notification_feed", [first], folder=True, part=0)
    out = os.path.join(scratch, "life")
    run_to_end(lifecycle.start_lifecycle_stream(spark, lifecycle.lifecycle_rows(spark, tables), out))
    write("notification_feed", [second], folder=True, part=1)
    run_to_end(lifecycle.start_lifecycle_stream(spark, lifecycle.lifecycle_rows(spark, tables), out))
    changes = lifecycle.changes_written(spark, out).orderBy("step").collect()
    assert [(c["step"], c["from_status"], c["to_status"], c["failure_type"]) for c in changes] == [
        (1, "Forwarded", "Processed", None),
        (2, "Processed", "Failed", "sdes"),
    ]


def test_lifecycle_stream_times_out_a_silent_submission(spark, scratch):
    from datetime import datetime

    import pyarrow as pa

    from ledgerline import schemas
    from ledgerline.streaming import lifecycle

    tables = os.path.join(scratch, "tables")

    def add(name, rows, part=0):
        schema = spark.createDataFrame([], schemas.TABLES[name]).toArrow().schema
        os.makedirs(os.path.join(tables, f"{name}.parquet"), exist_ok=True)
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(tables, f"{name}.parquet", f"part-{part}.parquet"))

    def stored(key, status, day):
        t = datetime(2024, 1, day, 10)
        return {"id": key, "owner": "svc", "callback_url": "http://svc.mdtp/cb", "status": status, "correlation_id": key, "created": t, "last_updated": t}

    add("ledger", [stored("silent", "Forwarded", 20)])
    for name in ("retry_requests", "send_outcomes", "notification_feed"):
        add(name, [])
    out = os.path.join(scratch, "life")
    run_to_end(lifecycle.start_lifecycle_stream(spark, lifecycle.lifecycle_rows(spark, tables), out))
    # A submission stored later is taken up, and an event of its own moves the clock for all.
    add("ledger", [stored("new", "Processed", 22)], part=1)
    add("send_outcomes", [{"correlation_id": "new", "channel": "callback", "sent_status": "Processed", "attempted_at": datetime(2024, 1, 22, 11), "response_code": 200}], part=1)
    run_to_end(lifecycle.start_lifecycle_stream(spark, lifecycle.lifecycle_rows(spark, tables), out))
    changes = lifecycle.changes_written(spark, out).orderBy("at").collect()
    assert [(c["id"], c["to_status"], c["cause"], c["at"]) for c in changes] == [
        ("silent", "Failed", "timeout", datetime(2024, 1, 21, 10)),
        ("new", "Completed", "callback", datetime(2024, 1, 22, 11)),
    ]


def test_dispatch_stream_with_a_sender(spark, sf_dir, scratch):
    import pandas as pd
    from pyspark.sql import functions as F

    from ledgerline.streaming import dispatch

    src = os.path.join(scratch, "ledger")
    split_table(sf_dir, "ledger", src, 1)
    out = os.path.join(scratch, "dispatch")

    def accept_all(batch: pd.DataFrame) -> pd.DataFrame:
        codes = [204 if ch == "file_ready" else 200 for ch in batch["channel"]]
        return pd.DataFrame({"response_code": codes, "error": [None] * len(codes)})

    run_to_end(dispatch.start_dispatch_stream(spark, src, out, send=accept_all))
    sent = dispatch.messages_written(spark, out)
    outcomes = spark.read.parquet(f"{out}/outcomes")
    assert outcomes.count() == sent.count() > 0
    by_channel = {r["channel"]: r["n"] for r in outcomes.groupBy("channel").agg(F.count("*").alias("n")).collect()}
    assert by_channel == {r["channel"]: r["n"] for r in sent.groupBy("channel").agg(F.count("*").alias("n")).collect()}
    assert outcomes.where("response_code is null").count() == 0


def wait_for(ready, query, seconds: int = 120) -> None:
    """Let a running stream work until ``ready()`` holds, then stop it."""
    end = time.monotonic() + seconds
    try:
        while not ready():
            assert query.isActive, query.exception()
            assert time.monotonic() < end, "the stream did not get there in time"
            time.sleep(0.5)
    finally:
        query.stop()


def test_failed_messages_go_out_again_without_new_rows(spark, small_dir, scratch):
    import pandas as pd
    from pyspark.sql import functions as F

    from ledgerline.streaming import dispatch

    src, out = os.path.join(scratch, "ledger"), os.path.join(scratch, "dispatch")
    row = scanned_ledger(spark, small_dir).where("status = 'Submitted'").limit(1)
    row.withColumn("locked_at", F.lit(None).cast("timestamp")).write.parquet(src)
    start = datetime(2024, 1, 31, 12)

    def refuse_all(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"response_code": [503] * len(batch), "error": ["busy"] * len(batch)})

    def attempts() -> list[datetime]:
        folder = f"{out}/outcomes/channel=file_ready"
        if not os.path.isdir(folder):
            return []
        files = [os.path.join(d, f) for d, _, names in os.walk(folder) if "_temporary" not in d for f in names if f.endswith(".parquet")]
        return sorted(t.replace(tzinfo=None) for f in files for t in pq.read_table(f, partitioning=None)["attempted_at"].to_pylist())

    # Every batch comes 20 seconds after the one before; a lock lasts 30.
    query = dispatch.start_dispatch_stream(spark, src, out, as_of=lambda batch: start + timedelta(seconds=20 * batch), send=refuse_all, every="1 second")
    wait_for(lambda: len(attempts()) >= 2, query)
    first, second = attempts()[:2]
    assert second - first == timedelta(seconds=40)


def test_submissions_time_out_while_nothing_arrives(spark, scratch):
    from ledgerline import schemas
    from ledgerline.streaming import lifecycle

    tables = os.path.join(scratch, "tables")
    forwarded = datetime.now(timezone.utc) - timedelta(hours=25)
    summary = ("sdes/svc/c1.zip", 10, "aGFzaA==", forwarded)
    stored = [("ABCDEFGHIJKL", "svc", "http://svc.mdtp/cb", "Forwarded", summary, None, None, "c1", forwarded, forwarded, None)]
    for name in ("ledger", "retry_requests", "send_outcomes", "notification_feed"):
        spark.createDataFrame(stored if name == "ledger" else [], schemas.TABLES[name]).write.parquet(f"{tables}/{name}.parquet")
    out = os.path.join(scratch, "life")
    query = lifecycle.start_lifecycle_stream(spark, lifecycle.lifecycle_rows(spark, tables), out, every="1 second")
    wait_for(lambda: os.path.isdir(f"{out}/changes") and lifecycle.changes_written(spark, out).count(), query)
    assert [(c["to_status"], c["cause"]) for c in lifecycle.changes_written(spark, out).collect()] == [("Failed", "timeout")]
