"""Laws and round trips for jobs whose results are not stated by SQL alone."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pandas as pd
from pyspark.sql import functions as F

from ledgerline import schemas, settings
from ledgerline.operators import lifecycle, messages, reports
from ledgerline.plans import intake, ledger_reads, reporting, tracking
from ledgerline.plans.common import scanned_ledger
from ledgerline.sources.tables import read_table
from tests.compare import assert_same, duck, spark_rows


def test_ledger_export_round_trip(spark, sf_dir, scratch):
    exported = ledger_reads.ledger_export(spark, sf_dir, table_path=f"{scratch}/table", documents_path=f"{scratch}/docs")
    rows = exported.collect()
    assert all('":null' not in r["json"] for r in rows)
    doc_schema = (
        "id string, owner string, callbackUrl string, status string, "
        "objectSummary struct<location:string, contentLength:bigint, contentMd5:string, lastModified:timestamp>, "
        "failureType string, failureReason string, sdesCorrelationId string, created timestamp, lastUpdated timestamp, lockedAt timestamp"
    )
    back = exported.select(F.from_json("json", doc_schema).alias("d")).select(
        F.col("d.id").alias("id"), F.col("d.owner").alias("owner"), F.col("d.callbackUrl").alias("callback_url"),
        F.col("d.status").alias("status"),
        F.struct(
            F.col("d.objectSummary.location").alias("location"), F.col("d.objectSummary.contentLength").alias("content_length"),
            F.col("d.objectSummary.contentMd5").alias("content_md5"), F.col("d.objectSummary.lastModified").alias("last_modified"),
        ).alias("object_summary"),
        F.col("d.failureType").alias("failure_type"), F.col("d.failureReason").alias("failure_reason"),
        F.col("d.sdesCorrelationId").alias("correlation_id"), F.col("d.created").alias("created"),
        F.col("d.lastUpdated").alias("last_updated"), F.col("d.lockedAt").alias("locked_at"),
    )
    ledger = scanned_ledger(spark, sf_dir)
    assert sorted(spark_rows(back)) == sorted(spark_rows(ledger))
    table = spark.read.parquet(f"{scratch}/table")
    assert table.count() == ledger.count()
    assert table.where(F.col("created_date") != F.to_date("created")).count() == 0
    assert spark.read.text(f"{scratch}/docs").count() == ledger.count()


def test_approximate_latency_ranks(spark, sf_dir):
    exact = reporting.completion_latency(spark, sf_dir).first()
    approx = reporting.completion_latency_approx(spark, sf_dir).first()
    assert (approx["samples"], approx["min_ms"], approx["max_ms"]) == (exact["samples"], exact["min_ms"], exact["max_ms"])
    assert abs(approx["avg_ms"] - exact["avg_ms"]) <= 1e-9 * abs(exact["avg_ms"])
    values = sorted(r["latency_ms"] for r in reports.latency_samples(read_table(spark, sf_dir, "send_outcomes"), scanned_ledger(spark, sf_dir)).collect())
    n = len(values)
    for p, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
        v = approx[col]
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_latency_with_no_samples(spark):
    outcomes = spark.createDataFrame([], schemas.SEND_OUTCOMES)
    ledger = spark.createDataFrame([], schemas.LEDGER)
    row = reports.completion_latency(outcomes, ledger).first()
    assert row["samples"] == 0 and row["p50_ms"] is None and row["max_ms"] is None


def test_report_laws(spark, sf_dir):
    ledger = scanned_ledger(spark, sf_dir)
    total = ledger.count()
    assert reporting.status_counts(spark, sf_dir).agg(F.sum("count")).first()[0] == total
    daily = reporting.daily_outcome_summary(spark, sf_dir).agg(F.sum(F.col("processing") + F.col("completed") + F.col("failed"))).first()[0]
    assert daily == total
    summary = tracking.notification_match_summary(spark, sf_dir)
    assert summary.agg(F.sum("notifications")).first()[0] == read_table(spark, sf_dir, "notification_feed").count()
    admitted = intake.admit_requests(spark, sf_dir)
    rejected = admitted.where(~F.col("accepted")).count()
    assert intake.intake_rejection_report(spark, sf_dir).agg(F.sum("requests")).first()[0] >= rejected
    days = intake.intake_daily_summary(spark, sf_dir).agg(F.sum("requests"), F.sum("accepted"), F.sum("rejected")).first()
    assert days[0] == admitted.count() == days[1] + days[2]


def test_fail_timed_out_is_idempotent(spark, sf_dir):
    ledger = scanned_ledger(spark, sf_dir)
    once, count = lifecycle.fail_timed_out(ledger)
    twice, again = lifecycle.fail_timed_out(once)
    assert sorted(spark_rows(once)) == sorted(spark_rows(twice))
    assert again.first()[0] == 0
    changed = once.exceptAll(ledger).count()
    assert changed == count.first()[0] > 0


def test_file_ready_message_shape(spark):
    t = datetime(2024, 1, 30, tzinfo=timezone.utc)
    row = ("ID1", "svc", "http://svc.mdtp/cb", "Submitted", ("sdes/svc/c1.zip", 1337, "hash", t), None, None, "c1", t, t, None)
    ledger = spark.createDataFrame([row], schemas.LEDGER)
    out = messages.file_ready_outbox(ledger, location_prefix="s3://bucket/").first()
    assert (out["checksum_value"], out["size"], out["properties"], out["name"]) == ("85ab21", 1337, [], "c1.zip")
    assert out["location"] == "s3://bucket/sdes/svc/c1.zip"
    body = json.loads(messages.file_ready_json(messages.file_ready_outbox(ledger)).first()["body"])
    assert body["file"]["checksum"] == {"algorithm": "md5", "value": "85ab21"}
    assert body["audit"] == {"correlationID": "c1"} and body["informationType"] == settings.INFORMATION_TYPE


def test_one_failed_send_does_not_stop_the_rest(spark):
    t = datetime(2024, 1, 30, tzinfo=timezone.utc)
    rows = [
        (f"ID{i}", "svc", "http://svc.mdtp/cb", "Submitted", (f"sdes/svc/c{i}.zip", 1, "hash", t), None, None, f"c{i}", t, t, None)
        for i in range(3)
    ]
    ledger = spark.createDataFrame(rows, schemas.LEDGER)

    def send(batch: pd.DataFrame) -> pd.DataFrame:
        codes = [500 if cid == "c1" else 204 for cid in batch["correlation_id"]]
        return pd.DataFrame({"response_code": codes, "error": [None] * len(codes)})

    as_of = t + timedelta(hours=1)
    outbox = messages.file_ready_outbox(ledger, as_of)
    outcomes = messages.deliver(outbox, settings.CHANNEL_FILE_READY, send, as_of)
    nxt = lifecycle.apply_forward_outcomes(ledger, outcomes, as_of)
    got = {r["correlation_id"]: (r["status"], r["locked_at"] is not None) for r in nxt.collect()}
    assert got == {"c0": ("Forwarded", False), "c1": ("Submitted", True), "c2": ("Forwarded", False)}


def test_validate_attachments_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert_same(intake.validate_attachments(spark, d), duck(d), intake.VALIDATE_ATTACHMENTS_SQL)


def test_callback_bodies_and_identifiers(spark, sf_dir, small_dir):
    out = tracking.callback_outbox(spark, sf_dir).collect()
    assert out
    for r in out:
        body = json.loads(r["body"])
        assert body["status"] == r["status"] and body["status"] in ("Processed", "Failed")
        assert "objectSummary" in body and all(v is not None for v in body.values())
    first = sorted(map(tuple, intake.assigned_identifiers(spark, small_dir).collect()))
    again = sorted(map(tuple, intake.assigned_identifiers(spark, small_dir).collect()))
    assert first == again and first


def test_stored_packages_match_audit_hashes(spark, small_dir, scratch):
    stored = {r["request_id"]: r for r in intake.store_packages(spark, small_dir, store_root=scratch).collect()}
    audits = intake.audit_submissions(spark, small_dir).collect()
    ids = {r["request_id"]: r["correlation_id"] for r in intake.assigned_identifiers(spark, small_dir).collect()}
    assert len(stored) == len(audits) == len(ids)
    by_corr = {ids[k]: v for k, v in stored.items()}
    for a in audits:
        assert by_corr[a["correlation_id"]]["content_md5"] == a["hash"]


def test_process_notifications_side_outputs(spark, sf_dir, scratch):
    tracking.process_notifications(spark, sf_dir, out_dir=scratch)
    labels = {r["label"]: r["n"] for r in tracking.match_notifications(spark, sf_dir).groupBy("label").agg(F.count("*").alias("n")).collect()}
    assert spark.read.parquet(f"{scratch}/notification_quarantine").count() == tracking.notification_rejects(spark, sf_dir).count()
    assert spark.read.parquet(f"{scratch}/audit_notifications").count() == labels.get("informational", 0) + labels.get("applied", 0)
    assert spark.read.parquet(f"{scratch}/deferred_notifications").count() == labels.get("deferred", 0)
    assert spark.read.parquet(f"{scratch}/unmatched_notifications").count() == labels.get("not_found", 0)


def test_retry_side_outputs(spark, sf_dir, scratch):
    tracking.retry_items(spark, sf_dir, out_dir=scratch)
    misses = tracking.retry_misses(spark, sf_dir).count()
    total = read_table(spark, sf_dir, "retry_requests").count()
    assert spark.read.parquet(f"{scratch}/retry_misses").count() == misses
    assert spark.read.parquet(f"{scratch}/audit_retries").count() == total - misses
    counts = tracking.retry_timeouts(spark, sf_dir, owner="no-such-owner").collect()
    assert [(r["owner"], r["items_retried"]) for r in counts] == [("no-such-owner", 0)]


def test_documents_read_back_as_ledger(spark, sf_dir, scratch):
    from ledgerline.sources import ledger as ledger_source

    ledger = scanned_ledger(spark, sf_dir)
    ledger_source.write_ledger_documents(ledger, f"{scratch}/docs")
    back = ledger_source.read_ledger_documents(spark, f"{scratch}/docs")
    assert sorted(spark_rows(back)) == sorted(spark_rows(ledger))


def test_part_files_from_a_folder(spark, scratch):
    import os

    from ledgerline.sources.files import read_part_files

    root = os.path.join(scratch, "uploads")
    os.makedirs(os.path.join(root, "r1"))
    # Small files made up for the test; one is empty and one is listed but absent.
    with open(os.path.join(root, "r1", "form.pdf"), "wb") as fh:
        fh.write(b"%PDF-1.4 made up")
    with open(os.path.join(root, "r1", "_note.txt"), "wb") as fh:
        fh.write(b"")
    manifest = spark.createDataFrame(
        [
            ("r1", 0, "form", "form.pdf", "application/pdf", 16, "r1/form.pdf"),
            ("r1", 1, "attachment", "_note.txt", None, 0, "r1/_note.txt"),
            ("r1", 2, "attachment", "gone.pdf", "application/pdf", 10, "r1/gone.pdf"),
        ],
        "request_id string, position int, part string, name string, content_type string, size bigint, path string",
    )
    parts, missing = read_part_files(spark, manifest, root)
    got = {r["position"]: bytes(r["content"]) for r in parts.collect()}
    assert got == {0: b"%PDF-1.4 made up", 1: b""}
    assert [r["name"] for r in missing.collect()] == ["gone.pdf"]


def test_replaceable_page_reader(spark, sf_dir):
    from ledgerline.operators import validation

    requests, parts = intake.load_requests(spark, sf_dir)
    default = {r["request_id"]: r["page_count"] for r in validation.screen_forms(requests, parts).collect()}
    reader = validation.page_reader_udf(lambda data: 1 if data.startswith(b"%PDF-") else None)
    custom = {r["request_id"]: r["page_count"] for r in validation.screen_forms(requests, parts, reader).collect()}
    assert default.keys() == custom.keys()
    assert all(v in (1, None) for v in custom.values())


def test_feed_files_are_typed_like_the_feed(spark, scratch):
    import os
    import time as clock

    from ledgerline.sources import notifications as feed

    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    # Made-up exchange callbacks, one per file; the second is pretty-printed, the third is cut off.
    bodies = [
        '{"notification":"FileReady","filename":"a.zip","correlationID":"a"}',
        '{\n  "correlationID": "b",\n  "notification": "FileProcessed",\n  "filename": "b.zip"\n}\n',
        '{"notification":"FileProcessed","filename":"c.zip"',
    ]
    for i, body in enumerate(bodies):
        path = os.path.join(folder, f"cb-{i}.json")
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (clock.time() + i, clock.time() + i))
    rows = feed.read_feed_files(spark, folder)
    valid, rejected = feed.ingest_notifications(rows)
    assert sorted(r["seq"] for r in rows.collect()) == [1, 2, 3]
    assert sorted((r["seq"], r["correlation_id"]) for r in valid.collect()) == [(1, "a"), (2, "b")]
    assert [(r["seq"], r["reason"]) for r in rejected.collect()] == [(3, "malformed_json")]


def test_sends_are_recorded_and_applied(spark, sf_dir, scratch):
    def answer(code):
        def send(batch: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"response_code": [code] * len(batch), "error": [None] * len(batch)})

        return send

    ledger = scanned_ledger(spark, sf_dir)
    due_submitted = reports_due(ledger, ["Submitted"])
    nxt = tracking.forward_submissions(spark, sf_dir, out_dir=f"{scratch}/fwd", send=answer(204))
    assert spark.read.parquet(f"{scratch}/fwd/outcomes").count() == due_submitted
    assert nxt.where("status = 'Forwarded'").count() == ledger.where("status = 'Forwarded'").count() + due_submitted
    due_cb = reports_due(ledger, ["Processed", "Failed"])
    nxt = tracking.notify_owners(spark, sf_dir, out_dir=f"{scratch}/cb", send=answer(500))
    assert spark.read.parquet(f"{scratch}/cb/outcomes").count() == due_cb
    locked = nxt.where(F.col("status").isin("Processed", "Failed") & F.col("locked_at").isNotNull()).count()
    assert locked >= due_cb
    assert spark.read.parquet(f"{scratch}/cb/latency_samples").count() == 0


def reports_due(ledger, statuses):
    from ledgerline.operators.filters import due_predicate

    return ledger.where(F.col("status").isin(*statuses) & due_predicate(settings.DEFAULT_AS_OF)).count()


def test_quarantine_and_change_side_outputs(spark, sf_dir, scratch):
    from ledgerline.operators import changes

    raw = read_table(spark, sf_dir, "ledger")
    accepted = ledger_reads.ledger_scan(spark, sf_dir, quarantine_path=f"{scratch}/q")
    rejected = spark.read.parquet(f"{scratch}/q")
    assert accepted.count() + rejected.count() == raw.count()
    assert set(r["rejected_column"] for r in rejected.collect()) <= {"status", "failure_type"}
    ledger = scanned_ledger(spark, sf_dir)
    retries = read_table(spark, sf_dir, "retry_requests")
    stand_in = retries.select("owner", "id", F.lit("Failed").alias("status"), F.lit("sdes").alias("failure_type"), F.col("user").alias("failure_reason"), "seq")
    nxt, misses = changes.update_by_reference(ledger, stand_in)
    assert misses.count() == tracking.retry_misses(spark, sf_dir).count()
    assert nxt.count() == ledger.count()
    tracking.retry_timeouts(spark, sf_dir, out_dir=f"{scratch}/rt")
    timed_out = ledger.where("status = 'Completed' and failure_type = 'timeout'").count()
    assert spark.read.parquet(f"{scratch}/rt/audit_retries").count() == timed_out
    assert spark.read.parquet(f"{scratch}/rt/ledger").where("status = 'Completed' and failure_type = 'timeout'").count() == 0
    intake.admit_requests(spark, sf_dir, out_dir=f"{scratch}/adm")
    admitted = intake.admit_requests(spark, sf_dir)
    assert spark.read.parquet(f"{scratch}/adm/accepted_requests").count() == admitted.where("accepted").count()
    assert spark.read.parquet(f"{scratch}/adm/rejected_requests").select("request_id").distinct().count() == admitted.where("not accepted").count()


def test_a_long_chain_of_inserts_is_settled_in_order(spark, monkeypatch):
    from ledgerline.operators import changes

    # Each candidate blocks the next, in turn by its reference and its correlation id.
    rows = [(i, "o", f"k{(i + 1) // 2}", f"c{i // 2}") for i in range(10_000)]
    kinds = "candidate bigint, owner string, id string, correlation_id string"
    empty = spark.createDataFrame([], kinds)
    for most, length in ((changes.SERIAL_ROWS, 10_000), (2, 9)):
        monkeypatch.setattr(changes, "SERIAL_ROWS", most)
        decided = changes.insert_decisions(empty, spark.createDataFrame(rows[:length], kinds), []).collect()
        assert sorted(map(tuple, decided)) == [(i, i % 2 == 0) for i in range(length)]


def test_insert_appends_accepted_rows(spark):
    from datetime import datetime

    from ledgerline import schemas
    from ledgerline.operators import changes

    t = datetime(2024, 1, 30, 10, 0, 0)
    summary = ("sdes/o/c.zip", 1, "aGFzaA==", t)
    ledger = spark.createDataFrame([("K1", "o", "u", "Submitted", summary, None, None, "c0", t, t, None)], schemas.LEDGER)
    rows = spark.createDataFrame(
        [
            ("a", "K1", "o", "u", "Submitted", summary, None, None, "c1", t, t, None, t),
            ("b", "K1", "p", "u", "Submitted", summary, None, None, "c2", t, t, None, t),
            ("c", "K2", "o", "u", "Submitted", summary, None, None, "c0", t, t, None, t),
        ],
        "candidate string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.LEDGER.fields) + ", received_at timestamp",
    )
    nxt, decisions = changes.insert_unique(ledger, rows, ["received_at"])
    got = {r["candidate"]: r["accepted"] for r in decisions.collect()}
    assert got == {"a": False, "b": True, "c": False}
    assert nxt.count() == 2
    assert nxt.where("correlation_id = 'c2'").first()["last_updated"] == settings.DEFAULT_AS_OF.replace(tzinfo=None)
