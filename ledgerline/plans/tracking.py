"""Tracking jobs: notifications, timeouts, retries and outbound sends.

Jobs that change the ledger return the next ledger. When ``out_dir`` is
given they also write their side outputs (quarantine, audit events, deferred
notifications, misses, outboxes) under it; the ledger itself is always
written by the caller to a new path, never over the one being read.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators import lifecycle, messages
from ledgerline.plans.common import AS_OF_SQL, scanned_ledger, with_ledger
from ledgerline.sources import notifications as feed
from ledgerline.session import cut
from ledgerline.sources.batches import read_batches, write_batch
from ledgerline.sources.tables import read_table


def _batch_name(as_of: datetime) -> str:
    return f"{as_of:%Y%m%dT%H%M%S}"


def _write(df: DataFrame, out_dir: str | None, name: str, as_of: datetime = settings.DEFAULT_AS_OF) -> None:
    """Store a side output as the batch of the run's moment, so that a rerun replaces its own rows."""
    if out_dir:
        write_batch(df, f"{out_dir.rstrip('/')}/{name}", _batch_name(as_of))


def _classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.classify_feed(read_table(spark, tables_dir, "notification_feed"))


def ingest_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed notifications; rejects go to ``<out_dir>/notification_quarantine``."""
    classified = _classified(spark, tables_dir)
    _write(feed.rejected_notifications(classified), out_dir, "notification_quarantine")
    return feed.valid_notifications(classified)


# The feed checks in SQL: trimmed body is one JSON object with string fields
# notification, filename and correlationID, a known kind, and an optional
# string (or null) failureReason.
_FEED_SQL = """
WITH f AS (
  SELECT seq, received_at, body, trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM notification_feed
), p AS (
  SELECT *, CASE WHEN t LIKE '{%}' AND json_valid(t) AND json_type(t) = 'OBJECT' THEN t END AS j FROM f
), c AS (
  SELECT seq, received_at, body,
         json_extract_string(j, '$.notification') AS notification,
         json_extract_string(j, '$.filename') AS filename,
         json_extract_string(j, '$.correlationID') AS correlation_id,
         CASE WHEN json_type(j, '$.failureReason') = 'VARCHAR' THEN json_extract_string(j, '$.failureReason') END AS failure_reason,
         CASE
           WHEN j IS NULL THEN 'malformed_json'
           WHEN coalesce(json_type(j, '$.notification'), '') <> 'VARCHAR'
             OR coalesce(json_type(j, '$.filename'), '') <> 'VARCHAR'
             OR coalesce(json_type(j, '$.correlationID'), '') <> 'VARCHAR'
             OR coalesce(json_type(j, '$.failureReason'), 'NULL') NOT IN ('VARCHAR', 'NULL') THEN 'missing_field'
           WHEN json_extract_string(j, '$.notification') NOT IN ('FileReady', 'FileReceived', 'FileProcessed', 'FileProcessingFailure') THEN 'unknown_kind'
         END AS reason
  FROM p
)
"""

INGEST_NOTIFICATIONS_SQL = _FEED_SQL + """
SELECT seq, received_at, notification, filename, correlation_id, failure_reason FROM c WHERE reason IS NULL
"""


def notification_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.rejected_notifications(_classified(spark, tables_dir))


NOTIFICATION_REJECTS_SQL = _FEED_SQL + "SELECT seq, received_at, body, reason FROM c WHERE reason IS NOT NULL"


def match_notifications(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    valid = feed.valid_notifications(_classified(spark, tables_dir))
    return lifecycle.match_notifications(valid, scanned_ledger(spark, tables_dir), as_of).select(
        "seq", "correlation_id", "notification", "label"
    )


_LABEL_SQL = f"""
CASE WHEN l.correlation_id IS NULL THEN 'not_found'
     WHEN l.locked_at IS NOT NULL AND l.locked_at > {AS_OF_SQL} - INTERVAL 30 SECOND THEN 'deferred'
     WHEN c.notification IN ('FileReady', 'FileReceived') THEN 'informational'
     ELSE 'applied' END
"""

MATCH_NOTIFICATIONS_SQL = (
    _FEED_SQL.replace("WITH f AS", "WITH l AS (SELECT * FROM ledger WHERE status IN ('Submitted', 'Forwarded', 'Processed', 'Failed', 'Completed') AND (failure_type IS NULL OR failure_type IN ('sdes', 'timeout'))), f AS")
    + f"SELECT c.seq, c.correlation_id, c.notification, {_LABEL_SQL} AS label FROM c LEFT JOIN l USING (correlation_id) WHERE c.reason IS NULL"
)


def _not_settled(spark: SparkSession, notifications: DataFrame, out_dir: str, as_of: datetime) -> DataFrame:
    """What is new in the feed since the run before, and what that run held back."""
    runs = read_batches(spark, f"{out_dir}/notification_progress", "last_seq bigint, batch string").where(F.col("batch") < _batch_name(as_of))
    last_run, last_seq = runs.agg(F.max("batch"), F.max("last_seq")).first()
    if last_run is None:
        return notifications
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in notifications.schema)
    held = read_batches(spark, f"{out_dir}/deferred_notifications", f"{columns}, batch string").where(F.col("batch") == last_run)
    fresh = notifications.where(F.col("seq") > last_seq) if last_seq is not None else notifications
    return fresh.unionByName(held.drop("batch"))


def process_notifications(
    spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """The next ledger after applying the feed's outcome notifications.

    Side outputs under ``out_dir``: the quarantine of bad feed rows, one audit
    event per informational or applied notification, the deferred
    notifications, and the not-found ones.

    Runs that share an ``out_dir`` continue each other: a run takes what has
    joined the feed since the one before, by sequence number, and the
    notifications that a lock held back there, so each is applied once. A run
    repeated with the same ``as_of`` finds what it found the first time.
    """
    ledger = scanned_ledger(spark, tables_dir)
    classified = _classified(spark, tables_dir)
    valid = feed.valid_notifications(classified)
    if out_dir:
        valid = cut(_not_settled(spark, valid, out_dir, as_of))
    labelled = lifecycle.match_notifications(valid, ledger, as_of)
    if out_dir:
        _write(feed.rejected_notifications(classified), out_dir, "notification_quarantine", as_of)
        _write(lifecycle.notification_audit_events(labelled), out_dir, "audit_notifications", as_of)
        _write(labelled.where(F.col("label") == F.lit(lifecycle.DEFERRED)), out_dir, "deferred_notifications", as_of)
        _write(labelled.where(F.col("label") == F.lit(lifecycle.NOT_FOUND)), out_dir, "unmatched_notifications", as_of)
        _write(read_table(spark, tables_dir, "notification_feed").agg(F.max("seq").alias("last_seq")), out_dir, "notification_progress", as_of)
    return lifecycle.apply_notifications(ledger, labelled, as_of)


PROCESS_NOTIFICATIONS_SQL = (
    _FEED_SQL.replace("WITH f AS", "WITH l AS (SELECT * FROM ledger WHERE status IN ('Submitted', 'Forwarded', 'Processed', 'Failed', 'Completed') AND (failure_type IS NULL OR failure_type IN ('sdes', 'timeout'))), f AS")
    + f"""
, lab AS (
  SELECT c.*, {_LABEL_SQL} AS label FROM c LEFT JOIN l USING (correlation_id) WHERE c.reason IS NULL
), w0 AS (
  SELECT correlation_id, arg_max(struct_pack(n := notification, r := failure_reason), seq) AS win
  FROM lab WHERE label = 'applied' GROUP BY correlation_id
), w AS (SELECT correlation_id, win.n AS n, win.r AS r FROM w0
)
SELECT l.id, l.owner, l.callback_url,
       CASE WHEN w.n IS NULL THEN l.status WHEN w.n = 'FileProcessed' THEN 'Processed' ELSE 'Failed' END AS status,
       l.object_summary,
       CASE WHEN w.n IS NULL THEN l.failure_type WHEN w.n = 'FileProcessed' THEN NULL ELSE 'sdes' END AS failure_type,
       CASE WHEN w.n IS NULL THEN l.failure_reason ELSE w.r END AS failure_reason,
       l.correlation_id, l.created,
       CASE WHEN w.n IS NULL THEN l.last_updated ELSE {AS_OF_SQL} END AS last_updated,
       l.locked_at
FROM l LEFT JOIN w USING (correlation_id)
"""
)


def notification_match_summary(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    return lifecycle.notification_match_summary(_classified(spark, tables_dir), scanned_ledger(spark, tables_dir), as_of)


NOTIFICATION_MATCH_SUMMARY_SQL = (
    _FEED_SQL.replace("WITH f AS", "WITH l AS (SELECT * FROM ledger WHERE status IN ('Submitted', 'Forwarded', 'Processed', 'Failed', 'Completed') AND (failure_type IS NULL OR failure_type IN ('sdes', 'timeout'))), f AS")
    + f"""
SELECT CAST(c.received_at AT TIME ZONE 'UTC' AS DATE) AS date,
       CASE WHEN c.reason IS NOT NULL THEN 'rejected' ELSE {_LABEL_SQL} END AS label,
       count(*) AS notifications
FROM c LEFT JOIN l ON c.reason IS NULL AND l.correlation_id = c.correlation_id
GROUP BY 1, 2
"""
)


def repeated_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = feed.valid_notifications(_classified(spark, tables_dir))
    return lifecycle.repeated_notifications(valid).select(
        "correlation_id", "notification", "filename", "failure_reason", "copies", "first_seq", "last_seq"
    )


REPEATED_NOTIFICATIONS_SQL = _FEED_SQL + """
SELECT correlation_id, notification, filename, failure_reason, count(*) AS copies, min(seq) AS first_seq, max(seq) AS last_seq
FROM c WHERE reason IS NULL GROUP BY ALL HAVING count(*) > 1
"""


def reopened_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = feed.valid_notifications(_classified(spark, tables_dir))
    return lifecycle.reopened_items(scanned_ledger(spark, tables_dir), valid).select(
        "correlation_id", "owner", "id", "last_updated", "late_notifications", "first_late_seq"
    )


REOPENED_ITEMS_SQL = (
    _FEED_SQL.replace("WITH f AS", "WITH l AS (SELECT * FROM ledger WHERE status IN ('Submitted', 'Forwarded', 'Processed', 'Failed', 'Completed') AND (failure_type IS NULL OR failure_type IN ('sdes', 'timeout'))), f AS")
    + """
SELECT l.correlation_id, l.owner, l.id, l.last_updated, count(*) AS late_notifications, min(c.seq) AS first_late_seq
FROM l JOIN c USING (correlation_id)
WHERE c.reason IS NULL AND c.notification IN ('FileProcessed', 'FileProcessingFailure')
  AND l.status = 'Completed' AND c.received_at > l.last_updated
GROUP BY ALL
"""
)


def fail_timed_out(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The next ledger with stale Forwarded rows failed; the count goes to ``out_dir``."""
    nxt, count = lifecycle.fail_timed_out(scanned_ledger(spark, tables_dir), as_of)
    _write(count, out_dir, "timed_out_count", as_of)
    return nxt


FAIL_TIMED_OUT_SQL = with_ledger(
    f"""
SELECT id, owner, callback_url,
       CASE WHEN hit THEN 'Failed' ELSE status END AS status, object_summary,
       CASE WHEN hit THEN 'timeout' ELSE failure_type END AS failure_type,
       CASE WHEN hit THEN 'Did not receive a callback from SDES within PT24H' ELSE failure_reason END AS failure_reason,
       correlation_id, created,
       CASE WHEN hit THEN {AS_OF_SQL} ELSE last_updated END AS last_updated, locked_at
FROM (SELECT *, status = 'Forwarded' AND last_updated <= {AS_OF_SQL} - INTERVAL 24 HOUR AS hit FROM l)
"""
)


def retry_items(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The next ledger after operators' retries; audit events and misses go to ``out_dir``."""
    nxt, audit, misses = lifecycle.retry_items(scanned_ledger(spark, tables_dir), read_table(spark, tables_dir, "retry_requests"), as_of)
    _write(audit, out_dir, "audit_retries", as_of)
    _write(misses, out_dir, "retry_misses", as_of)
    return nxt


RETRY_ITEMS_SQL = with_ledger(
    f"""
, r AS (SELECT DISTINCT owner, id, true AS hit FROM retry_requests)
SELECT l.id, l.owner, l.callback_url,
       CASE WHEN r.hit THEN 'Submitted' ELSE l.status END AS status, l.object_summary,
       CASE WHEN r.hit THEN NULL ELSE l.failure_type END AS failure_type,
       CASE WHEN r.hit THEN NULL ELSE l.failure_reason END AS failure_reason,
       l.correlation_id, l.created,
       CASE WHEN r.hit THEN {AS_OF_SQL} ELSE l.last_updated END AS last_updated, l.locked_at
FROM l LEFT JOIN r USING (owner, id)
"""
)


def retry_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lifecycle.retry_misses(read_table(spark, tables_dir, "retry_requests"), scanned_ledger(spark, tables_dir)).select(
        "seq", "owner", "id", "user", "received_at"
    )


RETRY_MISSES_SQL = with_ledger("SELECT r.* FROM retry_requests r ANTI JOIN l USING (owner, id)")


def retry_timeouts(
    spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF, owner: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Per-owner retry counts; the next ledger and audit events go to ``out_dir``."""
    nxt, counts, audit = lifecycle.retry_timeouts(scanned_ledger(spark, tables_dir), as_of, owner)
    _write(nxt, out_dir, "ledger", as_of)
    _write(audit, out_dir, "audit_retries", as_of)
    return counts


RETRY_TIMEOUTS_SQL = with_ledger(
    "SELECT owner, count(*) FILTER (WHERE status = 'Completed' AND failure_type = 'timeout') AS items_retried FROM l GROUP BY owner"
)


def file_ready_outbox(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    return messages.file_ready_outbox(scanned_ledger(spark, tables_dir), as_of)


FILE_READY_OUTBOX_SQL = with_ledger(
    f"""
SELECT correlation_id, 'information-type' AS information_type, 'document-intake' AS recipient_or_sender,
       correlation_id || '.zip' AS name, '' || object_summary.location AS location,
       'md5' AS checksum_algorithm, lower(hex(from_base64(object_summary.content_md5))) AS checksum_value,
       object_summary.content_length AS size, []::VARCHAR[] AS properties
FROM l WHERE status = 'Submitted' AND (locked_at IS NULL OR locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND)
"""
)


def _sent(outbox: DataFrame, channel: str, send: messages.Send, as_of: datetime, out_dir: str | None) -> DataFrame:
    """Deliver an outbox once, store one outcome per message, and return the outcomes."""
    outcomes = cut(messages.deliver(outbox, channel, send, as_of))
    _write(outcomes, out_dir, "outcomes", as_of)
    return outcomes


def forward_submissions(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = settings.DEFAULT_AS_OF,
    out_dir: str | None = None,
    send: messages.Send | None = None,
) -> DataFrame:
    """The next ledger after the exchange's answers to file-ready messages.

    With ``send``, every due row's message is delivered now and its outcome
    recorded (``<out_dir>/outcomes``) and applied; without it, the answers
    are the send log's latest file_ready attempt per row. The messages go to
    ``<out_dir>/file_ready_outbox`` as JSON.
    """
    ledger = scanned_ledger(spark, tables_dir)
    outbox = messages.file_ready_outbox(ledger, as_of)
    if out_dir:
        _write(messages.file_ready_json(outbox), out_dir, "file_ready_outbox", as_of)
    if send is not None:
        answers = _sent(messages.file_ready_json(outbox), settings.CHANNEL_FILE_READY, send, as_of, out_dir)
    else:
        answers = read_table(spark, tables_dir, "send_outcomes")
    return lifecycle.apply_forward_outcomes(ledger, answers, as_of)


_ANSWER_SQL = """
, a AS (
  SELECT correlation_id, sent_status,
         arg_max(struct_pack(at := attempted_at, ok := ok), struct_pack(at := attempted_at, ok := ok)).at AS ans_at,
         arg_max(struct_pack(at := attempted_at, ok := ok), struct_pack(at := attempted_at, ok := ok)).ok AS won
  FROM (SELECT *, coalesce((channel = 'file_ready' AND response_code = 204) OR (channel = 'callback' AND response_code = 200), false) AS ok
        FROM send_outcomes WHERE channel = '{channel}')
  GROUP BY ALL
)
"""

FORWARD_SUBMISSIONS_SQL = with_ledger(
    _ANSWER_SQL.format(channel="file_ready")
    + f"""
, j AS (
  SELECT l.*, a.won, a.ans_at, a.ans_at IS NOT NULL AND l.status = 'Submitted'
         AND (l.locked_at IS NULL OR l.locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND) AS due
  FROM l LEFT JOIN a ON a.correlation_id = l.correlation_id AND a.sent_status = 'Submitted'
)
SELECT id, owner, callback_url, CASE WHEN due AND won THEN 'Forwarded' ELSE status END AS status, object_summary,
       failure_type, failure_reason, correlation_id, created,
       CASE WHEN due AND won THEN {AS_OF_SQL} ELSE last_updated END AS last_updated,
       CASE WHEN due AND won THEN NULL WHEN due THEN ans_at ELSE locked_at END AS locked_at
FROM j
"""
)


def notify_owners(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = settings.DEFAULT_AS_OF,
    out_dir: str | None = None,
    send: messages.Send | None = None,
) -> DataFrame:
    """The next ledger after owners' answers to callbacks.

    With ``send``, every due row's callback is delivered now and its outcome
    recorded and applied; without it, the send log supplies the answers.
    The callback messages go to ``<out_dir>/callback_outbox``, and one
    latency sample per accepted callback to ``<out_dir>/latency_samples``.
    """
    from ledgerline.operators.reports import latency_samples

    ledger = scanned_ledger(spark, tables_dir)
    outbox = messages.callback_outbox(ledger, as_of)
    if out_dir:
        _write(outbox, out_dir, "callback_outbox", as_of)
    if send is not None:
        outcomes = _sent(outbox, settings.CHANNEL_CALLBACK, send, as_of, out_dir)
    else:
        outcomes = read_table(spark, tables_dir, "send_outcomes")
    if out_dir:
        # Only rows that this run completes: the log also holds answers from before.
        after = lifecycle.apply_callback_outcomes(ledger, outcomes, as_of).where(F.col("status") == settings.COMPLETED)
        completed = ledger.where(F.col("status") != settings.COMPLETED).join(after.select("correlation_id"), "correlation_id", "left_semi")
        samples = latency_samples(outcomes, completed).groupBy("owner", "correlation_id").agg(F.max("attempted_at").alias("attempted_at"), F.max("latency_ms").alias("latency_ms"))
        _write(samples, out_dir, "latency_samples", as_of)
    return lifecycle.apply_callback_outcomes(ledger, outcomes, as_of)


NOTIFY_OWNERS_SQL = with_ledger(
    _ANSWER_SQL.format(channel="callback")
    + f"""
, j AS (
  SELECT l.*, a.won, a.ans_at, a.ans_at IS NOT NULL AND l.status IN ('Processed', 'Failed')
         AND (l.locked_at IS NULL OR l.locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND) AS due
  FROM l LEFT JOIN a ON a.correlation_id = l.correlation_id AND a.sent_status = l.status
)
SELECT id, owner, callback_url, CASE WHEN due AND won THEN 'Completed' ELSE status END AS status, object_summary,
       failure_type, failure_reason, correlation_id, created,
       CASE WHEN due AND won THEN {AS_OF_SQL} ELSE last_updated END AS last_updated,
       CASE WHEN due AND won THEN NULL WHEN due THEN ans_at ELSE locked_at END AS locked_at
FROM j
"""
)


def callback_outbox(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """The callback each owner receives for its due Processed and Failed rows."""
    return messages.callback_outbox(scanned_ledger(spark, tables_dir), as_of)



def audit_notifications(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """One audit event per informational or applied notification, repeats included."""
    ledger = scanned_ledger(spark, tables_dir)
    labelled = lifecycle.match_notifications(feed.valid_notifications(_classified(spark, tables_dir)), ledger, as_of)
    return lifecycle.notification_audit_events(labelled)


AUDIT_NOTIFICATIONS_SQL = (
    _FEED_SQL.replace("WITH f AS", "WITH l AS (SELECT * FROM ledger WHERE status IN ('Submitted', 'Forwarded', 'Processed', 'Failed', 'Completed') AND (failure_type IS NULL OR failure_type IN ('sdes', 'timeout'))), f AS")
    + f"""
SELECT 'SdesCallback' AS event, c.seq, l.id, l.owner, c.correlation_id, c.notification AS status, c.failure_reason
FROM c JOIN l USING (correlation_id)
WHERE c.reason IS NULL AND {_LABEL_SQL} IN ('informational', 'applied')
"""
)


def audit_retries(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """One retry audit event per retry request that names a ledger row."""
    _, audit, _ = lifecycle.retry_items(scanned_ledger(spark, tables_dir), read_table(spark, tables_dir, "retry_requests"), as_of)
    return audit


AUDIT_RETRIES_SQL = with_ledger(
    """
SELECT 'RetrySubmission' AS event, r.seq, r.id, r.owner, l.correlation_id, r."user"
FROM retry_requests r JOIN l USING (owner, id)
"""
)
