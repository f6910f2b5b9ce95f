"""Explicit schemas of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

OBJECT_SUMMARY = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("content_md5", T.StringType()),
        T.StructField("last_modified", T.TimestampType()),
    ]
)

LEDGER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("callback_url", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("object_summary", OBJECT_SUMMARY),
        T.StructField("failure_type", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("created", T.TimestampType()),
        T.StructField("last_updated", T.TimestampType()),
        T.StructField("locked_at", T.TimestampType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER.fields]

REQUEST_FIELDS = [
    "submission_reference",
    "callback_url",
    "store",
    "source",
    "time_of_receipt",
    "form_id",
    "customer_id",
    "submission_mark",
    "cas_key",
    "classification_type",
    "business_area",
]

REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    + [T.StructField(name, T.StringType()) for name in REQUEST_FIELDS]
)
REQUEST_COLUMNS = [f.name for f in REQUESTS.fields]

REQUEST_PARTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("part", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

ATTACHMENT = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

NOTIFICATION_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

NOTIFICATIONS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("notification", T.StringType()),
        T.StructField("filename", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
    ]
)

SEND_OUTCOMES = T.StructType(
    [
        T.StructField("correlation_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_status", T.StringType()),
        T.StructField("attempted_at", T.TimestampType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

RETRY_REQUESTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("user", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

IDENTIFIERS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
    ]
)

ACTIVITY_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("response_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("user", T.StringType()),
    ]
)

TABLES = {
    "ledger": LEDGER,
    "requests": REQUESTS,
    "request_parts": REQUEST_PARTS,
    "notification_feed": NOTIFICATION_FEED,
    "send_outcomes": SEND_OUTCOMES,
    "retry_requests": RETRY_REQUESTS,
    "identifiers": IDENTIFIERS,
    "activity_log": ACTIVITY_LOG,
}
