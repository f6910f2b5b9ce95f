"""The exchange's notification feed: typing raw JSON bodies and setting bad ones aside.

Bodies are parsed once into Spark's VARIANT type, which keeps the JSON type of
every value. That lets the checks tell a string from a number or a null,
which a plain ``from_json`` into string fields cannot (it turns ``123`` into
``"123"``). All of it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
UNKNOWN_KIND = "unknown_kind"

_REQUIRED = (("notification", "notification"), ("filename", "filename"), ("correlationID", "correlation_id"))


def _field_type(field: str) -> Column:
    """The JSON type of a top-level field: STRING, VOID for null, NULL when absent."""
    return F.expr(f"schema_of_variant(variant_get(_doc, '$.{field}'))")


def _field_string(field: str) -> Column:
    return F.expr(f"try_variant_get(_doc, '$.{field}', 'string')")


def classify_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with its typed fields and a reject reason (null when valid).

    A body is valid when, ignoring surrounding white space, it is one JSON
    object whose ``notification``, ``filename`` and ``correlationID`` are
    strings, whose kind is one of the four known spellings, and whose
    optional ``failureReason`` is absent, null or a string.
    """
    body = F.regexp_replace(F.col("body"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    # The parser stops after the first value and ignores what follows. So the
    # body goes into a list with a mark behind it that no body can hold: the
    # hash of the body. Only a single value leaves the mark and one list entry.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64("_trimmed")
    framed = F.try_parse_json(F.concat(F.lit('{"doc":['), F.col("_trimmed"), F.lit('],"end":'), mark.cast("string"), F.lit("}")))
    trimmed = feed.select("seq", "received_at", "body", body.alias("_trimmed"))
    framed_rows = trimmed.select("seq", "received_at", "body", mark.alias("_mark"), F.when(F.col("_trimmed").startswith("{") & F.col("_trimmed").endswith("}"), framed).alias("_framed"))
    whole = F.expr("try_variant_get(_framed, '$.end', 'bigint') = _mark AND variant_get(_framed, '$.doc[1]', 'variant') IS NULL")
    parsed = framed_rows.select("seq", "received_at", "body", F.when(whole, F.expr("variant_get(_framed, '$.doc[0]', 'variant')")).alias("_doc"))
    is_object = F.coalesce(F.expr("schema_of_variant(_doc)").startswith("OBJECT"), F.lit(False))
    strings_ok = F.lit(True)
    for field, _ in _REQUIRED:
        strings_ok = strings_ok & F.coalesce(_field_type(field) == F.lit("STRING"), F.lit(False))
    reason_type = _field_type("failureReason")
    reason_ok = reason_type.isNull() | reason_type.isin("STRING", "VOID")
    kind_ok = _field_string("notification").isin(*settings.NOTIFICATION_KINDS)
    reason = (
        F.when(~is_object, F.lit(MALFORMED_JSON))
        .when(~(strings_ok & reason_ok), F.lit(MISSING_FIELD))
        .when(~kind_ok, F.lit(UNKNOWN_KIND))
    )
    info = F.struct(
        F.when(is_object, _field_string("notification")).alias("notification"),
        F.when(is_object, _field_string("filename")).alias("filename"),
        F.when(is_object, _field_string("correlationID")).alias("correlation_id"),
        F.when(is_object & (reason_type == F.lit("STRING")), _field_string("failureReason")).alias("failure_reason"),
        reason.alias("reason"),
    )
    # The fields come out of a generator: a filter on them cannot be pushed
    # below it, so the body is parsed once per row instead of once for every
    # reference in a pushed-down predicate.
    return parsed.select("seq", "received_at", "body", F.inline(F.array(info)))


def valid_notifications(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(
        "seq", "received_at", "notification", "filename", "correlation_id", "failure_reason"
    )


def rejected_notifications(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("seq", "received_at", "body", "reason")


def ingest_notifications(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the raw feed into typed notifications and rejects with a reason."""
    classified = classify_feed(feed)
    return valid_notifications(classified), rejected_notifications(classified)


def read_feed_files(spark, path: str) -> DataFrame:
    """Raw notification bodies that arrive as one file each, as a feed table.

    Each file holds one body, pretty-printed or not, so files are read whole.
    ``received_at`` is the file's modification time, and ``seq`` numbers the
    files 1, 2, 3, ... by (modification time, path) with exact distributed
    row numbers, so later arrivals get larger numbers.
    """
    from ledgerline.functions.ordering import row_numbers

    files = spark.read.text(path, wholetext=True).select(
        F.col("value").alias("body"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_path").alias("_path"),
    )
    return row_numbers(files, ["received_at", "_path"], name="seq").select("seq", "received_at", "body")
