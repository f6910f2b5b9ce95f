"""Checking submission requests: fields, form and attachments.

Each check adds errors to a request without failing the job; a request is
accepted when it has none. Field checks are Column expressions; the form and
attachment checks work on per-part summaries (sizes, names, types, page
counts) so file bytes are never shuffled for validation.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import settings
from ledgerline.functions import pdf, text, times, urls

FORM_REQUIRED = "form: " + settings.MSG_REQUIRED
FORM_INVALID = "form: " + settings.ERR_PDF_INVALID


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per delivery id: a repeated delivery is an identical copy."""
    return requests.dropDuplicates(["request_id"])


def _required(key: str) -> Column:
    return F.lit(f"{key}: {settings.MSG_REQUIRED}")


def _text_errors(col: Column, key: str, limit: int, optional: bool) -> list[Column]:
    """Errors of a text field: blank, then too long (both may apply)."""
    present = ~text.absent(col) if optional else col.isNotNull()
    blank = F.when(present & text.is_blank(col), _required(key))
    too_long = F.when(present & (text.utf16_length(col) > F.lit(limit)), F.lit(f"{key}: " + settings.MSG_MAX_LENGTH.format(n=limit)))
    missing = [] if optional else [F.when(col.isNull(), _required(key))]
    return [*missing, blank, too_long]


def field_errors(requests: DataFrame) -> Column:
    """All field errors of a request, in field order, as ``<key>: <message>``."""
    c = F.col
    ref = c("submission_reference")
    url = c("callback_url")
    store = c("store")
    receipt = c("time_of_receipt")
    checks: list[Column] = [
        F.when(~text.absent(ref) & ~ref.rlike(r"\A[0-9A-Z]{12}\z"), F.lit("submissionReference: " + settings.ERR_REFERENCE)),
        F.when(url.isNull(), _required("callbackUrl"))
        .when(~urls.url_parses(url), F.lit("callbackUrl: " + settings.ERR_URL))
        .when(
            ~urls.host_allowed(url, settings.CALLBACK_HOST_SUFFIX, settings.ALLOW_LOCALHOST_CALLBACKS),
            F.lit("callbackUrl: " + settings.ERR_URL_HOST),
        ),
        F.when(~text.absent(store) & ~store.isin("true", "false"), F.lit("metadata.store: " + settings.MSG_BOOLEAN)),
    ]
    checks += _text_errors(c("source"), "metadata.source", settings.MAX_LENGTHS["source"], optional=False)
    checks += [
        F.when(receipt.isNull(), _required("metadata.timeOfReceipt")).when(
            times.receipt_time(receipt).isNull(), F.lit("metadata.timeOfReceipt: " + settings.ERR_TIME_OF_RECEIPT)
        )
    ]
    checks += _text_errors(c("form_id"), "metadata.formId", settings.MAX_LENGTHS["formId"], optional=False)
    checks += _text_errors(c("customer_id"), "metadata.customerId", settings.MAX_LENGTHS["customerId"], optional=False)
    checks += _text_errors(c("submission_mark"), "metadata.submissionMark", settings.MAX_LENGTHS["submissionMark"], optional=True)
    checks += _text_errors(c("cas_key"), "metadata.casKey", settings.MAX_LENGTHS["casKey"], optional=True)
    checks += _text_errors(c("classification_type"), "metadata.classificationType", settings.MAX_LENGTHS["classificationType"], optional=False)
    checks += _text_errors(c("business_area"), "metadata.businessArea", settings.MAX_LENGTHS["businessArea"], optional=False)
    return F.array_compact(F.array(*checks))


def storable_owner() -> Column:
    """Packages are stored in a folder named after the owner, so the name must not lead out of it."""
    return ~F.col("owner").rlike(r"[/\\]|\A\.\.?\z")


def validate_fields(requests: DataFrame) -> DataFrame:
    """Per distinct request: every bad field, empty when valid."""
    return distinct_requests(requests).select("request_id", field_errors(requests).alias("errors"))


def typed_fields(requests: DataFrame) -> DataFrame:
    """The typed store flag (true when absent) and time of receipt."""
    return requests.select(
        "*",
        F.when(text.absent(F.col("store")), F.lit(True)).otherwise(F.col("store") == F.lit("true")).alias("store_flag"),
        times.receipt_time(F.col("time_of_receipt")).alias("receipt"),
    )


def page_reader_udf(reader: Callable[[bytes], int | None]) -> Callable[[Column], Column]:
    """Wrap a per-file page counter (bytes -> pages, None when unreadable) as a pandas UDF.

    Lets a full PDF library replace the built-in structural check; it runs on
    the executors in Arrow batches.
    """

    @F.pandas_udf(T.LongType())
    def pages(contents: pd.Series) -> pd.Series:
        return contents.map(lambda b: None if b is None else reader(bytes(b))).astype("Int64")

    return pages


def part_summaries(parts: DataFrame, page_reader: Callable[[Column], Column] | None = None) -> DataFrame:
    """Per part: everything validation needs, computed where the bytes are read.

    Pages come from the built-in check unless ``page_reader`` (a Column
    function, such as :func:`page_reader_udf` of a PDF library) is given.
    """
    count_pages = page_reader or pdf.page_count
    return parts.select(
        "request_id",
        "position",
        "part",
        "name",
        "content_type",
        F.octet_length("content").cast("bigint").alias("size"),
        count_pages(F.when(F.col("part") == F.lit("form"), F.col("content"))).alias("page_count"),
    )


def form_results(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Per distinct request: the form error and page count.

    The form is the ``form`` part with the lowest position. Without one the
    error is ``form: This field is required``; an unreadable one gives
    ``form: error.pdf.invalid``.
    """
    forms = (
        summaries.where(F.col("part") == F.lit("form"))
        .groupBy("request_id")
        .agg(F.min_by(F.struct("page_count", "name", "size"), F.col("position")).alias("_form"))
    )
    joined = distinct_requests(requests).select("request_id").join(forms, "request_id", "left")
    return joined.select(
        "request_id",
        F.when(F.col("_form").isNull(), F.lit(FORM_REQUIRED))
        .when(F.col("_form.page_count").isNull(), F.lit(FORM_INVALID))
        .alias("error"),
        F.col("_form.page_count").alias("page_count"),
    )


def screen_forms(requests: DataFrame, parts: DataFrame, page_reader: Callable[[Column], Column] | None = None) -> DataFrame:
    return form_results(requests, part_summaries(parts, page_reader))


def attachment_facts(summaries: DataFrame) -> DataFrame:
    """Per request with attachments: count, distinct names and the first bad file.

    All three are aggregates with a map-side partial step (the distinct
    count expands on name), so a request with an enormous number of parts is
    still combined task by task and never gathered into one list.
    """
    too_big = F.col("size") > F.lit(settings.MAX_ATTACHMENT_BYTES)
    bad_type = ~F.coalesce(F.col("content_type").isin(*settings.ACCEPTED_ATTACHMENT_TYPES), F.lit(False))
    bad = F.struct(F.col("name"), too_big.alias("too_big"))
    return (
        summaries.where(F.col("part") == F.lit("attachment"))
        .groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("attachments"),
            F.count_distinct("name").alias("names"),
            F.min_by(F.when(too_big | bad_type, bad), F.when(too_big | bad_type, F.col("position"))).alias("first_bad"),
        )
    )


def attachment_error(count: Column, names: Column, first_bad: Column) -> Column:
    """The first problem: count, duplicate names, then each file (size before type)."""
    file_error = F.concat(
        F.lit("attachments/"),
        first_bad["name"],
        F.lit(": "),
        F.when(first_bad["too_big"], F.lit(settings.ERR_FILE_SIZE)).otherwise(F.lit(settings.ERR_MIME_TYPE)),
    )
    return (
        F.when(count.isNull(), F.lit(None))
        .when(count > F.lit(settings.MAX_ATTACHMENTS), F.lit("attachments: " + settings.ERR_MAX_ATTACHMENTS))
        .when(names < count, F.lit("attachments: " + settings.ERR_DUPLICATE_NAMES))
        .when(first_bad.isNotNull(), file_error)
    )


def attachment_results(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    facts = attachment_facts(summaries)
    joined = distinct_requests(requests).select("request_id").join(facts, "request_id", "left")
    return joined.select(
        "request_id",
        attachment_error(F.col("attachments"), F.col("names"), F.col("first_bad")).alias("error"),
        F.coalesce(F.col("attachments"), F.lit(0)).alias("attachment_count"),
    )


def validate_attachments(requests: DataFrame, parts: DataFrame) -> DataFrame:
    return attachment_results(requests, part_summaries(parts)).select("request_id", "error")


def admit_requests(requests: DataFrame, parts: DataFrame) -> DataFrame:
    """Per distinct request: accepted, all errors, and typed fields when accepted.

    Errors are the field errors, then the form error, then the attachment
    error. Summaries of the parts are computed once and feed both the form
    and attachment checks; each result is one row per request, so the joins
    are on a unique key.
    """
    summaries = part_summaries(parts)
    reqs = typed_fields(distinct_requests(requests))
    base = reqs.select(
        "request_id", "owner", "received_at", "store_flag", "receipt", field_errors(reqs).alias("field_errors")
    )
    forms = form_results(requests, summaries).withColumnRenamed("error", "form_error")
    attach = attachment_results(requests, summaries).withColumnRenamed("error", "attachment_error")
    joined = base.join(forms, "request_id").join(attach, "request_id")
    errors = F.concat(F.col("field_errors"), F.array_compact(F.array(F.col("form_error"), F.col("attachment_error"))))
    accepted = F.size(errors) == F.lit(0)
    return joined.select(
        "request_id",
        "owner",
        accepted.alias("accepted"),
        errors.alias("errors"),
        F.when(accepted, F.col("store_flag")).alias("store"),
        F.when(accepted, F.col("receipt")).alias("time_of_receipt"),
        F.when(accepted, F.col("page_count")).alias("page_count"),
        "received_at",
        "attachment_count",
    )


def rejection_rows(admitted: DataFrame) -> DataFrame:
    """Rejected requests, one row per error."""
    return admitted.where(~F.col("accepted")).select("request_id", "owner", F.posexplode("errors").alias("position", "error"))


def error_key(error: Column) -> Column:
    """The text before the first ': ', with every ``attachments/...`` key folded."""
    key = F.substring_index(error, ": ", 1)
    return F.when(key.startswith("attachments/"), F.lit("attachments")).otherwise(key)


def intake_rejection_report(admitted: DataFrame) -> DataFrame:
    """Per owner and error key: how many requests had at least one such error."""
    return (
        rejection_rows(admitted)
        .select("owner", "request_id", error_key(F.col("error")).alias("error_key"))
        .groupBy("owner", "error_key")
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def intake_daily_summary(admitted: DataFrame) -> DataFrame:
    """Per owner and UTC day of arrival: requests received, accepted, rejected."""
    return admitted.groupBy("owner", F.to_date("received_at").alias("date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("accepted"), F.lit(1))).alias("accepted"),
        F.count(F.when(~F.col("accepted"), F.lit(1))).alias("rejected"),
    )
