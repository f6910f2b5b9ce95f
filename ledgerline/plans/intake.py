"""Intake jobs: validate, identify, package, store, audit and record requests.

The whole intake runs as one plan per batch: validation works on per-part
summaries, file bytes are gathered only for accepted requests, and the key
checks against the ledger are anti joins. With an output folder the job
also stores packages, appends ledger rows, writes audit events and a
quarantine, and remembers which deliveries it has handled so that a rerun of
the same batch adds nothing.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import archives, digests, identifiers
from ledgerline.functions.text import absent
from ledgerline.operators import packaging, validation
from ledgerline.schemas import LEDGER_COLUMNS
from ledgerline.session import cut, new_run_dir
from ledgerline.sources.batches import other_batches, write_batch
from ledgerline.sources.tables import read_table

DUPLICATE_ERROR = "submissionReference: " + settings.ERR_DUPLICATE_KEY
OWNER_ERROR = "owner: " + settings.ERR_OWNER

# Package bytes can reach tens of megabytes per row. Arrow batches sent to
# Python are capped by bytes as well as rows, so a batch of large packages
# stays small while batches of ordinary rows keep their usual length.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = str(16 * 1024 * 1024)


def bound_arrow_batches(spark: SparkSession) -> None:
    spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def load_requests(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "requests"), read_table(spark, tables_dir, "request_parts")


def assemble_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, parts = load_requests(spark, tables_dir)
    return packaging.assemble_requests(requests, parts)


def validate_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_fields(read_table(spark, tables_dir, "requests"))


def validate_attachments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_attachments(*load_requests(spark, tables_dir))


# Attachment checks in SQL: count, then duplicate names, then the first file
# (in upload order) that is too large or of a type not accepted.
VALIDATE_ATTACHMENTS_SQL = """
WITH r AS (SELECT DISTINCT request_id FROM requests),
a AS (
  SELECT request_id,
         list(struct_pack(name := name, ct := content_type, size := octet_length(content)) ORDER BY position) AS atts
  FROM request_parts WHERE part = 'attachment' GROUP BY request_id
),
c AS (
  SELECT r.request_id, a.atts,
         list_filter(a.atts, lambda x: x.size > 5000000
                     OR NOT coalesce(x.ct IN ('application/pdf', 'image/jpeg', 'application/octet-stream'), false))[1] AS bad
  FROM r LEFT JOIN a USING (request_id)
)
SELECT request_id,
       CASE WHEN atts IS NULL THEN NULL
            WHEN len(atts) > 5 THEN 'attachments: error.maxNumber'
            WHEN len(list_distinct(list_transform(atts, lambda x: x.name))) < len(atts) THEN 'attachments: error.duplicate-names'
            WHEN bad IS NULL THEN NULL
            WHEN bad.size > 5000000 THEN 'attachments/' || bad.name || ': error.file-size'
            ELSE 'attachments/' || bad.name || ': error.mime-type' END AS error
FROM c
"""


def screen_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.screen_forms(*load_requests(spark, tables_dir))


def admit_requests(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted and rejected requests; with ``out_dir``, both are written.

    Accepted requests go to ``<out_dir>/accepted_requests`` with their typed
    fields, rejected ones to ``<out_dir>/rejected_requests``, one row per
    error.
    """
    requests, parts = load_requests(spark, tables_dir)
    admitted = validation.admit_requests(requests, parts)
    if out_dir:
        typed = validation.distinct_requests(requests).join(
            admitted.where("accepted").select("request_id", F.col("store").alias("store_flag"), "time_of_receipt", "page_count").withColumnRenamed("time_of_receipt", "receipt"),
            "request_id",
        )
        typed.write.mode("append").parquet(f"{out_dir}/accepted_requests")
        validation.rejection_rows(admitted).write.mode("append").parquet(f"{out_dir}/rejected_requests")
    return admitted.select("request_id", "owner", "accepted", "errors", "store", "time_of_receipt", "page_count")


def intake_rejection_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.intake_rejection_report(validation.admit_requests(*load_requests(spark, tables_dir)))


def intake_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.intake_daily_summary(validation.admit_requests(*load_requests(spark, tables_dir)))


def accepted_assembled(requests: DataFrame, parts: DataFrame, admitted: DataFrame) -> DataFrame:
    """Accepted requests with their files and typed fields; bytes join in here."""
    accepted = admitted.where("accepted").select(
        "request_id", F.col("store").alias("store_flag"), F.col("time_of_receipt").alias("receipt"), "page_count"
    )
    reqs = requests.join(accepted.select("request_id"), "request_id", "left_semi")
    prts = parts.join(accepted.select("request_id"), "request_id", "left_semi")
    return packaging.assemble_requests(reqs, prts).join(accepted, "request_id")


def admitted_once(requests: DataFrame, parts: DataFrame) -> DataFrame:
    """Admission results, computed once and kept for the branches that reuse them."""
    return cut(validation.admit_requests(requests, parts))


def submission_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests, parts = load_requests(spark, tables_dir)
    admitted = admitted_once(requests, parts)
    assembled = accepted_assembled(requests, parts, admitted)
    return assembled.select(
        "request_id", packaging.submission_mark(F.col("form"), F.col("attachments"), F.col("submission_mark")).alias("submission_mark")
    )


def assign_identifiers(df: DataFrame, drawn: DataFrame | None = None) -> DataFrame:
    """Keep the caller's reference or derive one; always derive a correlation id.

    Where identifiers were ``drawn`` on arrival (``request_id, reference,
    correlation_id``), those are used, and requests without any are left out.
    """
    ref = F.col("submission_reference")
    if drawn is not None:
        return df.join(drawn, "request_id").withColumn("id", F.when(absent(ref), F.col("reference")).otherwise(ref)).drop("reference")
    return df.withColumn(
        "id", F.when(absent(ref), identifiers.derived_reference(F.col("owner"), F.col("request_id"))).otherwise(ref)
    ).withColumn("correlation_id", identifiers.derived_uuid(F.col("owner"), F.col("request_id")))


def assigned_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted request: its submission reference and correlation id.

    The caller's reference is kept; otherwise one is derived, as is every
    correlation id, from the owner and delivery id, so a rerun gives the same.
    """
    requests, parts = load_requests(spark, tables_dir)
    admitted = admitted_once(requests, parts).where("accepted").select("request_id", "owner")
    reqs = validation.distinct_requests(requests).select("request_id", "submission_reference")
    return assign_identifiers(admitted.join(reqs, "request_id")).select("request_id", "owner", "id", "correlation_id")


def audit_submissions(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """One submission audit event per accepted request; ``hash`` is its package's MD5."""
    requests, parts = load_requests(spark, tables_dir)
    assembled = assign_identifiers(accepted_assembled(requests, parts, admitted_once(requests, parts)))
    bound_arrow_batches(spark)
    zipped = packaging.build_zips(packaging.package_contents(assembled, as_of))
    return zipped.select(
        F.lit(settings.AUDIT_SUBMIT).alias("event"),
        "id",
        "owner",
        "correlation_id",
        "customer_id",
        "form_id",
        "classification_type",
        "business_area",
        digests.base64_md5(F.col("zip")).alias("hash"),
    )


def store_packages(spark: SparkSession, tables_dir: str, store_root: str | None = None, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Store every accepted request's package and describe the stored objects.

    Packages go to ``<store_root>/sdes/<owner>/<correlation_id>.zip``; without
    a root, to a fresh folder under the checkpoint folder. Owners whose name
    cannot name a folder are left out, as intake rejects their requests.
    """
    requests, parts = load_requests(spark, tables_dir)
    assembled = assign_identifiers(accepted_assembled(requests, parts, admitted_once(requests, parts).where(validation.storable_owner())))
    bound_arrow_batches(spark)
    zipped = packaging.build_zips(packaging.package_contents(assembled, as_of)).withColumn(
        "location", packaging.package_location(F.col("owner"), F.col("correlation_id"))
    )
    root = store_root or new_run_dir(spark, "objects")
    return cut(archives.store_packages(zipped, root))


def metadata_documents(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """One routing XML document per accepted request, under its assigned id."""
    requests, parts = load_requests(spark, tables_dir)
    assembled = assign_identifiers(accepted_assembled(requests, parts, admitted_once(requests, parts)))
    contents = packaging.package_contents(assembled, as_of)
    return contents.select("request_id", "id", "correlation_id", F.col("metadata_xml").alias("xml"))


def build_packages_for(spark: SparkSession, assembled: DataFrame, as_of: datetime) -> DataFrame:
    """Build each accepted request's zip and list its entries read back from the bytes."""
    bound_arrow_batches(spark)
    zipped = packaging.build_zips(packaging.package_contents(assembled, as_of))
    return packaging.zip_listing(zipped)


def build_packages(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """The entries of every accepted request's package, under its assigned id."""
    requests, parts = load_requests(spark, tables_dir)
    assembled = assign_identifiers(accepted_assembled(requests, parts, admitted_once(requests, parts)))
    return build_packages_for(spark, assembled, as_of)


def intake_decisions(admitted: DataFrame, requests: DataFrame, ledger: DataFrame, drawn: DataFrame | None = None) -> DataFrame:
    """Per request: accepted, id, correlation id and errors after the key checks.

    A request passing validation is still rejected when its ``(owner, id)``
    is in the ledger or taken by an earlier accepted request of the batch
    (earlier arrival, then smaller delivery id). The same id under another
    owner is fine. An owner whose name cannot name a folder is rejected too.
    """
    passed = assign_identifiers(
        admitted.where(F.col("accepted") & validation.storable_owner()).select("request_id", "owner", "received_at").join(
            validation.distinct_requests(requests).select("request_id", "submission_reference"), "request_id"
        ),
        drawn,
    )
    fresh = passed.join(ledger.select("owner", "id"), ["owner", "id"], "left_anti")
    first = fresh.groupBy("owner", "id").agg(F.min(F.struct("received_at", "request_id")).alias("_first"))
    winners = fresh.join(first, ["owner", "id"]).where(F.col("_first.request_id") == F.col("request_id")).select(
        "request_id", "id", "correlation_id"
    )
    return admitted.join(winners, "request_id", "left").select(
        "request_id",
        "owner",
        F.col("id").isNotNull().alias("accepted"),
        "id",
        "correlation_id",
        F.when(F.col("id").isNotNull(), F.array().cast("array<string>"))
        .when(F.col("accepted"), F.array(F.when(validation.storable_owner(), DUPLICATE_ERROR).otherwise(OWNER_ERROR)))
        .otherwise(F.col("errors"))
        .alias("errors"),
        "received_at",
    )


def accepted_packages(requests: DataFrame, parts: DataFrame, admitted: DataFrame, decisions: DataFrame, as_of: datetime) -> DataFrame:
    """The package of every accepted request, as ``zip``, with the ``location`` where it is stored."""
    bound_arrow_batches(requests.sparkSession)
    chosen = decisions.where("accepted").select("request_id", "id", "correlation_id")
    taken = admitted.join(chosen.select("request_id"), "request_id", "left_semi")
    assembled = accepted_assembled(requests, parts, taken).join(chosen, "request_id")
    return packaging.build_zips(packaging.package_contents(assembled, as_of)).withColumn(
        "location", packaging.package_location(F.col("owner"), F.col("correlation_id"))
    )


def _finished(spark: SparkSession, results: str, batch_id: str) -> bool:
    """True when ``results`` already holds the rows of ``batch_id``."""
    try:
        rows = spark.read.parquet(f"{results}/batch={batch_id}")
    except AnalysisException:
        return False
    return not rows.isEmpty()


def run_intake(
    spark: SparkSession,
    requests: DataFrame,
    parts: DataFrame,
    ledger: DataFrame,
    as_of: datetime = settings.DEFAULT_AS_OF,
    out_dir: str | None = None,
    store_root: str | None = None,
    batch_id: str = "0",
) -> DataFrame:
    """Admit one batch; with ``out_dir`` also store, record and audit it.

    Under ``out_dir``: ``intake_results`` (one row per handled delivery),
    ``ledger`` (appended Submitted rows), ``audit_submissions``,
    ``rejected_requests`` (quarantine) and, unless ``store_root`` is given,
    ``objects`` holding the packages at ``sdes/<owner>/<correlation_id>.zip``.

    Every output of a batch lives in its own ``batch=<batch_id>`` folder.
    The batch's results are written last and mark it finished: running a
    finished batch again changes nothing and returns the recorded results.
    A batch whose earlier attempt stopped before that point is redone, and
    its partial outputs are replaced as a whole rather than added to.
    Deliveries handled by other batches are skipped, and keys they accepted
    count as taken. Package paths and bytes are fixed per request, so
    rewriting a package is harmless.
    """
    previous = None
    if out_dir and _finished(spark, f"{out_dir}/intake_results", batch_id):
        return spark.read.parquet(f"{out_dir}/intake_results").drop("batch")
    if out_dir:
        previous = other_batches(spark, f"{out_dir}/intake_results", batch_id)
        earlier_rows = other_batches(spark, f"{out_dir}/ledger", batch_id)
        if previous is not None:
            requests = requests.join(previous.select("request_id"), "request_id", "left_anti")
            parts = parts.join(previous.select("request_id"), "request_id", "left_anti")
        if earlier_rows is not None:
            ledger = ledger.select(*LEDGER_COLUMNS).unionByName(earlier_rows.select(*LEDGER_COLUMNS))
    admitted = admitted_once(requests, parts)
    decisions = intake_decisions(admitted, requests, ledger)
    result = decisions.select("request_id", "owner", "accepted", "id", "correlation_id", "errors")
    if not out_dir:
        return result

    decisions = cut(decisions)
    result = decisions.select("request_id", "owner", "accepted", "id", "correlation_id", "errors")
    reqs = validation.distinct_requests(requests).join(decisions.where("accepted").select("request_id", "id", "correlation_id"), "request_id")
    zipped = accepted_packages(requests, parts, admitted, decisions, as_of)
    stored = cut(archives.store_packages(zipped, store_root or f"{out_dir}/objects"))
    rows = reqs.join(stored, "request_id").select(
        "request_id",
        "id",
        "owner",
        "callback_url",
        F.lit(settings.SUBMITTED).alias("status"),
        F.struct(
            "location", "content_length", "content_md5", F.col("received_at").alias("last_modified")
        ).alias("object_summary"),
        F.lit(None).cast("string").alias("failure_type"),
        F.lit(None).cast("string").alias("failure_reason"),
        "correlation_id",
        F.col("received_at").alias("created"),
        F.col("received_at").alias("last_updated"),
        F.lit(None).cast("timestamp").alias("locked_at"),
    )
    write_batch(rows.select(*LEDGER_COLUMNS), f"{out_dir}/ledger", batch_id)
    write_batch(packaging.submission_audit_events(rows, reqs.drop("id", "correlation_id")), f"{out_dir}/audit_submissions", batch_id)
    write_batch(decisions.where(~F.col("accepted")).select("request_id", "owner", "errors"), f"{out_dir}/rejected_requests", batch_id)
    write_batch(result, f"{out_dir}/intake_results", batch_id)
    return spark.read.parquet(f"{out_dir}/intake_results").drop("batch")


def intake_batch(
    spark: SparkSession,
    tables_dir: str,
    as_of: datetime = settings.DEFAULT_AS_OF,
    out_dir: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """One row per delivery: accepted, id, correlation id and errors.

    With ``out_dir``, only requests that no finished run has handled are
    processed, so a rerun adds nothing and requests that arrived since are
    taken up. A run's number is that of the finished ones before it: after a
    crash the next run has the same number and replaces what was left.
    """
    requests, parts = load_requests(spark, tables_dir)
    finished = other_batches(spark, f"{out_dir}/intake_results", "", keep_batch=True) if out_dir else None
    number = finished.select("batch").distinct().count() if finished is not None else 0
    # Keys of quarantined ledger rows are taken too.
    return run_intake(spark, requests, parts, read_table(spark, tables_dir, "ledger"), as_of, out_dir, store_root, batch_id=f"t{number:09d}")


def queue_volumes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each work queue, named by business area and classification, receives per UTC day of arrival."""
    requests, parts = load_requests(spark, tables_dir)
    admitted = admitted_once(requests, parts)
    accepted = intake_decisions(admitted, requests, read_table(spark, tables_dir, "ledger")).where("accepted").select("request_id")
    fields = validation.distinct_requests(requests).select("request_id", "owner", "customer_id", "business_area", "classification_type", "received_at")
    rows = accepted.join(fields, "request_id").join(admitted.select("request_id", "page_count", "attachment_count"), "request_id")
    return rows.join(packaging.file_lists(parts), "request_id").groupBy("business_area", "classification_type", F.to_date("received_at").alias("day")).agg(
        F.count("*").alias("submissions"),
        F.count_distinct("owner").alias("owners"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("page_count").alias("pages"),
        F.sum("attachment_count").alias("attachments"),
        F.sum("bytes").alias("bytes"),
    )


def lost_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, by customer and form, that were rejected and have not got in since."""
    requests, parts = load_requests(spark, tables_dir)
    admitted = admitted_once(requests, parts)
    decisions = intake_decisions(admitted, requests, read_table(spark, tables_dir, "ledger")).select("request_id", "owner", "accepted", "received_at")
    fields = validation.distinct_requests(requests).select("request_id", "customer_id", "form_id", "submission_reference")
    keys = F.array_distinct(F.transform("errors", validation.error_key))
    decided = decisions.join(fields, "request_id").join(admitted.select("request_id", keys.alias("keys")), "request_id")
    return still_lost(cut(decided))


def still_lost(decided: DataFrame) -> DataFrame:
    """Group the rejected requests that no accepted one makes up for.

    One about the same document does, if it came at the same time or later, or
    if the same owner sent it at any time under the same reference. Null
    customers and forms are equal to each other.
    """
    document = F.struct("customer_id", "form_id")
    rows = decided.withColumn("document", document)
    accepted = rows.where("accepted")
    latest = accepted.groupBy("document").agg(F.max("received_at").alias("got_in"))
    named = accepted.where("submission_reference != ''").select("document", "owner", "submission_reference").distinct()
    lost = rows.where("not accepted").join(named, ["document", "owner", "submission_reference"], "left_anti").join(latest, "document", "left").where("got_in is null or got_in < received_at")
    return lost.groupBy("document").agg(
        F.count("*").alias("attempts"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
        F.array_sort(F.collect_set("owner")).alias("owners"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("keys")))).alias("error_keys"),
    ).select("document.*", "attempts", "first_at", "last_at", "owners", "error_keys")
