"""The ledger: typed scan with a quarantine for unknown spellings, and export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.schemas import LEDGER_COLUMNS


def _status_ok() -> Column:
    return F.col("status").isin(*settings.STATUSES)


def _failure_ok() -> Column:
    return F.col("failure_type").isNull() | F.col("failure_type").isin(*settings.FAILURE_TYPES)


def known_spelling() -> Column:
    """Whether a row's status and failure type are both known; never null."""
    return F.coalesce(_status_ok() & _failure_ok(), F.lit(False))


def accept_ledger(raw: DataFrame) -> DataFrame:
    """Ledger rows whose status and failure type are known spellings.

    Spellings are compared exactly: nothing is trimmed or case-folded, so a
    document written by older code with ``submitted`` or ``Failed `` is set
    aside rather than silently counted. Null status fails the check too.
    The predicate is a plain conjunction so that it reaches the Parquet scan
    as pushed filters.
    """
    return raw.where(_status_ok() & _failure_ok()).select(*LEDGER_COLUMNS)


def reject_ledger(raw: DataFrame) -> DataFrame:
    """The complement of :func:`accept_ledger`, naming the failing column."""
    status_ok = F.coalesce(_status_ok(), F.lit(False))
    failure_ok = F.coalesce(_failure_ok(), F.lit(False))
    return (
        raw.where(~(status_ok & failure_ok))
        .select(
            *LEDGER_COLUMNS,
            F.when(~status_ok, F.lit("status")).otherwise(F.lit("failure_type")).alias("rejected_column"),
            F.when(~status_ok, F.col("status")).otherwise(F.col("failure_type")).alias("rejected_value"),
        )
    )


def ledger_scan(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ledger documents into typed rows and a quarantine."""
    return accept_ledger(raw), reject_ledger(raw)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("append").parquet(path)


_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def ledger_documents(ledger: DataFrame) -> DataFrame:
    """One JSON document per ledger row, under the stored field names.

    Null values leave their field out, as the document store does. Times are
    UTC instants with milliseconds.
    """
    doc = F.struct(
        F.col("id").alias("id"),
        F.col("owner").alias("owner"),
        F.col("callback_url").alias("callbackUrl"),
        F.col("status").alias("status"),
        F.struct(
            F.col("object_summary.location").alias("location"),
            F.col("object_summary.content_length").alias("contentLength"),
            F.col("object_summary.content_md5").alias("contentMd5"),
            F.col("object_summary.last_modified").alias("lastModified"),
        ).alias("objectSummary"),
        F.col("failure_type").alias("failureType"),
        F.col("failure_reason").alias("failureReason"),
        F.col("correlation_id").alias("sdesCorrelationId"),
        F.col("created").alias("created"),
        F.col("last_updated").alias("lastUpdated"),
        F.col("locked_at").alias("lockedAt"),
    )
    return ledger.select(
        "correlation_id",
        F.to_date("created").alias("created_date"),
        F.to_json(doc, {"timestampFormat": _TIME_FORMAT, "ignoreNullFields": "true"}).alias("json"),
    )


def write_ledger_table(ledger: DataFrame, path: str) -> None:
    """Store the ledger as Parquet partitioned by UTC creation day.

    The path must not exist yet: a ledger version is written once, next to
    the version it was derived from, never over it.

    Day partitions let a day filter prune files, and expiry drops whole
    folders. Ranges of owner, status and correlation id spread a large day over
    many tasks. Rows are clustered by owner and status inside each day so that
    row-group statistics skip most of a day for owner or status filters.
    """
    (
        ledger.withColumn("created_date", F.to_date("created"))
        .repartitionByRange("created_date", "owner", "status", "correlation_id")
        .sortWithinPartitions("created_date", "owner", "status")
        .write.mode("errorifexists")
        .partitionBy("created_date")
        .parquet(path)
    )


def write_ledger_documents(ledger: DataFrame, path: str) -> None:
    """Store the ledger as JSON lines, one document per row."""
    ledger_documents(ledger).select("json").write.mode("errorifexists").text(path)


def save_ledger_bucketed(ledger: DataFrame, table: str, buckets: int = 512) -> None:
    """Store the ledger as a catalog table bucketed and sorted by correlation id.

    Notifications, send answers and updates all join the ledger on its
    correlation id. With the ledger bucketed, Spark shuffles only the other
    side of those joins into the ledger's buckets and reads the ledger in
    place, which on a very large ledger removes its largest shuffle. Pick
    ``buckets`` so that one bucket file is a few hundred megabytes.
    """
    (
        ledger.write.bucketBy(buckets, "correlation_id")
        .sortBy("correlation_id")
        .mode("errorifexists")
        .saveAsTable(table)
    )


DOCUMENT_SCHEMA = (
    "id string, owner string, callbackUrl string, status string, "
    "objectSummary struct<location:string, contentLength:bigint, contentMd5:string, lastModified:timestamp>, "
    "failureType string, failureReason string, sdesCorrelationId string, "
    "created timestamp, lastUpdated timestamp, lockedAt timestamp"
)


def documents_to_ledger(documents: DataFrame, column: str = "json") -> DataFrame:
    """Typed ledger rows from JSON documents under the stored field names.

    An absent field becomes null. Pass the result through
    :func:`ledger_scan` to set aside unknown spellings.
    """
    d = F.from_json(F.col(column), DOCUMENT_SCHEMA, {"timestampFormat": _TIME_FORMAT})
    doc = documents.select(d.alias("d"))
    return doc.select(
        F.col("d.id").alias("id"),
        F.col("d.owner").alias("owner"),
        F.col("d.callbackUrl").alias("callback_url"),
        F.col("d.status").alias("status"),
        F.struct(
            F.col("d.objectSummary.location").alias("location"),
            F.col("d.objectSummary.contentLength").alias("content_length"),
            F.col("d.objectSummary.contentMd5").alias("content_md5"),
            F.col("d.objectSummary.lastModified").alias("last_modified"),
        ).alias("object_summary"),
        F.col("d.failureType").alias("failure_type"),
        F.col("d.failureReason").alias("failure_reason"),
        F.col("d.sdesCorrelationId").alias("correlation_id"),
        F.col("d.created").alias("created"),
        F.col("d.lastUpdated").alias("last_updated"),
        F.col("d.lockedAt").alias("locked_at"),
    )


def read_ledger_documents(spark, path: str) -> DataFrame:
    """Read JSON-lines ledger documents (as :func:`write_ledger_documents` writes them)."""
    return documents_to_ledger(spark.read.text(path), "value")
