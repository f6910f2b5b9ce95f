"""Moving ledger rows through their lifecycle.

Notifications from the exchange, answers to outbound messages, timeouts,
manual retries and expiry each become a set-at-a-time change: the inputs are
reduced to at most one decisive change per ledger row (a partial aggregate,
so a correlation id repeated many times is combined in each task), then one
join applies them. See the state table in the README.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators.filters import due_predicate, locked_predicate, timed_out_predicate
from ledgerline.operators.reports import success_predicate
from ledgerline.schemas import LEDGER_COLUMNS
from ledgerline.session import ts

NOT_FOUND = "not_found"
DEFERRED = "deferred"
INFORMATIONAL = "informational"
APPLIED = "applied"
REJECTED = "rejected"


def _replace(ledger: DataFrame, **columns: Column) -> DataFrame:
    """Select the ledger columns in order, replacing the named ones."""
    return ledger.select(*[columns[c].alias(c) if c in columns else F.col(c) for c in LEDGER_COLUMNS])


# Notifications ---------------------------------------------------------------


def match_notifications(notifications: DataFrame, ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Label each notification: not_found, deferred, informational or applied.

    The ledger is taken as it is: one notification does not change what the
    next one sees. The ledger side is projected to the correlation id and its
    lock flag before the join.
    """
    rows = ledger.select(
        "correlation_id",
        F.col("id").alias("ledger_id"),
        F.col("owner").alias("ledger_owner"),
        locked_predicate(as_of).alias("_locked"),
        F.lit(True).alias("_found"),
    )
    label = (
        F.when(F.col("_found").isNull(), F.lit(NOT_FOUND))
        .when(F.col("_locked"), F.lit(DEFERRED))
        .when(F.col("notification").isin(*settings.INFORMATIONAL_KINDS), F.lit(INFORMATIONAL))
        .otherwise(F.lit(APPLIED))
    )
    return notifications.join(rows, "correlation_id", "left").select(
        "seq",
        "received_at",
        "correlation_id",
        "notification",
        "filename",
        "failure_reason",
        "ledger_id",
        "ledger_owner",
        label.alias("label"),
    )


def apply_notifications(ledger: DataFrame, labelled: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Move rows to Processed or Failed; the applied notification with the largest seq wins.

    ``FileProcessed`` sets ``Processed`` with no failure type and the
    message's reason; ``FileProcessingFailure`` sets ``Failed``/``sdes`` with
    its reason. Both stamp ``last_updated`` and keep the lock. This applies
    from any status, ``Completed`` included: a late outcome reopens a row.
    """
    winners = (
        labelled.where(F.col("label") == F.lit(APPLIED))
        .groupBy("correlation_id")
        .agg(F.max_by(F.struct("notification", "failure_reason"), F.col("seq")).alias("_win"))
    )
    joined = ledger.join(winners, "correlation_id", "left")
    hit = F.col("_win").isNotNull()
    processed = F.col("_win.notification") == F.lit(settings.FILE_PROCESSED)
    return _replace(
        joined,
        status=F.when(hit, F.when(processed, F.lit(settings.PROCESSED)).otherwise(F.lit(settings.FAILED))).otherwise(F.col("status")),
        failure_type=F.when(hit, F.when(processed, F.lit(None)).otherwise(F.lit(settings.FAILURE_SDES))).otherwise(F.col("failure_type")),
        failure_reason=F.when(hit, F.col("_win.failure_reason")).otherwise(F.col("failure_reason")),
        last_updated=F.when(hit, ts(as_of)).otherwise(F.col("last_updated")),
    )


def notification_audit_events(labelled: DataFrame) -> DataFrame:
    """One audit event per informational or applied notification, repeats included.

    The matched row's id and owner come with the labels, so no second join
    to the ledger is needed.
    """
    return labelled.where(F.col("label").isin(INFORMATIONAL, APPLIED)).select(
        F.lit(settings.AUDIT_NOTIFICATION).alias("event"),
        "seq",
        F.col("ledger_id").alias("id"),
        F.col("ledger_owner").alias("owner"),
        "correlation_id",
        F.col("notification").alias("status"),
        "failure_reason",
    )


def notification_match_summary(classified: DataFrame, ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Per UTC day of arrival, feed rows by outcome, rejects included."""
    valid = classified.where(F.col("reason").isNull())
    labelled = match_notifications(valid, ledger, as_of).select("received_at", "label")
    rejected = classified.where(F.col("reason").isNotNull()).select("received_at", F.lit(REJECTED).alias("label"))
    return (
        labelled.unionByName(rejected)
        .groupBy(F.to_date("received_at").alias("date"), "label")
        .agg(F.count(F.lit(1)).alias("notifications"))
    )


def repeated_notifications(notifications: DataFrame) -> DataFrame:
    """Groups of notifications sent more than once (null equals null)."""
    keys = ["correlation_id", "notification", "filename", "failure_reason"]
    return (
        notifications.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
        .where(F.col("copies") > 1)
    )


def reopened_items(ledger: DataFrame, notifications: DataFrame) -> DataFrame:
    """Completed rows that a later outcome notification would reopen."""
    outcomes = notifications.where(
        F.col("notification").isin(settings.FILE_PROCESSED, settings.FILE_PROCESSING_FAILURE)
    ).select("correlation_id", "received_at", "seq")
    completed = ledger.where(F.col("status") == F.lit(settings.COMPLETED)).select("correlation_id", "owner", "id", "last_updated")
    return (
        outcomes.join(completed, "correlation_id")
        .where(F.col("received_at") > F.col("last_updated"))
        .groupBy("correlation_id", "owner", "id", "last_updated")
        .agg(F.count(F.lit(1)).alias("late_notifications"), F.min("seq").alias("first_late_seq"))
    )


# Timeouts, retries and expiry -----------------------------------------------


def fail_timed_out(ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Fail Forwarded rows with no update for 24 h (exactly 24 h counts).

    Locks do not matter. Returns the next ledger and a one-row count.
    Running again at the same moment changes nothing, since failed rows are
    no longer Forwarded.
    """
    hit = (F.col("status") == F.lit(settings.FORWARDED)) & (F.col("last_updated") <= ts(as_of - settings.ITEM_TIMEOUT))
    marked = ledger.withColumn("_hit", hit)
    nxt = _replace(
        marked,
        status=F.when(hit, F.lit(settings.FAILED)).otherwise(F.col("status")),
        failure_type=F.when(hit, F.lit(settings.FAILURE_TIMEOUT)).otherwise(F.col("failure_type")),
        failure_reason=F.when(hit, F.lit(settings.TIMEOUT_REASON)).otherwise(F.col("failure_reason")),
        last_updated=F.when(hit, ts(as_of)).otherwise(F.col("last_updated")),
    )
    count = ledger.agg(F.count(F.when(hit, F.lit(1))).alias("items_failed"))
    return nxt, count


def _reset(ledger: DataFrame, hit: Column, as_of: datetime) -> DataFrame:
    return _replace(
        ledger,
        status=F.when(hit, F.lit(settings.SUBMITTED)).otherwise(F.col("status")),
        failure_type=F.when(hit, F.lit(None).cast("string")).otherwise(F.col("failure_type")),
        failure_reason=F.when(hit, F.lit(None).cast("string")).otherwise(F.col("failure_reason")),
        last_updated=F.when(hit, ts(as_of)).otherwise(F.col("last_updated")),
    )


def retry_items(ledger: DataFrame, retries: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Reset rows named by retry requests to Submitted, from any status.

    Returns the next ledger, one audit event per matched request (repeats
    included) and the requests that name no row. The lock, correlation id
    and package are kept, so the same package is sent again.
    """
    keys = ["owner", "id"]
    named = retries.select(*keys).distinct().withColumn("_retry", F.lit(True))
    joined = ledger.join(named, keys, "left")
    nxt = _reset(joined, F.col("_retry").isNotNull(), as_of)
    audit = retries.join(ledger.select(*keys, "correlation_id"), keys).select(
        F.lit(settings.AUDIT_RETRY).alias("event"), "seq", "id", "owner", "correlation_id", "user"
    )
    misses = retries.join(ledger.select(*keys), keys, "left_anti")
    return nxt, audit, misses


def retry_misses(retries: DataFrame, ledger: DataFrame) -> DataFrame:
    return retries.join(ledger.select("owner", "id"), ["owner", "id"], "left_anti")


def retry_timeouts(ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF, owner: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Retry every row completed after a timeout; count retries per owner.

    Returns the next ledger, the per-owner counts (every owner present, or
    the one given owner even when absent) and one audit event per row.
    """
    hit = timed_out_predicate()
    if owner is not None:
        hit = hit & (F.col("owner") == F.lit(owner))
    nxt = _reset(ledger, hit, as_of)
    if owner is None:
        counts = ledger.groupBy("owner").agg(F.count(F.when(hit, F.lit(1))).alias("items_retried"))
    else:
        counts = ledger.where(F.col("owner") == F.lit(owner)).agg(
            F.lit(owner).alias("owner"), F.count(F.when(hit, F.lit(1))).alias("items_retried")
        )
    audit = ledger.where(hit).select(
        F.lit(settings.AUDIT_RETRY).alias("event"), "id", "owner", "correlation_id", F.lit(None).cast("string").alias("user")
    )
    return nxt, counts, audit


# Send answers -----------------------------------------------------------------


def latest_answers(outcomes: DataFrame, channel: str) -> DataFrame:
    """Per correlation id and sent status, the latest attempt on one channel.

    On a tie in time a success wins. Duplicated log rows collapse in the
    partial aggregate.
    """
    ok = success_predicate()
    return (
        outcomes.where(F.col("channel") == F.lit(channel))
        .withColumn("_ok", ok)
        .groupBy("correlation_id", "sent_status")
        .agg(
            F.max_by(F.struct("attempted_at", "_ok", "response_code"), F.struct("attempted_at", "_ok")).alias("_ans")
        )
    )


def _apply_answers(ledger: DataFrame, answers: DataFrame, due: Column, success_status: str, as_of: datetime) -> DataFrame:
    joined = ledger.join(
        answers.withColumnRenamed("sent_status", "status"), ["correlation_id", "status"], "left"
    )
    answered = due & F.col("_ans").isNotNull()
    won = answered & F.col("_ans._ok")
    lost = answered & ~F.col("_ans._ok")
    return _replace(
        joined,
        status=F.when(won, F.lit(success_status)).otherwise(F.col("status")),
        last_updated=F.when(won, ts(as_of)).otherwise(F.col("last_updated")),
        locked_at=F.when(won, F.lit(None).cast("timestamp")).when(lost, F.col("_ans.attempted_at")).otherwise(F.col("locked_at")),
    )


def apply_forward_outcomes(ledger: DataFrame, outcomes: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Due Submitted rows: a 204 answer forwards them, any other answer locks them."""
    due = (F.col("status") == F.lit(settings.SUBMITTED)) & due_predicate(as_of)
    answers = latest_answers(outcomes, settings.CHANNEL_FILE_READY).where(F.col("sent_status") == F.lit(settings.SUBMITTED))
    return _apply_answers(ledger, answers, due, settings.FORWARDED, as_of)


def apply_callback_outcomes(ledger: DataFrame, outcomes: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Due Processed and Failed rows: a 200 answer completes them, keeping the failure."""
    due = F.col("status").isin(settings.PROCESSED, settings.FAILED) & due_predicate(as_of)
    answers = latest_answers(outcomes, settings.CHANNEL_CALLBACK).where(
        F.col("sent_status").isin(settings.PROCESSED, settings.FAILED)
    )
    return _apply_answers(ledger, answers, due, settings.COMPLETED, as_of)
