"""Rebuilding the ledger from requests and the activity log, and reports on its history."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import archives, digests
from ledgerline.operators import lifecycle, packaging, replay, runs, validation
from ledgerline.plans.intake import accepted_packages, admitted_once, intake_decisions, load_requests
from ledgerline.schemas import LEDGER, LEDGER_COLUMNS
from ledgerline.session import cut, ts
from ledgerline.sources import notifications as feed
from ledgerline.sources.batches import write_batch
from ledgerline.sources.tables import read_table


class Inputs(NamedTuple):
    """What a replay starts from, up to its moment."""

    requests: DataFrame
    parts: DataFrame
    admitted: DataFrame
    decisions: DataFrame
    log: DataFrame

    def submissions(self) -> DataFrame:
        return self.decisions.where("accepted").select("request_id", "owner", "id", "correlation_id", "received_at")

    def notifications(self) -> DataFrame:
        """The log's notifications, typed, with a reason where they are not valid."""
        return feed.classify_feed(self.log.where(F.col("kind") == replay.NOTIFICATION))

    def retries(self) -> DataFrame:
        return self.log.where(F.col("kind") == replay.RETRY).select("seq", "owner", "id", "user", "received_at")


def replay_inputs(spark: SparkSession, tables_dir: str, as_of: datetime) -> Inputs:
    """Admit all requests as if the ledger were empty, under the identifiers drawn on their arrival."""
    requests, parts = load_requests(spark, tables_dir)
    requests = requests.where(F.col("received_at") <= ts(as_of))
    admitted = admitted_once(requests, parts)
    decisions = cut(intake_decisions(admitted, requests, spark.createDataFrame([], LEDGER), read_table(spark, tables_dir, "identifiers")))
    log = read_table(spark, tables_dir, "activity_log").where(F.col("received_at") <= ts(as_of))
    return Inputs(requests, parts, admitted, decisions, log)


def replay_changes(inputs: Inputs, as_of: datetime) -> DataFrame:
    """All status changes of the submissions, and the states they reach."""
    submissions = inputs.submissions()
    events = (
        replay.send_events(inputs.log.withColumn("at", F.col("received_at")))
        .unionByName(replay.notification_events(feed.valid_notifications(inputs.notifications())))
        .unionByName(replay.retry_events(inputs.retries(), submissions))
    )
    return replay.replay(replay.new_submissions(submissions), events, as_of)


def transition_history(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_REPLAY_AS_OF, out_dir: str | None = None) -> DataFrame:
    """One row per status change of each submission, with its time and cause.

    With ``out_dir``, activity that names no submission and bodies that are
    not valid notifications are written there.
    """
    inputs = replay_inputs(spark, tables_dir, as_of)
    if out_dir:
        write_leftovers(inputs, out_dir, as_of)
    return replay.history(replay_changes(inputs, as_of))


def notification_runs(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_REPLAY_AS_OF, out_dir: str | None = None) -> DataFrame:
    """When each notification was settled, if notifications are worked off in runs at every full minute.

    A run holds back the notifications whose submission is locked. With
    ``out_dir``, those still held at ``as_of`` go to ``held_notifications``, one
    audit event per settled one to ``audit_notifications``, and activity that
    names no submission and bodies that are not valid to folders of their own.
    """
    inputs = replay_inputs(spark, tables_dir, as_of)
    submissions = inputs.submissions()
    events = (
        replay.send_events(inputs.log.withColumn("at", F.col("received_at")))
        .unionByName(replay.retry_events(inputs.retries(), submissions))
        .unionByName(runs.run_events(feed.valid_notifications(inputs.notifications())), allowMissingColumns=True)
    )
    worked = runs.settle_in_runs(replay.new_submissions(submissions), events, as_of)
    if out_dir:
        worked, batch = cut(worked), f"{as_of:%Y%m%dT%H%M%S}"
        labelled = worked.where("settled_at is not null").join(submissions.select("correlation_id", F.col("id").alias("ledger_id"), F.col("owner").alias("ledger_owner")), "correlation_id")
        write_batch(lifecycle.notification_audit_events(labelled.withColumn("label", F.lit(lifecycle.APPLIED))), f"{out_dir}/audit_notifications", batch)
        write_batch(worked.where("settled_at is null").drop("settled_at", "status"), f"{out_dir}/held_notifications", batch)
        write_leftovers(inputs, out_dir, as_of)
    return worked.where("settled_at is not null").select("seq", "correlation_id", "notification", "held", "settled_at", "status")


def write_leftovers(inputs: Inputs, out_dir: str, as_of: datetime) -> None:
    """Write ``unmatched_activity`` and ``notification_quarantine``; a rerun replaces its own rows."""
    submissions = inputs.submissions()
    classified = inputs.notifications()
    named = inputs.log.where(F.col("kind").isin(*replay.ANSWERED)).select("seq", "kind", "correlation_id")
    named = named.unionByName(feed.valid_notifications(classified).select("seq", F.lit(replay.NOTIFICATION).alias("kind"), "correlation_id"))
    unmatched = named.join(submissions, "correlation_id", "left_anti").select("seq", "kind", "correlation_id")
    misses = lifecycle.retry_misses(inputs.retries(), submissions).select("seq", F.lit(replay.RETRY).alias("kind"), "owner", "id")
    batch = f"{as_of:%Y%m%dT%H%M%S}"
    write_batch(unmatched.unionByName(misses, allowMissingColumns=True), f"{out_dir}/unmatched_activity", batch)
    write_batch(feed.rejected_notifications(classified), f"{out_dir}/notification_quarantine", batch)


def live_states(inputs: Inputs, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Every submission younger than 30 days with the state it reached."""
    reached = replay.states(changes).where(F.col("created") > ts(as_of - settings.RETENTION))
    return reached.join(inputs.submissions().select("correlation_id", "request_id"), "correlation_id")


def rebuild_ledger(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_REPLAY_AS_OF, out_dir: str | None = None) -> DataFrame:
    """The ledger as requests and activity, replayed in order, leave it at ``as_of``.

    With ``out_dir``, the packages are stored under ``<out_dir>/objects`` and
    rejected requests, audit events and the leftovers of the log are written.
    """
    inputs = replay_inputs(spark, tables_dir, as_of)
    changes = replay_changes(inputs, as_of)
    zipped = accepted_packages(inputs.requests, inputs.parts, inputs.admitted, inputs.decisions, as_of)
    if out_dir:
        packages = archives.store_packages(zipped, f"{out_dir}/objects")
    else:
        packages = zipped.select("request_id", "location", F.octet_length("zip").cast("bigint").alias("content_length"), digests.base64_md5(F.col("zip")).alias("content_md5"))
    packages = cut(packages)
    summary = F.struct("location", "content_length", "content_md5", F.col("created").alias("last_modified"))
    callbacks = validation.distinct_requests(inputs.requests).select("request_id", "callback_url")
    rows = live_states(inputs, changes, as_of).join(packages, "request_id").join(callbacks, "request_id")
    if out_dir:
        write_leftovers(inputs, out_dir, as_of)
        write_audit(inputs, packages, out_dir, as_of)
    return rows.withColumn("object_summary", summary).select(*LEDGER_COLUMNS)


def write_audit(inputs: Inputs, packages: DataFrame, out_dir: str, as_of: datetime) -> None:
    """Write rejected requests and the audit events of submissions, notifications and retries."""
    submissions = inputs.submissions()
    batch = f"{as_of:%Y%m%dT%H%M%S}"
    stored = submissions.join(packages, "request_id").withColumn("object_summary", F.struct("content_md5"))
    # Every notification counts: one that meets a lock applies when the lock ends.
    in_time = F.col("received_at").between(F.col("start"), F.col("start") + F.expr("interval 30 days") - F.expr("interval 1 microsecond"))
    begun = submissions.select("correlation_id", F.col("id").alias("ledger_id"), F.col("owner").alias("ledger_owner"), F.col("received_at").alias("start"))
    applied = feed.valid_notifications(inputs.notifications()).join(begun, "correlation_id").where(in_time).withColumn("label", F.lit(lifecycle.APPLIED))
    named = submissions.select("owner", "id", "correlation_id", F.col("received_at").alias("start"))
    retried = inputs.retries().join(named, ["owner", "id"]).where(in_time)
    write_batch(inputs.decisions.where(~F.col("accepted")).select("request_id", "owner", "errors"), f"{out_dir}/rejected_requests", batch)
    write_batch(packaging.submission_audit_events(stored, validation.distinct_requests(inputs.requests)), f"{out_dir}/audit_submissions", batch)
    write_batch(lifecycle.notification_audit_events(applied), f"{out_dir}/audit_notifications", batch)
    write_batch(retried.select(F.lit(settings.AUDIT_RETRY).alias("event"), "seq", "id", "owner", "correlation_id", "user"), f"{out_dir}/audit_retries", batch)


def submission_journeys(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_REPLAY_AS_OF) -> DataFrame:
    """The paths that submissions take through the statuses, how often and how long they take."""
    inputs = replay_inputs(spark, tables_dir, as_of)
    return journeys(replay.history(replay_changes(inputs, as_of)), inputs.submissions())


def journeys(changes: DataFrame, submissions: DataFrame) -> DataFrame:
    """Group submissions by their whole path: status changes in order, joined by ``>``."""
    steps = F.array_sort(F.collect_list(F.struct("step", "to_status")))
    paths = changes.groupBy("correlation_id").agg(
        F.array_join(F.transform(steps, lambda s: s["to_status"]), ">").alias("journey"),
        F.count_if(F.col("cause") == replay.TIMEOUT).alias("timeouts"),
        (F.unix_micros(F.max("at")) - F.unix_micros(F.min("at"))).alias("micros"),
    )
    return paths.join(submissions.select("correlation_id", "owner"), "correlation_id").groupBy("journey").agg(
        F.count("*").alias("submissions"),
        F.count_distinct("owner").alias("owners"),
        F.sum("timeouts").alias("timeouts"),
        (F.avg("micros") / 1e6).alias("mean_seconds"),
        (F.max("micros") / 1e6).alias("max_seconds"),
    )


def customer_dossier(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_REPLAY_AS_OF) -> DataFrame:
    """Everything held on each customer: their submissions of all owners, with state and files."""
    inputs = replay_inputs(spark, tables_dir, as_of)
    held = live_states(inputs, replay_changes(inputs, as_of), as_of)
    fields = validation.distinct_requests(inputs.requests).select("request_id", "customer_id", "form_id")
    rows = held.join(fields, "request_id").join(inputs.admitted.select("request_id", "page_count"), "request_id").join(packaging.file_lists(inputs.parts), "request_id")
    document = F.struct("owner", "id", "correlation_id", "form_id", "created", "status", "failure_type", F.col("page_count").alias("pages"), "files", "bytes")
    listed = F.array_sort(F.collect_list(F.struct("created", "correlation_id", document.alias("document"))))
    return rows.groupBy("customer_id").agg(F.transform(listed, lambda d: d["document"]).alias("documents"))


def timeout_tuning(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_REPLAY_AS_OF) -> DataFrame:
    """For timeouts of 1 to 72 hours: how many forwarded submissions each would fail, and how many of them wrongly."""
    inputs = replay_inputs(spark, tables_dir, as_of)
    forwarded = F.col("kind").eqNullSafe(settings.CHANNEL_FILE_READY) & F.col("response_code").eqNullSafe(settings.SUCCESS_CODES[settings.CHANNEL_FILE_READY])
    sends = inputs.log.where(forwarded).select("correlation_id", "received_at", "seq", F.lit(None).cast("string").alias("outcome"))
    notes = feed.valid_notifications(inputs.notifications()).where(~F.col("notification").isin(*settings.INFORMATIONAL_KINDS))
    steps = sends.unionByName(notes.select("correlation_id", "received_at", "seq", F.col("notification").alias("outcome")))
    return timeouts_by_hours(steps.join(inputs.submissions().select("correlation_id"), "correlation_id", "left_semi"), as_of)


def timeouts_by_hours(steps: DataFrame, as_of: datetime, most_hours: int = 72) -> DataFrame:
    """Count forwardings (no ``outcome``) by the hours until the next step, if that is an outcome.

    Forwardings of the last ``most_hours`` are left out, as their outcome may be still to come.
    """
    in_order = Window.partitionBy("correlation_id").orderBy("received_at", "seq")
    waited = F.unix_micros(F.lead("received_at").over(in_order)) - F.unix_micros("received_at")
    followed = steps.select("outcome", "received_at", F.lead("outcome").over(in_order).alias("next"), waited.alias("waited"))
    counted = followed.where(F.col("outcome").isNull() & (F.col("received_at") <= ts(as_of - timedelta(hours=most_hours))))
    hours = F.when(F.col("next").isNull(), most_hours).otherwise(F.least(F.floor(F.col("waited") / F.lit(3_600_000_000)), F.lit(most_hours)))
    sums = counted.groupBy(hours.cast("bigint").alias("late")).agg(F.count("*").alias("n"), F.count_if(F.col("next") == settings.FILE_PROCESSED).alias("processed"))
    # A row of zeros keeps all timeouts in the result when nothing was forwarded.
    sums = sums.unionByName(steps.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("late"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("processed")))
    each = sums.select("*", F.explode(F.expr(f"sequence(1L, {most_hours}L)")).alias("hours"))
    fails = F.col("late") >= F.col("hours")
    return each.groupBy("hours").agg(F.sum("n").alias("forwardings"), F.sum(F.when(fails, F.col("n")).otherwise(0)).alias("timed_out"), F.sum(F.when(fails, F.col("processed")).otherwise(0)).alias("wrongly"))
