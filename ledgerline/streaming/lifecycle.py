"""Continuous lifecycle: keep every submission's state current from what happens to it.

Ledger rows, send answers, notifications and manual retries are read as
streams, so submissions stored while the stream runs join in. Each
micro-batch moves on the submissions that its events name, and those for
which something falls due by the latest moment so far: a submission without
events of its own still times out and expires. Both use the state machine of
the batch replay.

The order of arrival does not matter. Events whose submission is unknown are
kept until its row arrives. An event that is older than something its
submission has taken in already makes the stream replay that submission from
its stored row, and the changes written before are superseded. So however the
input is split into batches, states and changes end up the same.

States are kept as one table per batch with the rows that the batch changed;
every so often a batch writes them all, and only batches since then are read.
A repeated batch rewrites its own rows. There is no watermark: a late
notification still reopens a completed submission.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import settings
from ledgerline.operators import messages, replay, reports
from ledgerline.session import new_run_dir, ts
from ledgerline.sources import notifications as feed
from ledgerline.sources.ledger import accept_ledger
from ledgerline.sources.tables import stream_table, table_glob
from ledgerline.streaming import delivery
from ledgerline.streaming.common import add_to_summary, heartbeat, read_batches, run_stream, run_to_end, state_before, write_batch, write_state

# Rows of this kind only tell the time.
CLOCK = "clock"

EVENT = "correlation_id string, owner string, id string, at timestamp, seq bigint, kind string, status string, failure_reason string"
EVENT_COLUMNS = [field.split()[0] for field in EVENT.split(", ")]


def _merged(ledger: DataFrame, *events: DataFrame) -> DataFrame:
    rows = replay.stored_submissions(accept_ledger(ledger), *delivery.PARCEL).withColumn("kind", F.lit(replay.START))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), events, rows)


def lifecycle_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored submissions and everything that happens to them, as one stream."""
    ledger, outcomes, notes, retries = (stream_table(spark, table_glob(tables_dir, n), n) for n in ("ledger", "send_outcomes", "notification_feed", "retry_requests"))
    sends = outcomes.select("correlation_id", F.col("attempted_at").alias("at"), F.lit(0).alias("seq"), F.col("channel").alias("kind"), "response_code")
    named = retries.select("owner", "id", F.col("received_at").alias("at"), "seq", F.lit(replay.RETRY).alias("kind"), F.lit(settings.SUBMITTED).alias("status"))
    return _merged(ledger, replay.send_events(sends), replay.notification_events(feed.valid_notifications(feed.classify_feed(notes))), named)


def activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored submissions and the activity log, as one stream."""
    ledger, log = (stream_table(spark, table_glob(tables_dir, n), n) for n in ("ledger", "activity_log"))
    notes = feed.valid_notifications(feed.classify_feed(log.where(F.col("kind") == replay.NOTIFICATION)))
    named = log.where(F.col("kind") == replay.RETRY).select("owner", "id", F.col("received_at").alias("at"), "seq", "kind", F.lit(settings.SUBMITTED).alias("status"))
    return _merged(ledger, replay.send_events(log.withColumn("at", F.col("received_at"))), replay.notification_events(notes), named)


def current_states(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every live submission as the stream has left it."""
    return state_before(spark, f"{out_dir}/state", replay.STATE, "correlation_id", _next_batch(spark, out_dir)).where("status is not null")


def _next_batch(spark: SparkSession, out_dir: str) -> int:
    return (read_batches(spark, f"{out_dir}/clock", "clock timestamp, batch bigint").agg(F.max("batch")).first()[0] or 0) + 1


def _kept(spark: SparkSession, out_dir: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """Rows that earlier batches have put aside."""
    return read_batches(spark, f"{out_dir}/{name}", f"{schema}, batch bigint").where(F.col("batch") < batch_id).drop("batch")


def _latest_rows(stored: DataFrame) -> DataFrame:
    """The newest version of every stored submission."""
    return stored.groupBy("correlation_id").agg(F.max_by(F.struct(*replay.STATE_COLUMNS), "since").alias("latest")).select("latest.*")


def _named(events: DataFrame, submissions: DataFrame) -> DataFrame:
    """Put events under their submission's correlation id, which retries lack, and mark them ``found`` if there is one."""
    by_name = F.col("correlation_id").isNull()
    ids = submissions.select("correlation_id").distinct().withColumn("found", F.lit(True))
    sent = events.where(~by_name).join(ids, "correlation_id", "left").withColumn("found", F.coalesce("found", F.lit(False)))
    retried = events.where(by_name)
    # Few submissions are retried; only their names are compared for repeats.
    names = submissions.select("owner", "id", F.col("correlation_id").alias("named")).join(retried.select("owner", "id"), ["owner", "id"], "left_semi").distinct()
    retried = retried.join(names, ["owner", "id"], "left").withColumn("correlation_id", F.col("named")).withColumn("found", F.col("named").isNotNull())
    return sent.unionByName(retried.drop("named"))


def falls_due(clock: datetime) -> Column:
    """Whether a submission's state changes by ``clock`` without an event: a lock or the timeout may end, or it expires."""
    overdue = (F.col("status") == settings.FORWARDED) & (F.col("last_updated") <= ts(clock - settings.ITEM_TIMEOUT))
    due = F.col("status").isNotNull() & (overdue | (F.size("waiting") > 0) | (F.col("created") <= ts(clock - settings.RETENTION)))
    return F.coalesce(due, F.lit(False))


def start_lifecycle_stream(
    spark: SparkSession, rows: DataFrame, out_dir: str, available_now: bool = True, every: str | None = None, send: messages.Send | None = None
) -> StreamingQuery:
    """Keep ``<out_dir>/state`` current and write every status change to ``<out_dir>/changes``.

    The newest batch of ``<out_dir>/gauges`` counts the live submissions by status.

    Time passes with the events. With ``every``, such as ``"5 minutes"``, the
    stream runs until stopped and starts a batch at that interval by the wall
    clock, so submissions time out and expire even when nothing arrives. A
    stream is restarted with or without ``every`` as it was begun.

    With ``send``, each batch also sends what is due, and the next one takes in
    the answers; see :mod:`ledgerline.streaming.delivery`.

    ``<out_dir>/events`` keeps what happened to known submissions, for replays,
    and ``<out_dir>/early`` what named none. Both are read only for the
    submissions that a batch replays. Nothing older than two retention periods
    counts, so old batches of both may be deleted.
    """
    if every:
        rows = rows.unionByName(heartbeat(spark).withColumn("kind", F.lit(CLOCK)), allowMissingColumns=True)

    if not send:
        # Only messages need what describes the stored package; a batch holds less without it.
        rows = rows.drop(*delivery.PARCEL)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        latest = batch.agg(F.max(F.coalesce("at", "last_updated")).alias("clock"))
        moment = latest.unionByName(_kept(spark, out_dir, "clock", "clock timestamp", batch_id)).agg(F.unix_micros(F.max("clock"))).first()[0]
        clock = datetime.fromtimestamp((moment or 0) / 1e6, timezone.utc)

        known = state_before(spark, f"{out_dir}/state", replay.STATE, "correlation_id", batch_id)
        known = known.where(F.col("created") > ts(clock - 2 * settings.RETENTION)).persist()
        before = known.select("correlation_id", F.col("since").alias("known_since"), "seen", F.col("step").alias("known_step"))
        stored = _latest_rows(batch.where(F.col("kind") == replay.START)).drop("step").join(before.drop("seen"), "correlation_id", "left")
        stored = stored.where("known_since is null or since > known_since").withColumn("step", F.coalesce("known_step", F.lit(0))).persist()
        names = ["correlation_id", "owner", "id"]
        arrived = batch.where(~F.col("kind").isin(replay.START, CLOCK)).select(*EVENT_COLUMNS)
        if send:
            arrived = arrived.unionByName(delivery.answers(spark, out_dir, batch_id), allowMissingColumns=True)
        found = _named(arrived, known.select(*names).unionByName(stored.select(*names))).persist()
        events = found.where("found").select(*EVENT_COLUMNS)

        # Submissions whose past has changed start again from their stored row.
        late = events.join(before, "correlation_id").where("at > known_since and at <= seen").select("correlation_id")
        again = late.unionByName(stored.where("known_since is not null").select("correlation_id")).distinct().persist()
        begun, going_on = stored.select(*replay.STATE_COLUMNS), known
        past = _kept(spark, out_dir, "early", EVENT, batch_id)
        if not again.isEmpty():
            begun = _latest_rows(begun.unionByName(_kept(spark, out_dir, "stored", replay.STATE, batch_id).join(again, "correlation_id", "left_semi"))).persist()
            going_on = known.join(begun, "correlation_id", "left_anti")
            past = past.unionByName(_kept(spark, out_dir, "events", EVENT, batch_id))
        recalled = _named(past, begun).where("found").select(*EVENT_COLUMNS).persist()
        happened = events.unionByName(recalled)

        # Only where nothing falls due does it matter whether something happened.
        rows = going_on.withColumn("new", F.lit(False)).unionByName(begun.withColumn("new", F.lit(True)))
        named, calm = happened.select("correlation_id").distinct(), rows.where(~falls_due(clock))
        moving = rows.where(falls_due(clock)).unionByName(calm.join(named, "correlation_id", "left_semi")).select(*replay.STATE_COLUMNS)
        resting = calm.join(named, "correlation_id", "left_anti")
        begun_resting, unchanged = resting.where("new").select(*replay.STATE_COLUMNS).persist(), resting.where("not new").select(*replay.STATE_COLUMNS)

        changes = replay.replay(moving, happened, clock).persist()
        write_batch(changes.where("cause is not null"), f"{out_dir}/changes", batch_id)
        write_batch(begun.join(again, "correlation_id", "left_semi").select("correlation_id", "since"), f"{out_dir}/replayed", batch_id)
        write_batch(stored.select(*replay.STATE_COLUMNS), f"{out_dir}/stored", batch_id)
        write_batch(events, f"{out_dir}/events", batch_id)
        write_batch(found.where("not found").select(*EVENT_COLUMNS), f"{out_dir}/early", batch_id)
        moved = changes.where("cause is null").select(*replay.STATE_COLUMNS).unionByName(begun_resting)
        add_to_summary(spark, f"{out_dir}/gauges", batch_id, ["metric"], reports.status_counts(moved), reports.status_counts(known.join(moved, "correlation_id", "left_semi")))
        write_state(moved, unchanged, f"{out_dir}/state", batch_id)
        if send:
            write_batch(batch.where(F.col("kind") == replay.START).select("correlation_id", *delivery.PARCEL), f"{out_dir}/parcels", batch_id)
            now = moved.unionByName(unchanged)
            # An answer comes after everything that its submission has taken in.
            clock += timedelta(microseconds=1)
            delivery.send_due(spark, now, out_dir, batch_id, clock, send)
        write_batch(spark.range(1).select(ts(clock).alias("clock")), f"{out_dir}/clock", batch_id)
        for held in (begun_resting, changes, recalled, begun, again, found, stored, known, batch):
            held.unpersist()

    return run_stream(rows, f"{out_dir}/_checkpoint", each, available_now=available_now and not every, processing_time=every)


def changes_written(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every status change so far; an expired submission's last one leads to no status."""
    changes = read_batches(spark, f"{out_dir}/changes", f"{replay.CHANGE}, batch bigint").alias("c")
    replayed = read_batches(spark, f"{out_dir}/replayed", "correlation_id string, since timestamp, batch bigint").alias("r")
    superseded = F.expr("c.correlation_id = r.correlation_id and r.batch > c.batch and c.at > r.since")
    standing = changes.join(replayed, superseded, "left_anti")
    return standing.select("correlation_id", "owner", "id", "step", "at", "from_status", F.col("status").alias("to_status"), "cause", "failure_type", "failure_reason")


def stream_lifecycle(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the lifecycle stream over the tables until caught up; return every change."""
    out_dir = out_dir or new_run_dir(spark, "lifecycle")
    run_to_end(start_lifecycle_stream(spark, lifecycle_rows(spark, tables_dir), out_dir))
    return changes_written(spark, out_dir)
