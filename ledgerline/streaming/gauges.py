"""Continuously maintained ledger gauges and daily outcome counts.

The ledger arrives as a stream of rows, and a row that changes arrives again.
Each batch looks up what it knew of its submissions, takes their old versions
out of the counts and puts the new ones in, so every submission counts once,
as it is now. After every micro-batch the complete current result is published
as a new batch folder; readers take the newest.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import settings
from ledgerline.operators import replay, reports
from ledgerline.session import new_run_dir, to_micros, ts
from ledgerline.sources.ledger import known_spelling
from ledgerline.sources.tables import stream_table, table_glob
from ledgerline.streaming import lifecycle
from ledgerline.streaming.common import add_to_summary, read_batches, read_latest_batch, run_stream, run_to_end, state_before, write_state

HOUR = 3_600_000_000  # microseconds

# What is kept of each submission. Rows with unknown spellings count nowhere,
# but they replace the version before.
VERSION = "correlation_id string, owner string, created timestamp, last_updated timestamp, status string, failure_type string, known boolean"
VERSION_COLUMNS = [field.split()[0] for field in VERSION.split(", ")]


def _start_summary(spark: SparkSession, ledger_path: str, out_dir: str, name: str, keys: list[str], summarise: Callable[[DataFrame], DataFrame], available_now: bool) -> StreamingQuery:
    """Keep ``summarise`` of the current ledger in ``<out_dir>/<name>``; of two versions the one updated last counts."""
    rows = stream_table(spark, ledger_path, "ledger").withColumn("known", known_spelling()).select(*VERSION_COLUMNS)

    def each(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("correlation_id").agg(F.max_by(F.struct(*VERSION_COLUMNS), "last_updated").alias("new"))
        before = state_before(spark, f"{out_dir}/versions", VERSION, "correlation_id", batch_id).persist()
        old = before.select("correlation_id", F.struct(*VERSION_COLUMNS).alias("old"))
        changed = latest.join(old, "correlation_id", "left").where("old is null or new.last_updated > old.last_updated").persist()
        new = changed.select("new.*")
        add_to_summary(spark, f"{out_dir}/{name}", batch_id, keys, summarise(new.where("known")), summarise(changed.where("old.known").select("old.*")))
        write_state(new, before.join(changed, "correlation_id", "left_anti"), f"{out_dir}/versions", batch_id)
        changed.unpersist()
        before.unpersist()

    return run_stream(rows, f"{out_dir}/_checkpoint", each, available_now=available_now)


def start_status_counts(spark: SparkSession, ledger_path: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the five gauges in ``<out_dir>/gauges``."""
    return _start_summary(spark, ledger_path, out_dir, "gauges", ["metric"], reports.status_counts, available_now)


def stream_status_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five status gauges, kept current as ledger rows arrive."""
    out_dir = out_dir or new_run_dir(spark, "gauges")
    run_to_end(start_status_counts(spark, table_glob(tables_dir, "ledger"), out_dir))
    return read_latest_batch(spark, f"{out_dir}/gauges")


def start_daily_outcome_summary(spark: SparkSession, ledger_path: str, out_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the daily outcome counts in ``<out_dir>/daily_outcome_summary``."""
    return _start_summary(spark, ledger_path, out_dir, "daily_outcome_summary", ["owner", "date"], reports.daily_outcome_summary, available_now)


def stream_daily_outcome_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per owner and creation day, submissions in progress, completed and failed, kept current as ledger rows arrive."""
    out_dir = out_dir or new_run_dir(spark, "daily")
    run_to_end(start_daily_outcome_summary(spark, table_glob(tables_dir, "ledger"), out_dir))
    return read_latest_batch(spark, f"{out_dir}/daily_outcome_summary")


def hourly_gauges(reached: DataFrame, start: datetime, as_of: datetime) -> DataFrame:
    """How many submissions were in each status at every full hour from ``start`` to ``as_of``.

    ``reached`` holds, per ``correlation_id``, the statuses in order of ``at``
    and ``step``; a null status ends the submission. Reaching a status adds one
    to it and takes one from the status before. Only these signed changes, summed
    per hour, are added up over time.
    """
    first, last = -(-to_micros(start) // HOUR), to_micros(as_of) // HOUR
    in_order = Window.partitionBy("correlation_id").orderBy("at", "step")
    signed = F.array(F.struct("status", F.lit(1).alias("change")), F.struct(F.lag("status").over(in_order).alias("status"), F.lit(-1).alias("change")))
    until = F.greatest(F.ceil(F.unix_micros("at") / F.lit(HOUR)), F.lit(first))
    moves = reached.select(until.alias("hour"), signed.alias("signed")).select("hour", F.inline("signed")).where("status is not null")
    changes = moves.where(F.col("hour") <= last).groupBy("hour", "status").agg(F.sum("change").alias("change"))
    statuses = F.explode(F.array(*map(F.lit, settings.STATUSES))).alias("status")
    hours = reached.sparkSession.range(first, last + 1).select(F.col("id").alias("hour"), statuses)
    counted = F.sum(F.coalesce("change", F.lit(0))).over(Window.partitionBy("status").orderBy("hour"))
    metric = F.format_string(settings.GAUGE_TEMPLATE.format(status="%s"), F.lower("status"))
    return hours.join(changes, ["hour", "status"], "left").select(F.timestamp_seconds(F.col("hour") * 3600).alias("at"), metric.alias("metric"), counted.cast("bigint").alias("count"))


def stream_gauge_history(
    spark: SparkSession,
    tables_dir: str,
    start: datetime = settings.DEFAULT_AS_OF,
    as_of: datetime = settings.DEFAULT_REPLAY_AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """The status gauges at every full hour, while the activity log moves the stored submissions on.

    Runs the lifecycle stream over ledger and log until caught up. Its current
    gauges are in ``<out_dir>/gauges`` after every micro-batch.
    """
    out_dir = out_dir or new_run_dir(spark, "gauge-history")
    rows = lifecycle.activity_rows(spark, tables_dir).where(F.coalesce("at", "last_updated") <= ts(as_of))
    run_to_end(lifecycle.start_lifecycle_stream(spark, rows, out_dir))
    states = lifecycle.current_states(spark, out_dir).where(lifecycle.falls_due(as_of))
    # What falls due after the last event, up to the moment of the report.
    due = replay.replay(states, spark.createDataFrame([], lifecycle.EVENT), as_of).where("cause is not null")
    stored = read_batches(spark, f"{out_dir}/stored", replay.STATE).select("correlation_id", F.col("since").alias("at"), "step", "status")
    changed = lifecycle.changes_written(spark, out_dir).select("correlation_id", "at", "step", F.col("to_status").alias("status"))
    return hourly_gauges(stored.unionByName(changed).unionByName(due.select("correlation_id", "at", "step", "status")), start, as_of)
