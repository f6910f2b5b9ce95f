"""Continuous typing of the notification feed, with a quarantine for bad rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import types as T

from ledgerline.schemas import NOTIFICATIONS
from ledgerline.session import new_run_dir
from ledgerline.sources import notifications as feed
from ledgerline.sources.tables import stream_table, table_glob
from ledgerline.streaming.common import read_batches, run_stream, run_to_end, write_batch

REJECTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_notification_stream(
    spark: SparkSession, feed_path: str, out_dir: str, available_now: bool = True, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Type feed files as they arrive into ``<out_dir>/notifications``.

    Rejected rows go to ``<out_dir>/notification_quarantine`` with their
    reason. Progress is kept in ``<out_dir>/_checkpoint``; restarting with the
    same ``out_dir`` resumes after the last finished batch.
    """
    source = stream_table(spark, feed_path, "notification_feed", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_feed(batch).persist()
        write_batch(feed.valid_notifications(classified), f"{out_dir}/notifications", batch_id)
        write_batch(feed.rejected_notifications(classified), f"{out_dir}/notification_quarantine", batch_id)
        classified.unpersist()

    return run_stream(source, f"{out_dir}/_checkpoint", each, available_now=available_now)


def notifications_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/notifications", NOTIFICATIONS).select(*NOTIFICATIONS.fieldNames())


def rejects_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/notification_quarantine", REJECTS).select(*REJECTS.fieldNames())


def stream_notifications(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the feed stream over the table until caught up; return the typed rows."""
    out_dir = out_dir or new_run_dir(spark, "notifications")
    run_to_end(start_notification_stream(spark, table_glob(tables_dir, "notification_feed"), out_dir))
    return notifications_written(spark, out_dir)
