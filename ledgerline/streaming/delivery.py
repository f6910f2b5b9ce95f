"""Delivery as one closed loop: send what is due, take in the answers, go on until each owner is told.

The lifecycle stream does the work. After each batch it sends a message for
every submission that is due, and the answers are events of the next batch:
an accepted file-ready message forwards its submission, a notification makes
it due for its owner's callback, and an accepted callback completes it. A
failed message locks its submission and goes out again when the lock has
passed. Nothing but the stream's own folder connects the steps.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import settings
from ledgerline.operators import messages, replay
from ledgerline.operators.filters import due_predicate
from ledgerline.schemas import LEDGER, LEDGER_COLUMNS
from ledgerline.sources.batches import batch_written, read_batches, write_batch
from ledgerline.streaming.dispatch import dispatch_messages

# What a message needs of the stored row besides the submission's state.
PARCEL = ["callback_url", "object_summary"]


def answers(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """The answers to what the batch before ``batch_id`` sent, as events."""
    sent = read_batches(spark, f"{out_dir}/outcomes", T.StructType([*messages.OUTCOME_SCHEMA, T.StructField("batch", T.LongType())])).where(F.col("batch") == batch_id - 1)
    return replay.send_events(sent.select("correlation_id", F.col("attempted_at").alias("at"), F.lit(0).alias("seq"), F.col("channel").alias("kind"), "response_code"))


def send_due(spark: SparkSession, states: DataFrame, out_dir: str, batch_id: int, moment: datetime, send: messages.Send) -> None:
    """Send a message for every due submission and keep its answer in ``<out_dir>/outcomes``.

    Messages are kept in ``<out_dir>/messages``. A batch that runs again after
    its answers were stored sends nothing.
    """
    if batch_written(spark, f"{out_dir}/outcomes", batch_id):
        return
    kinds = [f"{f.name} {f.dataType.simpleString()}" for f in LEDGER.fields if f.name in PARCEL]
    parcels = read_batches(spark, f"{out_dir}/parcels", f"correlation_id string, {', '.join(kinds)}, batch bigint")
    latest = parcels.groupBy("correlation_id").agg(F.max_by(F.struct(*PARCEL), "batch").alias("parcel")).select("correlation_id", "parcel.*")
    due = states.where(F.col("status").isin(*settings.SENDABLE_STATUSES) & due_predicate(moment))
    write_batch(dispatch_messages(due.join(latest, "correlation_id").select(*LEDGER_COLUMNS), moment), f"{out_dir}/messages", batch_id)
    # Read back, so that the messages sent are those on record.
    outbox = spark.read.parquet(f"{out_dir}/messages/batch={batch_id}")
    sent = [messages.deliver(outbox.where(F.col("channel") == channel), channel, send, moment) for channel in (settings.CHANNEL_FILE_READY, settings.CHANNEL_CALLBACK)]
    write_batch(sent[0].unionByName(sent[1]), f"{out_dir}/outcomes", batch_id)
