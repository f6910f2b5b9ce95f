"""Continuous dispatch: keep the Submitted, Processed and Failed backlogs drained.

Ledger rows arrive as a stream. Every micro-batch takes the new rows plus the
rows still held from earlier batches, builds a file-ready message for each
due Submitted row and a callback for each due Processed or Failed row, and
keeps the rows whose lock is still fresh in a held table for a later batch.
With a ``send`` function the messages are also delivered on the executors
and one outcome per message is recorded. Outputs are written per batch, so a
replayed batch rewrites its own rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline import settings
from ledgerline.operators import messages
from ledgerline.operators.filters import due_predicate
from ledgerline.schemas import LEDGER, LEDGER_COLUMNS
from ledgerline.session import new_run_dir, ts
from ledgerline.sources.ledger import accept_ledger
from ledgerline.sources.tables import stream_table, table_glob
from ledgerline.streaming.common import heartbeat, read_batches, run_stream, run_to_end, write_batch

MESSAGES = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("correlation_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


HELD = T.StructType(LEDGER.fields + [T.StructField("batch", T.LongType())])


def dispatch_messages(rows: DataFrame, as_of: datetime) -> DataFrame:
    """File-ready and callback messages for the due rows among ``rows``."""
    file_ready = messages.file_ready_json(messages.file_ready_outbox(rows, as_of)).select(
        F.lit(settings.CHANNEL_FILE_READY).alias("channel"),
        "correlation_id",
        F.lit(settings.SUBMITTED).alias("status"),
        F.lit(None).cast("string").alias("url"),
        "body",
    )
    callbacks = messages.callback_outbox(rows, as_of).select(
        F.lit(settings.CHANNEL_CALLBACK).alias("channel"), "correlation_id", "status", "url", "body"
    )
    return file_ready.unionByName(callbacks)


def start_dispatch_stream(
    spark: SparkSession,
    ledger_path: str,
    out_dir: str,
    as_of: Callable[[int], datetime] | datetime | None = None,
    send: messages.Send | None = None,
    available_now: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Dispatch due rows as ledger rows arrive.

    ``as_of`` is the moment of each batch: a fixed moment, or a function of
    the batch id (for example the trigger time recorded by the caller).

    With ``every``, such as ``"30 seconds"``, the stream runs until stopped
    and starts a batch at that interval even when no row arrives, so that held
    and failed rows go out once their lock has passed; the moment is then the
    current time by default. A stream is restarted with or without ``every``
    as it was begun.
    """
    rows = accept_ledger(stream_table(spark, ledger_path, "ledger"))
    if every:
        rows = rows.unionByName(heartbeat(spark).select(F.lit(None).cast("string").alias("correlation_id")), allowMissingColumns=True)
    held_dir = f"{out_dir}/held"

    def each(batch: DataFrame, batch_id: int) -> None:
        moment = as_of(batch_id) if callable(as_of) else as_of or (datetime.now(timezone.utc) if every else settings.DEFAULT_AS_OF)
        # Exactly the rows the previous batch held, also when this batch is replayed.
        earlier = read_batches(spark, held_dir, HELD).where(F.col("batch") == F.lit(batch_id - 1))
        fresh = batch.where("correlation_id is not null").select(*LEDGER_COLUMNS)
        # A newer version of a held row replaces it.
        pool = fresh.unionByName(earlier.select(*LEDGER_COLUMNS).join(fresh.select("correlation_id"), "correlation_id", "left_anti"))
        pool = pool.where(F.col("status").isin(*settings.SENDABLE_STATUSES)).persist()
        out = dispatch_messages(pool, moment)
        write_batch(out, f"{out_dir}/messages", batch_id)
        held = pool.where(~due_predicate(moment))
        if send is not None:
            for channel in (settings.CHANNEL_FILE_READY, settings.CHANNEL_CALLBACK):
                sent = messages.deliver(out.where(F.col("channel") == F.lit(channel)), channel, send, moment)
                folder = f"{out_dir}/outcomes/channel={channel}"
                write_batch(sent, folder, batch_id)
                # A failed send locks its row; it is due again when the lock has passed.
                accepted = F.coalesce(F.col("response_code") == settings.SUCCESS_CODES[channel], F.lit(False))
                failed = spark.read.schema(messages.OUTCOME_SCHEMA).parquet(f"{folder}/batch={batch_id}").where(~accepted)
                held = held.unionByName(pool.join(failed.select("correlation_id"), "correlation_id", "left_semi").select(*LEDGER_COLUMNS).withColumn("locked_at", ts(moment)))
        write_batch(held.select(*LEDGER_COLUMNS), held_dir, batch_id)
        pool.unpersist()

    return run_stream(rows, f"{out_dir}/_checkpoint", each, available_now=available_now and not every, processing_time=every)


def messages_written(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/messages", MESSAGES).select(*MESSAGES.fieldNames())


def stream_dispatch(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dispatch the ledger table as a stream until caught up; return the messages."""
    out_dir = out_dir or new_run_dir(spark, "dispatch")
    run_to_end(start_dispatch_stream(spark, table_glob(tables_dir, "ledger"), out_dir))
    return messages_written(spark, out_dir)
