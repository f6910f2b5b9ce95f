"""Running streams with checkpoints and exactly-once batch outputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.sources.batches import read_batches, read_latest_batch, write_batch

__all__ = ["add_to_summary", "heartbeat", "read_batches", "read_latest_batch", "run_stream", "run_to_end", "state_before", "write_batch", "write_state"]


def heartbeat(spark: SparkSession) -> DataFrame:
    """A stream of moments, as column ``at``; joined to another stream, it makes batches run while no data arrives."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("at"))


# Every so many batches, a keyed state is written as a whole.
SNAPSHOT_EVERY = 20


def state_before(spark: SparkSession, folder: str, schema: str, key: str, batch_id: int) -> DataFrame:
    """The latest row of every key, as the batches before ``batch_id`` left it.

    Reads the last whole state and the changed rows since. ``schema`` names the
    columns as ``name type, name type``.
    """
    snapshot = max(0, batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    rows = read_batches(spark, folder, f"{schema}, batch bigint").where(F.col("batch").between(snapshot, batch_id - 1))
    if batch_id - 1 == snapshot:
        # The whole state alone has every key once.
        return rows.drop("batch")
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[c for c in rows.columns if c != "batch"]), "batch").alias("latest"))
    return latest.select("latest.*")


def write_state(changed: DataFrame, unchanged: DataFrame, folder: str, batch_id: int) -> None:
    """Keep a batch's changed rows, and every so often the unchanged ones too."""
    write_batch(changed.unionByName(unchanged) if batch_id % SNAPSHOT_EVERY == 0 else changed, folder, batch_id)


def add_to_summary(spark: SparkSession, folder: str, batch_id: int, keys: list[str], gained: DataFrame, lost: DataFrame) -> None:
    """Publish counts as the batch before left them, plus those of new row versions, less those of the old ones.

    ``gained`` and ``lost`` are the same summary of counts, made of the rows as
    they are now and as they were; every other row keeps its place in the sums.
    """
    counts = [c for c in gained.columns if c not in keys]
    before = read_batches(spark, folder, T.StructType([*gained.schema, T.StructField("batch", T.LongType())])).where(F.col("batch") == batch_id - 1).drop("batch")
    total = before.unionByName(gained).unionByName(lost.select(*keys, *[(-F.col(c)).alias(c) for c in counts])).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])
    write_batch(total.select(*gained.columns), folder, batch_id)


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed ``foreachBatch`` stream.

    With ``available_now`` the stream processes everything present and
    stops; otherwise it runs on the given processing-time trigger until
    stopped. Progress lives in ``checkpoint``, so a restart resumes there.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery, timeout_s: int | None = None) -> None:
    """Wait for an available-now stream to finish, however long it takes unless limited; raise its error if it failed."""
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception() is not None:
        raise query.exception()
