"""Finding when a destination was down: unbroken runs of failed sends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import settings

EXCHANGE = "exchange"

# Attempts are ordered within hours, so that a busy destination is many tasks.
HOUR_MICROS = 3_600_000_000


def send_attempts(outcomes: DataFrame, ledger: DataFrame) -> DataFrame:
    """``(destination, micros, correlation_id, ok)`` per attempt; log rows equal in every column count once.

    The exchange is one destination and every callback URL is one. Callbacks
    of submissions that the ledger does not hold are left out.
    """
    distinct = outcomes.dropDuplicates()
    ok = lambda channel: F.coalesce(F.col("response_code") == settings.SUCCESS_CODES[channel], F.lit(False)).alias("ok")
    micros = F.unix_micros("attempted_at").alias("micros")
    exchange = distinct.where(F.col("channel") == settings.CHANNEL_FILE_READY)
    callbacks = distinct.where(F.col("channel") == settings.CHANNEL_CALLBACK)
    urls = ledger.select("correlation_id", "callback_url").dropDuplicates(["correlation_id"])
    return exchange.select(F.lit(EXCHANGE).alias("destination"), micros, "correlation_id", ok(settings.CHANNEL_FILE_READY)).unionByName(
        callbacks.join(urls, "correlation_id").select(F.col("callback_url").alias("destination"), micros, "correlation_id", ok(settings.CHANNEL_CALLBACK))
    )


def delivery_outages(attempts: DataFrame, max_failures: int = 10) -> DataFrame:
    """Runs of at least ``max_failures`` failures of a destination with no success between them.

    Every attempt is assigned to the last success before it. Failures that
    share one are a run, and the success that shares it ends the run. The
    last success is found within the attempt's hour or, failing that, among
    one row per destination and hour. Failures at the instant of a success
    are left out.
    """
    hour = F.floor(F.col("micros") / HOUR_MICROS)
    success = F.when(F.col("ok"), F.col("micros"))
    rows = attempts.withColumn("hour", hour)
    within = Window.partitionBy("destination", "hour").orderBy("micros")
    hours = rows.groupBy("destination", "hour").agg(F.max(success).alias("latest"))
    earlier = Window.partitionBy("destination").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("destination", "hour", F.max("latest").over(earlier).alias("carried"))
    marked = rows.withColumns(
        {"before": F.max(success).over(within.rangeBetween(Window.unboundedPreceding, -1)), "same": F.max(success).over(within.rangeBetween(0, 0))}
    ).where(F.col("ok") | F.col("same").isNull())
    runs = marked.join(hours, ["destination", "hour"]).withColumn("before", F.coalesce("before", "carried"))
    failed = lambda column: F.when(~F.col("ok"), F.col(column))
    found = runs.groupBy("destination", "before").agg(
        F.timestamp_micros(F.min(failed("micros"))).alias("started"),
        F.timestamp_micros(F.max(failed("micros"))).alias("ended"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.count_distinct(failed("correlation_id")).alias("submissions"),
        F.timestamp_micros(F.min(success)).alias("recovered_at"),
    )
    return found.where(F.col("failures") >= max_failures).drop("before")
