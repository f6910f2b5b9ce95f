"""Continuous intake: each micro-batch of requests runs the batch intake job.

The intake job remembers handled deliveries and accepted keys in its output
folder, so a delivery seen again in a later batch, or a batch replayed after
a restart, adds nothing, and keys accepted earlier count as taken.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerline import settings
from ledgerline.plans.intake import run_intake
from ledgerline.session import new_run_dir
from ledgerline.sources.tables import read_table, stream_table, table_glob
from ledgerline.streaming.common import run_stream, run_to_end


def start_intake_stream(
    spark: SparkSession,
    requests_path: str,
    tables_dir: str,
    out_dir: str,
    as_of: datetime = settings.DEFAULT_AS_OF,
    store_root: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Admit requests as they arrive.

    Uploaded files and the ledger are opened anew for every micro-batch, so
    that files which arrive after the start are seen, and only the files of
    the batch's own requests are screened.
    """
    source = stream_table(spark, requests_path, "requests", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        own = batch.select("request_id").distinct()
        parts = read_table(spark, tables_dir, "request_parts").join(own, "request_id", "left_semi")
        run_intake(spark, batch, parts, read_table(spark, tables_dir, "ledger"), as_of, out_dir, store_root, batch_id=f"s{batch_id:012d}")

    return run_stream(source, f"{out_dir}/_checkpoint", each, available_now=available_now)


def stream_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run intake over the requests table as a stream until caught up."""
    out_dir = out_dir or new_run_dir(spark, "intake")
    run_to_end(start_intake_stream(spark, table_glob(tables_dir, "requests"), tables_dir, out_dir))
    return spark.read.parquet(f"{out_dir}/intake_results").drop("batch")
