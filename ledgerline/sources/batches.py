"""Outputs written one folder per batch, so a replayed batch rewrites its own rows.

A job or micro-batch writes each output to ``<folder>/batch=<id>``. Running
the same batch again replaces that folder as a whole, so every row lands
exactly once however often a batch is retried, and readers see all batches
(or only the newest, for published snapshots) through partition discovery.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _nothing_written(error: AnalysisException) -> bool:
    """Whether a read failed only because its folder is missing or holds no files."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_batch(df: DataFrame, folder: str, batch_id) -> None:
    """Write one batch's rows to ``<folder>/batch=<batch_id>``, replacing a previous attempt."""
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def batch_written(spark: SparkSession, folder: str, batch_id) -> bool:
    """Whether a batch has stored its rows, even if it had none."""
    try:
        spark.read.parquet(f"{folder}/batch={batch_id}")
    except AnalysisException as error:
        if not _nothing_written(error):
            raise
        return False
    return True


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All rows written by :func:`write_batch`; empty when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if not _nothing_written(error):
            raise
        # With a limit of zero the optimizer knows that there are no rows, and joins with them move none.
        return spark.createDataFrame([], schema).limit(0)


def read_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the newest batch folder: the current published snapshot."""
    rows = spark.read.parquet(folder)
    latest = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.col("batch") == F.lit(latest)).drop("batch")


def other_batches(spark: SparkSession, folder: str, batch_id: str, keep_batch: bool = False) -> DataFrame | None:
    """Rows written by any batch but ``batch_id``, or None when there are none yet."""
    try:
        rows = spark.read.parquet(folder)
    except AnalysisException as error:
        if not _nothing_written(error):
            raise
        return None
    rows = rows.where(F.col("batch").cast("string") != F.lit(str(batch_id)))
    return rows if keep_batch else rows.drop("batch")
