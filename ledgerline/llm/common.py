"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import new_run_dir

# Documents differ a thousandfold in length, so batches for Python are bounded
# by bytes, not only by rows.
ARROW_BATCH_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Cap the bytes of text that Python workers receive at once."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES))


def written(df: DataFrame, label: str) -> DataFrame:
    """Store an intermediate table in the shared working folder and read it back.

    Later steps that read it several times compute it once, and a lost
    executor costs a re-read rather than the whole lineage.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, most: int) -> list[Row]:
    """At most ``most`` different rows, always the same ones, in the order of their hashes.

    Hashes are compared first and only the chosen rows sent to the driver;
    sorting whole rows would send it as many from every task.
    """
    keyed = rows.select(F.xxhash64(*rows.columns).alias("hash"), F.struct("*").alias("row"))
    chosen = [r.hash for r in keyed.select("hash").distinct().orderBy("hash").limit(most).collect()]
    if not chosen:
        return []
    found = keyed.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.first("row").alias("row"))
    return [r.row for r in sorted(found.collect(), key=lambda r: r.hash)]
