"""Uploaded files read from a folder, matched to a manifest of request parts.

A manifest row names a request's part (request id, position, part kind, file
name, declared type, size and path). The bytes come from Spark's
``binaryFile`` source. That source skips empty files and names starting
with ``_`` or ``.``, so names, types and sizes are taken from the manifest,
an empty listed file gets empty bytes, and any listed non-empty file that
was not read is reported as missing rather than silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_part_files(spark: SparkSession, manifest: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Return (parts, missing): parts in the ``request_parts`` layout, and manifest rows without bytes.

    ``manifest`` has request_id, position, part, name, content_type, size and
    path (relative to ``root``).
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path").alias("_abs"), "content")
    )
    base = root.rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    listed = manifest.withColumn("_rel", F.regexp_replace("path", r"^/+", ""))
    local = F.regexp_replace("_abs", r"^file:", "")
    read = files.withColumn("_rel", F.substring(local, len(base) + 2, 1 << 30))
    joined = listed.join(read.select("_rel", "content"), "_rel", "left")
    empty = F.unhex(F.lit(""))
    have = F.col("content").isNotNull() | (F.col("size") == F.lit(0))
    parts = joined.where(have).select(
        "request_id", "position", "part", "name", "content_type", F.coalesce(F.col("content"), empty).alias("content")
    )
    missing = joined.where(~have).select("request_id", "position", "part", "name", "path")
    return parts, missing
