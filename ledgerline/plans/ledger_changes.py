"""Keyed changes to the ledger as runnable jobs.

The changes come as a Parquet table at a path of their own; each job returns
the next ledger, which the caller stores at a new path.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline import settings
from ledgerline.operators import changes
from ledgerline.plans.common import scanned_ledger


def update_by_reference(spark: SparkSession, tables_dir: str, changes_path: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Overwrite status and failure of the rows named by ``owner`` and ``id``; the largest ``seq`` wins."""
    return changes.update_by_reference(scanned_ledger(spark, tables_dir), spark.read.parquet(changes_path), as_of)[0]


def update_by_correlation(spark: SparkSession, tables_dir: str, changes_path: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Overwrite status and failure of the rows named by ``correlation_id``; the largest ``seq`` wins."""
    return changes.update_by_correlation(scanned_ledger(spark, tables_dir), spark.read.parquet(changes_path), as_of=as_of)[0]


def remove_items(spark: SparkSession, tables_dir: str, keys_path: str) -> DataFrame:
    """Drop the rows named by ``owner`` and ``id``."""
    return changes.remove_items(scanned_ledger(spark, tables_dir), spark.read.parquet(keys_path))
