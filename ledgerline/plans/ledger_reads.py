"""Ledger reads as runnable jobs: scan, export, filters and listings.

Each job takes a Spark session and the folder holding the input tables and
returns a lazy DataFrame. Parameters default to the values a routine run
uses; pass others as keyword arguments.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerline import settings
from ledgerline.operators import filters, paging
from ledgerline.plans.common import AS_OF_SQL, SCANNED_LEDGER_SQL, scanned_ledger, with_ledger
from ledgerline.sources import ledger as ledger_source
from ledgerline.sources.tables import read_table


def ledger_scan(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed ledger rows; unknown spellings go to the quarantine when a path is given."""
    accepted, rejected = ledger_source.ledger_scan(read_table(spark, tables_dir, "ledger"))
    if quarantine_path:
        ledger_source.write_quarantine(rejected, quarantine_path)
    return accepted


LEDGER_SCAN_SQL = SCANNED_LEDGER_SQL


def ledger_export(spark: SparkSession, tables_dir: str, table_path: str | None = None, documents_path: str | None = None) -> DataFrame:
    """The ledger as JSON documents keyed by correlation id and creation day.

    With paths given it also writes the day-partitioned table and the JSON
    lines.
    """
    ledger = scanned_ledger(spark, tables_dir)
    if table_path:
        ledger_source.write_ledger_table(ledger, table_path)
    if documents_path:
        ledger_source.write_ledger_documents(ledger, documents_path)
    return ledger_source.ledger_documents(ledger)


def filter_by_status(spark: SparkSession, tables_dir: str, owner: str | None = None, statuses: Iterable[str] = ()) -> DataFrame:
    """An owner's rows (every owner by default) in any of ``statuses``, matched ignoring case; none given means all."""
    return filters.filter_by_status(scanned_ledger(spark, tables_dir), owner, statuses)


def filter_by_failure_type(spark: SparkSession, tables_dir: str, owner: str | None = None, words: Iterable[str] = ()) -> DataFrame:
    """Rows by failure: ``none``, ``set`` or listed failure types; none given means no filter."""
    return filters.filter_by_failure_type(scanned_ledger(spark, tables_dir), owner, words)


def filter_by_created_day(spark: SparkSession, tables_dir: str, day: date, owner: str | None = None) -> DataFrame:
    """Rows created on one UTC day."""
    return filters.filter_by_created_day(scanned_ledger(spark, tables_dir), day, owner)


def lookup_by_reference(spark: SparkSession, tables_dir: str, keys_path: str) -> DataFrame:
    """Rows named by the ``owner`` and ``id`` columns of a Parquet table."""
    return filters.lookup_by_reference(scanned_ledger(spark, tables_dir), spark.read.parquet(keys_path))


def lookup_by_correlation(spark: SparkSession, tables_dir: str, keys_path: str) -> DataFrame:
    """Rows named by the ``correlation_id`` column of a Parquet table."""
    return filters.lookup_by_correlation(scanned_ledger(spark, tables_dir), spark.read.parquet(keys_path))


def list_page(
    spark: SparkSession,
    tables_dir: str,
    owner: str,
    statuses: Iterable[str] = (),
    failure_words: Iterable[str] = (),
    day: date | None = None,
    limit: int | str = settings.PAGE_SIZE,
    offset: int | str = 0,
) -> DataFrame:
    """One page of an owner's submissions, newest first, with the number of all that match."""
    return paging.list_page(scanned_ledger(spark, tables_dir), owner, statuses, failure_words, day, int(limit), int(offset))


def timed_out_items(spark: SparkSession, tables_dir: str, owner: str | None = None) -> DataFrame:
    return filters.timed_out_items(scanned_ledger(spark, tables_dir), owner)


TIMED_OUT_ITEMS_SQL = with_ledger("SELECT * FROM l WHERE status = 'Completed' AND failure_type = 'timeout'")


def expire_items(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    return filters.expire_items(scanned_ledger(spark, tables_dir), as_of)


EXPIRE_ITEMS_SQL = with_ledger(f"SELECT * FROM l WHERE created > {AS_OF_SQL} - INTERVAL 30 DAY")


def first_pages_all_owners(spark: SparkSession, tables_dir: str, limit: int = settings.PAGE_SIZE) -> DataFrame:
    return paging.first_pages_all_owners(scanned_ledger(spark, tables_dir), limit)


FIRST_PAGES_ALL_OWNERS_SQL = with_ledger(
    """
SELECT * FROM (
  SELECT owner,
         row_number() OVER (PARTITION BY owner ORDER BY created DESC, id ASC) AS rank,
         id, status, failure_type, failure_reason, last_updated,
         count(*) OVER (PARTITION BY owner) AS total
  FROM l
) WHERE rank <= 50
"""
)


def due_items(spark: SparkSession, tables_dir: str, status: str = settings.SUBMITTED, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    return paging.due_items(scanned_ledger(spark, tables_dir), status, as_of)


DUE_ITEMS_SQL = with_ledger(
    f"""
SELECT *, row_number() OVER (ORDER BY last_updated, correlation_id) AS position
FROM l
WHERE status = 'Submitted' AND (locked_at IS NULL OR locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND)
"""
)


def due_batches(spark: SparkSession, tables_dir: str, as_of: datetime = settings.DEFAULT_AS_OF, n: int = settings.DUE_BATCH_SIZE) -> DataFrame:
    return paging.due_batches(scanned_ledger(spark, tables_dir), as_of, n)


DUE_BATCHES_SQL = with_ledger(
    f"""
SELECT status, position, correlation_id, owner, id, last_updated FROM (
  SELECT *, row_number() OVER (PARTITION BY status ORDER BY last_updated, correlation_id) AS position
  FROM l
  WHERE status IN ('Submitted', 'Processed', 'Failed')
    AND (locked_at IS NULL OR locked_at < {AS_OF_SQL} - INTERVAL 30 SECOND)
) WHERE position <= 10
"""
)
