"""Selections over the ledger: key lookups, status, failure and day filters."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.session import ts


def _owner_is(owner: str | None) -> Column:
    return F.lit(True) if owner is None else (F.col("owner") == F.lit(owner))


def lookup_by_reference(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Full ledger rows for a table of ``(owner, id)`` keys; misses give nothing.

    A semi join returns each row once however many keys name it. Catalyst
    picks broadcast or sort-merge from the key table's size.
    """
    return ledger.join(keys.select("owner", "id"), on=["owner", "id"], how="left_semi")


def lookup_by_correlation(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Full ledger rows for a table of correlation ids; misses give nothing."""
    return ledger.join(keys.select("correlation_id"), on="correlation_id", how="left_semi")


def _listed(words: Iterable[str]) -> list[str]:
    """The words as a list; a single word may be given bare."""
    return [words] if isinstance(words, str) else list(words)


def status_predicate(statuses: Iterable[str]) -> Column:
    """Status filter matched ignoring case; an empty list matches every row."""
    wanted = {s.lower() for s in _listed(statuses)}
    if not wanted:
        return F.lit(True)
    # Ledger rows have exact spellings, so the filter reaches the scan.
    return F.col("status").isin([s for s in settings.STATUSES if s.lower() in wanted])


def filter_by_status(ledger: DataFrame, owner: str | None = None, statuses: Iterable[str] = ()) -> DataFrame:
    """An owner's rows (every owner when ``owner`` is None) in any of ``statuses``."""
    return ledger.where(_owner_is(owner) & status_predicate(statuses))


def failure_predicate(words: Iterable[str]) -> Column:
    """Failure filter: ``none`` beats ``set``, which beats named failure types.

    A word that is not ``none``, ``set`` or a known failure type is an error,
    but only when neither ``none`` nor ``set`` is present.
    """
    words = _listed(words)
    if not words:
        return F.lit(True)
    if "none" in words:
        return F.col("failure_type").isNull()
    if "set" in words:
        return F.col("failure_type").isNotNull()
    unknown = sorted(set(words) - set(settings.FAILURE_TYPES))
    if unknown:
        raise ValueError(f"unknown failure types: {', '.join(unknown)}")
    return F.col("failure_type").isin(*words)


def filter_by_failure_type(ledger: DataFrame, owner: str | None = None, words: Iterable[str] = ()) -> DataFrame:
    return ledger.where(_owner_is(owner) & failure_predicate(words))


def day_bounds(day: date) -> tuple[datetime, datetime]:
    start = datetime.combine(day, time(0), tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def created_day_predicate(day: date | None) -> Column:
    """``created`` within one UTC day, start included and end excluded.

    Written as a range on the raw column so that it is pushed into the
    Parquet scan and prunes row groups.
    """
    if day is None:
        return F.lit(True)
    start, end = day_bounds(day)
    return (F.col("created") >= ts(start)) & (F.col("created") < ts(end))


def filter_by_created_day(ledger: DataFrame, day: date, owner: str | None = None) -> DataFrame:
    return ledger.where(_owner_is(owner) & created_day_predicate(day))


def timed_out_predicate() -> Column:
    return (F.col("status") == F.lit(settings.COMPLETED)) & (F.col("failure_type") == F.lit(settings.FAILURE_TIMEOUT))


def timed_out_items(ledger: DataFrame, owner: str | None = None) -> DataFrame:
    """Rows completed after a timeout; rows still ``Failed`` are left out."""
    return ledger.where(_owner_is(owner) & timed_out_predicate())


def expire_items(ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Rows younger than the 30-day retention; a row exactly 30 days old goes."""
    return ledger.where(F.col("created") > ts(as_of - settings.RETENTION))


def due_predicate(as_of: datetime) -> Column:
    """A row is due for sending when unlocked or its lock is over 30 s old."""
    return F.col("locked_at").isNull() | (F.col("locked_at") < ts(as_of - settings.LOCK_TTL))


def locked_predicate(as_of: datetime) -> Column:
    """A row refuses notifications while its lock is under 30 s old.

    Exactly 30 s is not locked, yet also not due: the two tests differ.
    """
    return F.col("locked_at").isNotNull() & (F.col("locked_at") > ts(as_of - settings.LOCK_TTL))
