"""Ordered listings: paged lists, first pages per owner and send queues."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import settings
from ledgerline.functions.ordering import row_numbers
from ledgerline.operators.filters import created_day_predicate, due_predicate, failure_predicate, status_predicate

LIST_ITEM = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("failure_type", T.StringType()),
        T.StructField("failure_reason", T.StringType()),
        T.StructField("last_updated", T.TimestampType()),
    ]
)


def list_page(
    ledger: DataFrame,
    owner: str,
    statuses: Iterable[str] = (),
    failure_words: Iterable[str] = (),
    day: date | None = None,
    limit: int = settings.PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """One page of an owner's filtered list, newest first, with the total.

    The total is an aggregate over every match, so it survives an offset past
    the end. The page is a top-k (``TakeOrderedAndProject``): each task keeps
    at most ``offset + limit`` rows, so no task ever sorts the whole list.
    Both sides are single-row aggregates, combined by a union.
    """
    matches = ledger.where(
        (F.col("owner") == F.lit(owner))
        & status_predicate(statuses)
        & failure_predicate(failure_words)
        & created_day_predicate(day)
    ).select("id", "status", "failure_type", "failure_reason", "last_updated", "created")
    page = matches.orderBy(F.col("created").desc(), F.col("id").asc()).offset(offset).limit(limit)
    keyed = F.struct(
        (-F.unix_micros("created")).alias("k1"),
        F.col("id").alias("k2"),
        F.struct("id", "status", "failure_type", "failure_reason", "last_updated").alias("item"),
    )
    items = F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["item"])
    total_row = matches.agg(F.count(F.lit(1)).alias("total"), F.lit(None).cast(T.ArrayType(LIST_ITEM)).alias("items"))
    page_row = page.agg(F.lit(0).cast("bigint").alias("total"), items.alias("items"))
    return total_row.unionByName(page_row).agg(
        F.sum("total").cast("bigint").alias("total"),
        F.first("items", ignorenulls=True).alias("items"),
    )


def first_pages_all_owners(ledger: DataFrame, limit: int = settings.PAGE_SIZE) -> DataFrame:
    """The first page of every owner's list, ranked newest first, with totals.

    ``row_number`` under a rank filter becomes a ``WindowGroupLimit``: each
    map task keeps its own top ``limit`` rows per owner before the shuffle,
    so even a very large owner sends at most ``limit`` rows per task.
    """
    w = Window.partitionBy("owner").orderBy(F.col("created").desc(), F.col("id").asc())
    ranked = (
        ledger.select("owner", "id", "status", "failure_type", "failure_reason", "last_updated", "created")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(limit))
    )
    totals = ledger.groupBy("owner").agg(F.count(F.lit(1)).alias("total"))
    return ranked.join(totals, "owner").select(
        "owner",
        F.col("rank").cast("bigint").alias("rank"),
        "id",
        "status",
        "failure_type",
        "failure_reason",
        "last_updated",
        "total",
    )


def due_rows(ledger: DataFrame, status: str, as_of: datetime) -> DataFrame:
    return ledger.where((F.col("status") == F.lit(status)) & due_predicate(as_of))


def due_items(ledger: DataFrame, status: str, as_of: datetime = settings.DEFAULT_AS_OF) -> DataFrame:
    """Every due row of one status, numbered from the oldest update.

    Positions are exact and gap-free, computed by range partitioning rather
    than a single-partition window, so a large backlog is numbered in
    parallel.
    """
    if status not in settings.STATUSES:
        raise ValueError(f"unknown status: {status!r}")
    return row_numbers(due_rows(ledger, status, as_of), ["last_updated", "correlation_id"], name="position")


def due_batches(ledger: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF, n: int = settings.DUE_BATCH_SIZE) -> DataFrame:
    """The ``n`` oldest due rows of each sendable status."""
    w = Window.partitionBy("status").orderBy("last_updated", "correlation_id")
    return (
        ledger.where(F.col("status").isin(*settings.SENDABLE_STATUSES) & due_predicate(as_of))
        .select("status", "correlation_id", "owner", "id", "last_updated")
        .withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= F.lit(n))
        .select("status", F.col("position").cast("bigint").alias("position"), "correlation_id", "owner", "id", "last_updated")
    )
