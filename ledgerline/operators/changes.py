"""Keyed changes to the ledger: inserts with two unique keys, updates, removals.

The ledger is immutable here: each operator returns the next ledger as a new
DataFrame, and the caller stores it at a new path. Changes are first reduced
to one per key with a partial aggregate, so a key named many times costs one
row in the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.schemas import LEDGER_COLUMNS
from ledgerline.session import cut, ts

# Undecided inserts that one task may settle in order.
SERIAL_ROWS = 200_000


def _overwrite(ledger: DataFrame, last: DataFrame, keys: list[str], as_of: datetime) -> DataFrame:
    """Apply one change per key: status and both failure columns, stamped as_of.

    A matched change overwrites even with null (null clears the column), so
    the match flag, not ``coalesce``, decides.
    """
    matched = F.col("_chg").isNotNull()
    joined = ledger.join(last.select(*keys, F.col("chg").alias("_chg")), keys, "left")
    return joined.select(
        *[
            F.when(matched, F.col(f"_chg.{c}")).otherwise(F.col(c)).alias(c)
            if c in ("status", "failure_type", "failure_reason")
            else (F.when(matched, ts(as_of)).otherwise(F.col(c)).alias(c) if c == "last_updated" else F.col(c))
            for c in LEDGER_COLUMNS
        ]
    )


def _last_change(changes: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    change = F.struct("status", "failure_type", "failure_reason")
    return changes.groupBy(*keys).agg(F.max_by(change, F.struct(*order)).alias("chg"))


def update_by_reference(ledger: DataFrame, changes: DataFrame, as_of: datetime = settings.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Overwrite status and failure columns of rows named by ``(owner, id)``.

    ``changes`` has owner, id, status, failure_type, failure_reason and seq;
    the change with the largest seq wins. Returns the next ledger and the
    changes whose key names no row. Nothing is ever inserted.
    """
    keys = ["owner", "id"]
    last = _last_change(changes, keys, ["seq"])
    misses = changes.join(ledger.select(*keys), keys, "left_anti")
    return _overwrite(ledger, last, keys, as_of), misses


def update_by_correlation(
    ledger: DataFrame, changes: DataFrame, order: list[str] | None = None, as_of: datetime = settings.DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """The same change keyed by correlation id; ``order`` names the sequence columns."""
    keys = ["correlation_id"]
    last = _last_change(changes, keys, order or ["seq"])
    misses = changes.join(ledger.select(*keys), keys, "left_anti")
    return _overwrite(ledger, last, keys, as_of), misses


def remove_items(ledger: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows named by ``(owner, id)``; unknown keys change nothing."""
    return ledger.join(keys.select("owner", "id"), ["owner", "id"], "left_anti")


def _insert_in_order(undecided: DataFrame) -> DataFrame:
    """Insert few candidates one by one, holding only the keys taken so far."""

    def insert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names: set[tuple[str, str]] = set()
        ids: set[str] = set()
        for batch in batches:
            accepted = []
            for name, correlation_id in zip(zip(batch["owner"], batch["id"]), batch["correlation_id"]):
                accepted.append(name not in names and correlation_id not in ids)
                if accepted[-1]:
                    names.add(name)
                    ids.add(correlation_id)
            yield pd.DataFrame({"candidate": batch["candidate"], "accepted": accepted})

    kind = undecided.schema["candidate"].dataType.simpleString()
    ordered = undecided.repartition(1).sortWithinPartitions("_ord").select("candidate", "owner", "id", "correlation_id")
    return ordered.mapInPandas(insert, f"candidate {kind}, accepted boolean")


def insert_decisions(ledger: DataFrame, candidates: DataFrame, order: list[str]) -> DataFrame:
    """Decide which candidates a one-by-one insert would accept.

    ``candidates`` has a unique ``candidate`` key, owner, id, correlation_id
    and the ``order`` columns. A candidate is accepted when neither its
    ``(owner, id)`` nor its correlation id is in the ledger or taken by an
    earlier accepted candidate.

    The serial rule is evaluated set-at-a-time in rounds. Candidates that
    clash with the ledger are rejected up front by two anti joins. Then, in
    each round, a candidate that comes first under both of its keys among the
    undecided ones is accepted (nothing earlier can block it), and every
    undecided candidate sharing a key with a newly accepted one is rejected
    (the accepted one is earlier). A frequent key is settled in one round,
    while a chain of candidates that each block the next would take a round for
    every second link. So once ``SERIAL_ROWS`` or fewer are undecided, one task
    inserts them in order. Each round's state is checkpointed to keep plans small.
    """
    sort_key = F.struct(*order, "candidate")
    cands = candidates.select("candidate", "owner", "id", "correlation_id", sort_key.alias("_ord"))
    clash = cands.join(ledger.select("owner", "id"), ["owner", "id"], "left_semi").select("candidate").unionByName(
        cands.join(ledger.select("correlation_id"), "correlation_id", "left_semi").select("candidate")
    )
    undecided = cands.join(clash, "candidate", "left_anti")
    decided = clash.distinct().select("candidate", F.lit(False).alias("accepted"))
    accepted_parts = []
    while True:
        undecided = cut(undecided)
        if accepted_parts and undecided.limit(SERIAL_ROWS + 1).count() <= SERIAL_ROWS or undecided.isEmpty():
            decided = decided.unionByName(_insert_in_order(undecided))
            break
        first_ref = undecided.groupBy("owner", "id").agg(F.min("_ord").alias("_f1"))
        first_corr = undecided.groupBy("correlation_id").agg(F.min("_ord").alias("_f2"))
        winners = cut(
            undecided.join(first_ref, ["owner", "id"])
            .join(first_corr, "correlation_id")
            .where((F.col("_ord") == F.col("_f1")) & (F.col("_ord") == F.col("_f2")))
            .select("candidate", "owner", "id", "correlation_id")
        )
        accepted_parts.append(winners.select("candidate"))
        rest = undecided.join(winners.select("candidate"), "candidate", "left_anti")
        losers = rest.join(winners.select("owner", "id"), ["owner", "id"], "left_semi").select("candidate").unionByName(
            rest.join(winners.select("correlation_id"), "correlation_id", "left_semi").select("candidate")
        ).distinct()
        decided = decided.unionByName(losers.select("candidate", F.lit(False).alias("accepted")))
        undecided = rest.join(losers, "candidate", "left_anti")
    for part in accepted_parts:
        decided = decided.unionByName(part.select("candidate", F.lit(True).alias("accepted")))
    return decided


def insert_unique(ledger: DataFrame, rows: DataFrame, order: list[str], as_of: datetime = settings.DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Append new ledger rows, rejecting repeats of either unique key.

    ``rows`` holds full ledger columns plus a unique ``candidate`` column and
    the ``order`` columns. Returns the next ledger (accepted rows appended
    with ``last_updated`` stamped) and the decision per candidate.
    """
    decisions = insert_decisions(ledger, rows, order)
    accepted = rows.join(decisions.where("accepted"), "candidate", "left_semi").withColumn("last_updated", ts(as_of))
    return ledger.unionByName(accepted.select(*LEDGER_COLUMNS)), decisions
