"""Ledger filters against plain-Python filtering of the same rows."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
import pytest

from ledgerline.plans import ledger_reads

KNOWN = {"Submitted", "Forwarded", "Processed", "Failed", "Completed"}


def scanned(folder: str) -> list[dict]:
    rows = pq.read_table(os.path.join(folder, "ledger.parquet")).to_pylist()
    return [r for r in rows if r["status"] in KNOWN and r["failure_type"] in (None, "sdes", "timeout")]


def ids(rows) -> list[str]:
    return sorted(r["correlation_id"] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_filters(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    rows = scanned(d)
    owner = sorted({r["owner"] for r in rows})[0]

    got = ids(ledger_reads.filter_by_status(spark, d, statuses=("failed", "PROCESSED")).collect())
    assert got == ids(r for r in rows if r["status"].lower() in ("failed", "processed"))
    got = ids(ledger_reads.filter_by_status(spark, d, owner=owner).collect())
    assert got == ids(r for r in rows if r["owner"] == owner)
    assert len(ledger_reads.filter_by_status(spark, d).collect()) == len(rows)

    for words, keep in (
        (("timeout",), lambda r: r["failure_type"] == "timeout"),
        (("none", "bogus"), lambda r: r["failure_type"] is None),
        (("set", "sdes"), lambda r: r["failure_type"] is not None),
        (("sdes", "timeout"), lambda r: r["failure_type"] in ("sdes", "timeout")),
    ):
        assert ids(ledger_reads.filter_by_failure_type(spark, d, words=words).collect()) == ids(r for r in rows if keep(r))
    with pytest.raises(ValueError):
        ledger_reads.filter_by_failure_type(spark, d, words=("bogus",))

    day = date(2024, 1, 15)
    start = datetime(2024, 1, 15, tzinfo=timezone.utc)
    end = datetime(2024, 1, 16, tzinfo=timezone.utc)
    got = ids(ledger_reads.filter_by_created_day(spark, d, day).collect())
    assert got == ids(r for r in rows if start <= r["created"].astimezone(timezone.utc) < end)
