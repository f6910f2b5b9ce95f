"""Invariants every ledger-changing job and listing keeps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import paging, reports
from ledgerline.plans import reporting, tracking
from ledgerline.plans.common import scanned_ledger

CHANGING = [
    tracking.process_notifications,
    tracking.fail_timed_out,
    tracking.retry_items,
    tracking.forward_submissions,
    tracking.notify_owners,
]


@pytest.mark.parametrize("job", CHANGING, ids=[j.__name__ for j in CHANGING])
def test_next_ledger_keeps_rows_and_keys(spark, sf_dir, job):
    before = scanned_ledger(spark, sf_dir)
    after = job(spark, sf_dir)
    n = before.count()
    assert after.count() == n
    assert after.select("correlation_id").distinct().count() == n
    assert after.select("owner", "id").distinct().count() == n
    unchanged = ["id", "owner", "callback_url", "object_summary", "correlation_id", "created"]
    assert after.select(*unchanged).exceptAll(before.select(*unchanged)).count() == 0


def test_pages_cover_the_list_once(spark, sf_dir):
    ledger = scanned_ledger(spark, sf_dir)
    owner = ledger.groupBy("owner").count().orderBy(F.desc("count"), "owner").first()["owner"]
    expected = [r["id"] for r in ledger.where(F.col("owner") == owner).orderBy(F.desc("created"), "id").collect()]
    seen, offset = [], 0
    while True:
        page = paging.list_page(ledger, owner, limit=37, offset=offset).first()
        assert page["total"] == len(expected)
        if not page["items"]:
            break
        seen += [i["id"] for i in page["items"]]
        offset += 37
    assert seen == expected


def test_empty_and_unknown_owner(spark, sf_dir):
    ledger = scanned_ledger(spark, sf_dir)
    page = paging.list_page(ledger, "no-such-owner").first()
    assert page["total"] == 0 and page["items"] == []
    row = reports.error_summary(ledger, "no-such-owner").first()
    assert (row["owner"], row["sdes"], row["timeout"]) == ("no-such-owner", 0, 0)


def test_daily_summaries_add_up(spark, sf_dir):
    total = scanned_ledger(spark, sf_dir).count()
    daily = reporting.daily_status_summary(spark, sf_dir)
    s = daily.agg(F.sum(F.col("submitted") + F.col("forwarded") + F.col("processed") + F.col("failed") + F.col("completed"))).first()[0]
    assert s == total
