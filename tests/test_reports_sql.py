"""Ledger reads and reports agree with their SQL statements on sample tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import ledger_reads as R
from ledgerline.plans import reporting as P
from tests.compare import assert_same, duck

CASES = [
    (R.ledger_scan, R.LEDGER_SCAN_SQL),
    (R.timed_out_items, R.TIMED_OUT_ITEMS_SQL),
    (R.expire_items, R.EXPIRE_ITEMS_SQL),
    (R.first_pages_all_owners, R.FIRST_PAGES_ALL_OWNERS_SQL),
    (R.due_items, R.DUE_ITEMS_SQL),
    (R.due_batches, R.DUE_BATCHES_SQL),
    (P.status_counts, P.STATUS_COUNTS_SQL),
    (P.status_counts_by_owner, P.STATUS_COUNTS_BY_OWNER_SQL),
    (P.daily_status_summary, P.DAILY_STATUS_SUMMARY_SQL),
    (P.daily_outcome_summary, P.DAILY_OUTCOME_SUMMARY_SQL),
    (P.error_summary, P.ERROR_SUMMARY_SQL),
    (P.owner_report, P.OWNER_REPORT_SQL),
    (P.distinct_owners, P.DISTINCT_OWNERS_SQL),
    (P.backlog_by_owner, P.BACKLOG_BY_OWNER_SQL),
    (P.send_failure_summary, P.SEND_FAILURE_SUMMARY_SQL),
    (P.send_failures_by_owner, P.SEND_FAILURES_BY_OWNER_SQL),
    (P.completion_latency, P.COMPLETION_LATENCY_SQL),
    (P.latency_by_owner, P.LATENCY_BY_OWNER_SQL),
    (P.delivery_outages, P.DELIVERY_OUTAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    df = job(spark, tables)
    assert_same(df, duck(tables), sql)
