"""Tracking jobs agree with their SQL statements on sample tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import tracking as K
from tests.compare import assert_same, duck

CASES = [
    (K.ingest_notifications, K.INGEST_NOTIFICATIONS_SQL),
    (K.notification_rejects, K.NOTIFICATION_REJECTS_SQL),
    (K.match_notifications, K.MATCH_NOTIFICATIONS_SQL),
    (K.process_notifications, K.PROCESS_NOTIFICATIONS_SQL),
    (K.notification_match_summary, K.NOTIFICATION_MATCH_SUMMARY_SQL),
    (K.repeated_notifications, K.REPEATED_NOTIFICATIONS_SQL),
    (K.reopened_items, K.REOPENED_ITEMS_SQL),
    (K.fail_timed_out, K.FAIL_TIMED_OUT_SQL),
    (K.retry_items, K.RETRY_ITEMS_SQL),
    (K.retry_misses, K.RETRY_MISSES_SQL),
    (K.retry_timeouts, K.RETRY_TIMEOUTS_SQL),
    (K.file_ready_outbox, K.FILE_READY_OUTBOX_SQL),
    (K.forward_submissions, K.FORWARD_SUBMISSIONS_SQL),
    (K.notify_owners, K.NOTIFY_OWNERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)
