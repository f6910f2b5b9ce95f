"""Jobs read a bucketed catalog ledger and give the same results."""

from __future__ import annotations

import uuid

from ledgerline.plans import tracking
from ledgerline.sources.ledger import save_ledger_bucketed
from ledgerline.sources.tables import read_table
from tests.compare import spark_rows


def test_bucketed_ledger_gives_same_results(spark, sf_dir, capsys):
    db = f"ledger_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    save_ledger_bucketed(read_table(spark, sf_dir, "ledger"), f"{db}.ledger", buckets=8)
    for name in ("notification_feed", "send_outcomes", "retry_requests", "requests", "request_parts"):
        read_table(spark, sf_dir, name).write.saveAsTable(f"{db}.{name}")
    from_catalog = tracking.process_notifications(spark, f"catalog:{db}")
    from_files = tracking.process_notifications(spark, sf_dir)
    assert sorted(spark_rows(from_catalog)) == sorted(spark_rows(from_files))
    capsys.readouterr()
    from_catalog.explain()
    plan = capsys.readouterr().out
    assert "SelectedBucketsCount" in plan
