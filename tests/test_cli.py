"""The command-line runner stores a job's result as Parquet."""

from __future__ import annotations

import os

import pytest

from ledgerline.__main__ import main, resolve
from ledgerline.plans import reporting
from ledgerline.plans.common import scanned_ledger


def test_runner_writes_the_result(spark, sf_dir, scratch):
    out = os.path.join(scratch, "counts")
    main(["reporting.status_counts", sf_dir, out])
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    want = sorted(tuple(r) for r in reporting.status_counts(spark, sf_dir).collect())
    assert got == want


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        resolve("reporting.no_such_job")


def test_runner_passes_parameters(spark, sf_dir, scratch):
    from datetime import date

    from ledgerline.plans import ledger_reads

    out = os.path.join(scratch, "day")
    main(["ledger_reads.filter_by_created_day", sf_dir, out, "--param", "day=2024-01-15"])
    assert spark.read.parquet(out).count() == ledger_reads.filter_by_created_day(spark, sf_dir, date(2024, 1, 15)).count()
    out = os.path.join(scratch, "status")
    main(["ledger_reads.filter_by_status", sf_dir, out, "--param", "statuses=failed,processed"])
    assert spark.read.parquet(out).count() == ledger_reads.filter_by_status(spark, sf_dir, statuses=("failed", "processed")).count()


def test_runner_lists_a_page_and_applies_keyed_changes(spark, small_dir, scratch):
    ledger = scanned_ledger(spark, small_dir)
    row = ledger.where("status = 'Completed'").orderBy("correlation_id").first()

    out = os.path.join(scratch, "page")
    main(["ledger_reads.list_page", small_dir, out, "--param", f"owner={row.owner}", "--param", "statuses=completed", "--param", "limit=3", "--param", "offset=1"])
    mine = sorted((r for r in ledger.collect() if r.owner == row.owner and r.status == "Completed"), key=lambda r: (-r.created.timestamp(), r.id))
    page = spark.read.parquet(out).first()
    assert (page.total, [i.id for i in page["items"]]) == (len(mine), [r.id for r in mine[1:4]])

    changes = os.path.join(scratch, "changes")
    schema = "owner string, id string, correlation_id string, status string, failure_type string, failure_reason string, seq long"
    spark.createDataFrame([(row.owner, row.id, row.correlation_id, "Failed", "sdes", "late", 2), (row.owner, row.id, row.correlation_id, "Processed", None, None, 1), ("nobody", "X", "x", "Failed", None, None, 3)], schema).write.parquet(changes)
    for job in ("update_by_reference", "update_by_correlation"):
        out = os.path.join(scratch, job)
        main([f"ledger_changes.{job}", small_dir, out, "--param", f"changes_path={changes}"])
        after = {r.correlation_id: r for r in spark.read.parquet(out).collect()}
        assert len(after) == ledger.count()
        assert (after[row.correlation_id].status, after[row.correlation_id].failure_reason) == ("Failed", "late")
    for job, left in (("ledger_reads.lookup_by_reference", 1), ("ledger_reads.lookup_by_correlation", 1), ("ledger_changes.remove_items", ledger.count() - 1)):
        out = os.path.join(scratch, job)
        main([job, small_dir, out, "--param", f"keys_path={changes}"])
        assert spark.read.parquet(out).count() == left
