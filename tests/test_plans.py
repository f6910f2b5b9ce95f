"""Physical plan properties that keep the jobs scalable."""

from __future__ import annotations

from datetime import date

from ledgerline.plans import ledger_reads, reporting, tracking
from ledgerline.sources.batches import read_batches, write_batch
from ledgerline.streaming.common import add_to_summary, state_before


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_day_filter_reaches_the_scan(spark, sf_dir, capsys):
    plan = plan_text(ledger_reads.filter_by_created_day(spark, sf_dir, date(2024, 1, 15)), capsys)
    assert "PushedFilters" in plan and "GreaterThanOrEqual(created" in plan and "LessThan(created" in plan
    assert "In(status" in plan


def test_reports_read_only_needed_columns(spark, sf_dir, capsys):
    plan = plan_text(reporting.daily_outcome_summary(spark, sf_dir), capsys)
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("callback_url" not in s and "object_summary" not in s for s in schemas)
    assert "partial_count" in plan


def test_first_pages_limit_before_the_shuffle(spark, sf_dir, capsys):
    plan = plan_text(ledger_reads.first_pages_all_owners(spark, sf_dir), capsys)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_positions_do_not_use_a_single_partition_window(spark, sf_dir, capsys):
    plan = plan_text(ledger_reads.due_items(spark, sf_dir), capsys)
    assert "row_number" not in plan


def test_notifications_reduced_before_joining_the_ledger(spark, sf_dir, capsys):
    plan = plan_text(tracking.process_notifications(spark, sf_dir), capsys)
    assert "partial_max_by" in plan


def test_joins_with_a_folder_not_yet_written_move_no_rows(spark, scratch, capsys):
    none = read_batches(spark, f"{scratch}/nothing", "id bigint, name string")
    joined = spark.range(10).join(none, "id", "left")
    assert "Exchange" not in plan_text(joined, capsys)
    assert (none.count(), joined.count(), none.columns) == (0, 10, ["id", "name"])


def test_a_whole_state_is_read_as_it_is(spark, scratch, capsys):
    for batch_id, rows in ((0, [("a", 1), ("b", 1)]), (1, [("b", 2)])):
        write_batch(spark.createDataFrame(rows, "key string, n int"), f"{scratch}/state", batch_id)
    first, second = (state_before(spark, f"{scratch}/state", "key string, n int", "key", n) for n in (1, 2))
    assert "Exchange" not in plan_text(first, capsys) and "PushedFilters: [IsNotNull(n), GreaterThan(n,1)]" in plan_text(first.where("n > 1"), capsys)
    assert sorted(map(tuple, first.collect())) == [("a", 1), ("b", 1)] and sorted(map(tuple, second.collect())) == [("a", 1), ("b", 2)]


def test_a_summary_goes_on_from_the_batch_before_alone(spark, scratch):
    folder, counts = f"{scratch}/summary", "owner string, n bigint"
    # Made up: reading this batch as counts would fail.
    write_batch(spark.createDataFrame([("a", "not a number")], "owner string, n string"), folder, 0)
    write_batch(spark.createDataFrame([("a", 5), (None, 2)], counts), folder, 1)
    gained, lost = spark.createDataFrame([("a", 2), (None, 1), ("b", 1)], counts), spark.createDataFrame([("a", 1)], counts)
    add_to_summary(spark, folder, 2, ["owner"], gained, lost)
    assert {tuple(r) for r in spark.read.parquet(f"{folder}/batch=2").collect()} == {("a", 6), (None, 3), ("b", 1)}
