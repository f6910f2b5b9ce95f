"""Jobs that run again, or meet odd inputs, lose nothing and add nothing twice."""

from __future__ import annotations

import os
import shutil
import zlib
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline import schemas, settings
from ledgerline.functions.pdf import page_count
from ledgerline.operators import messages
from ledgerline.plans import intake, tracking
from ledgerline.sources.notifications import classify_feed
from ledgerline.sources.tables import read_table
from ledgerline.streaming.common import run_to_end
from ledgerline.streaming.dispatch import start_dispatch_stream

VALID = '{"notification":"FileReady","filename":"a.zip","correlationID":"c"}'


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        (f" {VALID}\n", None),
        (f'{VALID[:-1]},"filename":"b.zip"}}', None),
        (VALID + VALID, "malformed_json"),
        (f"{VALID},{VALID}", "malformed_json"),
        (f"{VALID} garbage }}", "malformed_json"),
        (f'{VALID}],"end":1}} {{"x":[{VALID}', "malformed_json"),
        (f"[{VALID}]", "malformed_json"),
    ],
)
def test_a_notification_is_one_json_object(spark, body, reason):
    # Bodies are made up for the test.
    feed = spark.createDataFrame([(1, datetime(2024, 1, 1), body)], "seq bigint, received_at timestamp, body string")
    assert classify_feed(feed).first()["reason"] == reason


PAGES = "2 0 obj\n<< /Type /Pages /Kids [3 0 R] /Count {n} >>\nendobj\n"
CATALOG = "1 0 obj\n<< /Type /Catalog /MarkInfo << /Marked true >> /Pages 2 0 R >>\nendobj\n"
END = "trailer\n<< /Size 4 /Root 1 0 R >>\nstartxref\n9\n%%EOF\n"


@pytest.mark.parametrize(
    ("text", "pages"),
    [
        ("%PDF-1.7\n" + CATALOG + PAGES.format(n=4) + END, 4),
        ("%PDF-1.7\n1 0 obj\n<</Pages 2 0 R/Type/Catalog>>\nendobj\n" + PAGES.format(n=2) + END, 2),
        ("%PDF-1.7\n" + CATALOG + PAGES.format(n=1) + END + PAGES.format(n=3) + END, 3),
        ("%PDF-1.7\n" + CATALOG + PAGES.format(n=1) + END + "7 0 obj\n<</Type/Catalog/Pages 8 0 R>>\nendobj 8 0 obj<</Count 9>>endobj\ntrailer<</Root 7 0 R>>\n%%EOF", 9),
        ("%PDF-1.7\n" + CATALOG + PAGES.format(n=4), None),
        ("%PDF-1.7\n" + PAGES.format(n=4) + END, None),
        ("plain text %%EOF", None),
    ],
)
def test_page_counts_of_hand_written_files(spark, text, pages):
    row = spark.createDataFrame([(bytearray(text.encode()),)], "content binary")
    assert row.select(page_count(F.col("content"))).first()[0] == pages


def packed_pdf(count: int, after: str = "") -> bytes:
    """A made-up file whose catalog and page tree lie in a compressed object stream."""
    objects = [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [3 0 R] /Count %d >>" % count]
    header = b"1 0 2 %d " % (len(objects[0]) + 1)
    packed = zlib.compress(header + b" ".join(objects))
    stream = b"5 0 obj\n<< /Type /ObjStm /N 2 /First %d /Filter /FlateDecode /Length %d >>\nstream\n%s\nendstream\nendobj\n" % (len(header), len(packed), packed)
    return b"%PDF-1.7\n" + stream + after.encode() + b"6 0 obj\n<< /Type /XRef /Root 1 0 R /Size 7 >>\nstream\n\x00\nendstream\nendobj\nstartxref\n9\n%%EOF\n"


def test_page_counts_of_files_with_a_compressed_catalog(spark):
    whole = packed_pdf(7)
    files = [whole, packed_pdf(7, PAGES.format(n=8)), whole.replace(b"FlateDecode", b"OtherDecode"), whole[:-40], whole.replace(b"stream\nx", b"stream\ny"), None]
    rows = spark.createDataFrame([(i, f and bytearray(f)) for i, f in enumerate(files)], "i int, content binary")
    assert {r.i: r.pages for r in rows.select("i", page_count(F.col("content")).alias("pages")).collect()} == {0: 7, 1: 8, 2: None, 3: None, 4: None, 5: None}


def test_requests_that_arrive_later_are_taken_up(spark, small_dir, scratch):
    tables, out = f"{scratch}/tables", f"{scratch}/out"
    os.makedirs(tables)
    for name in ("request_parts", "ledger"):
        # Sample tables may be read-only; copies of their contents are not.
        shutil.copyfile(f"{small_dir}/{name}.parquet", f"{tables}/{name}.parquet")
    requests = read_table(spark, small_dir, "requests")
    early = F.pmod(F.xxhash64("request_id"), F.lit(2)) == 0
    requests.where(early).write.parquet(f"{tables}/requests.parquet")
    first = intake.intake_batch(spark, tables, out_dir=out).count()
    assert first == requests.where(early).select("request_id").distinct().count()
    requests.where(~early).write.mode("append").parquet(f"{tables}/requests.parquet")
    spark.catalog.refreshByPath(f"{tables}/requests.parquet")
    for _ in range(2):
        results = intake.intake_batch(spark, tables, out_dir=out)
        assert results.count() == results.select("request_id").distinct().count() == requests.select("request_id").distinct().count()
    ledger = spark.read.parquet(f"{out}/ledger")
    assert ledger.count() == ledger.select("correlation_id").distinct().count() == results.where("accepted").count()


def test_side_outputs_are_the_same_after_a_rerun(spark, sf_dir, scratch):
    for _ in range(2):
        tracking.retry_timeouts(spark, sf_dir, out_dir=scratch)
        after = tracking.notify_owners(spark, sf_dir, out_dir=scratch)
    before = tracking.scanned_ledger(spark, sf_dir)
    assert spark.read.parquet(f"{scratch}/ledger").count() == before.count()
    completed = after.where("status = 'Completed'").count() - before.where("status = 'Completed'").count()
    assert spark.read.parquet(f"{scratch}/latency_samples").count() == completed


def test_one_failing_message_fails_alone(spark):
    def send(message: pd.DataFrame) -> pd.DataFrame:
        if message["correlation_id"].iloc[0] == "c3":
            raise OSError("no route")
        return pd.DataFrame({"response_code": [204], "error": [None]})

    outbox = spark.createDataFrame([(f"c{i}", "b") for i in range(6)], "correlation_id string, body string").coalesce(1)
    sent = messages.deliver(outbox, settings.CHANNEL_FILE_READY, send, settings.DEFAULT_AS_OF).collect()
    assert {r.correlation_id: (r.response_code, r.error) for r in sent} == {f"c{i}": (None, "no route") if i == 3 else (204, None) for i in range(6)}


def test_held_and_failed_rows_are_sent_once_when_due(spark, scratch):
    start = datetime(2024, 1, 31, 12, tzinfo=timezone.utc)
    plain = start.replace(tzinfo=None)

    def rows(ids: str, locked: datetime | None = None):
        made = [(f"ID{c}", "svc", "http://u", "Submitted", (f"p/{c}.zip", 3, "AAAA", plain), None, None, c, plain, plain, locked) for c in ids]
        return spark.createDataFrame(made, schemas.LEDGER).coalesce(1)

    def send(message: pd.DataFrame) -> pd.DataFrame:
        first_try = message["correlation_id"].iloc[0] == "f" and '"f.zip"' in message["body"].iloc[0] and not tried()
        return pd.DataFrame({"response_code": [500 if first_try else 204], "error": [None]})

    def tried(marker: str = f"{scratch}/tried") -> bool:
        seen = os.path.exists(marker)
        open(marker, "w").close()
        return seen

    source, out = f"{scratch}/ledger", f"{scratch}/out"
    arrivals = [rows("ab").union(rows("h", plain - timedelta(seconds=5))).union(rows("f")), rows("c"), rows("d"), rows("e")]
    for arrival in arrivals:
        arrival.write.mode("append").parquet(source)
        run_to_end(start_dispatch_stream(spark, source, out, as_of=lambda batch: start + timedelta(seconds=20 * batch), send=send))
    sent = spark.read.parquet(f"{out}/outcomes").select("correlation_id", "batch", "response_code").collect()
    accepted = sorted(r.correlation_id for r in sent if r.response_code == 204)
    assert accepted == sorted("abcdefh")
    assert sorted(r.batch for r in sent if r.correlation_id == "f") == [0, 2]
