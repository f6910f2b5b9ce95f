from __future__ import annotations

from ledgerline.llm.warc import payload_digest, read_archives, write_archives


def test_round_trip(spark, scratch):
    page = "<html>" + "a page that is stored once " * 20 + "</html>"
    rows = [(i, f"http://example.com/{i}?q=ü ü", f"<p>{i} is a page of its own</p>" * 9, "x") for i in range(60)]
    rows += [(100, None, page, "x"), (101, "u\nv", page, "x"), (102, "u", None, "x"), (103, "u", "", "x"), (None, "u", page, "x"), (100, None, page, "x"), (104, "u", "é" * 200_000, "x")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, record_type string").repartition(3)
    archives = write_archives(pages, scratch, archive_bytes=1000)
    assert archives.count() > 3
    found = read_archives(archives).collect()
    assert len(found) == len(rows)
    payloads = {None if r[0] is None else str(r[0]): (r[2] or "").encode() for r in rows}
    for r in found:
        payload = payloads[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), payload_digest(payload))
        first = {"101": "100", None: "100", "103": "102"}.get(r.page_id)
        assert (r.record_type, r.refers_to) == (("revisit", first) if first else ("response", None))
        assert r.payload == (None if first else payload)


def test_small_payloads_can_stay_full_records(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id bigint, url string, html string")
    assert {r.record_type for r in read_archives(write_archives(pages, scratch, min_revisit_bytes=3)).collect()} == {"response"}
    assert read_archives(write_archives(pages.limit(0), scratch)).collect() == []
