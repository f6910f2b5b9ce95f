"""Intake checks against plain-Python versions of the same rules, plus fixed cases."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import re
import zipfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import packaging, validation
from ledgerline.plans import intake

LIMITS = {"source": 10, "form_id": 12, "customer_id": 32, "submission_mark": 32, "cas_key": 65, "classification_type": 64, "business_area": 32}
KEYS = {
    "source": "metadata.source",
    "form_id": "metadata.formId",
    "customer_id": "metadata.customerId",
    "submission_mark": "metadata.submissionMark",
    "cas_key": "metadata.casKey",
    "classification_type": "metadata.classificationType",
    "business_area": "metadata.businessArea",
}
ISO = re.compile(
    r"(\d{4})-(\d{2})-(\d{2})[Tt](\d{2}):(\d{2})(?::(\d{2})(?:\.\d{0,9})?)?(?:[Zz]|[+-]\d{2}:\d{2}(?::\d{2})?)?(?:\[[A-Za-z0-9_+\-/]+\])?"
)


def u16(s: str) -> int:
    return len(s.encode("utf-16-be")) // 2


def blank(s: str) -> bool:
    return all(ord(c) <= 0x20 for c in s)


def receipt_ok(s: str) -> bool:
    m = ISO.fullmatch(s)
    if not m:
        return False
    y, mo, d, h, mi, sec = (int(x) if x else 0 for x in m.groups())
    try:
        datetime(y, mo, d, h, mi, sec)
    except ValueError:
        return False
    return True


def url_errors(url: str) -> str | None:
    t = url.strip("".join(chr(i) for i in range(0x21)))
    m = re.match(r"(?is)(?:url:)?(https?|ftp|file):(.*)\Z", t)
    if not m:
        return "callbackUrl.invalid"
    rest = m.group(2)
    host = ""
    if rest.startswith("//"):
        auth = re.match(r"//([^/?#]*)", rest).group(1)
        auth = auth.rsplit("@", 1)[-1]
        if ":" in auth:
            auth, port = auth.split(":", 1)
            if not re.fullmatch(r"\d*", port):
                return "callbackUrl.invalid"
        host = auth
    if host.endswith(".mdtp") or host == "localhost":
        return None
    return "callbackUrl.invalidHost"


def field_errors(r: dict) -> list[str]:
    out = []
    ref = r["submission_reference"]
    if ref not in (None, "") and not re.fullmatch(r"[0-9A-Z]{12}", ref):
        out.append("submissionReference: submissionReference.invalid")
    url = r["callback_url"]
    if url is None:
        out.append("callbackUrl: This field is required")
    elif url_errors(url):
        out.append("callbackUrl: " + url_errors(url))
    if r["store"] not in (None, "", "true", "false"):
        out.append("metadata.store: error.boolean")
    for col in ["source", "time_of_receipt", "form_id", "customer_id", "submission_mark", "cas_key", "classification_type", "business_area"]:
        v = r[col]
        if col == "time_of_receipt":
            if v is None:
                out.append("metadata.timeOfReceipt: This field is required")
            elif not receipt_ok(v):
                out.append("metadata.timeOfReceipt: timeOfReceipt.invalid")
            continue
        optional = col in ("submission_mark", "cas_key")
        if v is None or (optional and v == ""):
            if not optional:
                out.append(f"{KEYS[col]}: This field is required")
            continue
        if blank(v):
            out.append(f"{KEYS[col]}: This field is required")
        if u16(v) > LIMITS[col]:
            out.append(f"{KEYS[col]}: Maximum length is {LIMITS[col]}")
    return out


def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["request_id"], r)
    return seen


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fields_match_python_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = {k: field_errors(r) for k, r in distinct(load(d, "requests")).items()}
    got = {r["request_id"]: list(r["errors"]) for r in intake.validate_fields(spark, d).collect()}
    assert got == want


def attachment_error(atts):
    if len(atts) > 5:
        return "attachments: error.maxNumber"
    names = [a["name"] for a in atts]
    if len(set(names)) < len(names):
        return "attachments: error.duplicate-names"
    for a in atts:
        if len(a["content"]) > 5_000_000:
            return f"attachments/{a['name']}: error.file-size"
        if a["content_type"] not in ("application/pdf", "image/jpeg", "application/octet-stream"):
            return f"attachments/{a['name']}: error.mime-type"
    return None


def page_count(data: bytes | None):
    if data is None:
        return None
    text = data.decode("latin-1")
    if not text.startswith("%PDF-") or not re.search(r"%%EOF[\x00-\x20]*\Z", text):
        return None
    m = re.search(r"<<(?:(?!>>).)*?/Type\s*/Catalog\b(?:(?!>>).)*?/Pages\s+(\d+)\s+(\d+)\s+R", text, re.S) or re.search(
        r"<<(?:(?!>>).)*?/Pages\s+(\d+)\s+(\d+)\s+R(?:(?!>>).)*?/Type\s*/Catalog\b", text, re.S
    )
    if not m:
        return None
    tree = re.search(rf"(?<![0-9]){m.group(1)}\s+{m.group(2)}\s+obj\b(.*?)endobj", text, re.S)
    count = re.search(r"/Count\s+(\d+)", tree.group(1)) if tree else None
    return int(count.group(1)) if count else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_files_match_python_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    reqs = distinct(load(d, "requests"))
    parts = [p for p in load(d, "request_parts") if p["request_id"] in reqs]
    by_req = {}
    for p in sorted(parts, key=lambda p: p["position"]):
        by_req.setdefault(p["request_id"], []).append(p)
    want_att, want_form = {}, {}
    for rid in reqs:
        ps = by_req.get(rid, [])
        want_att[rid] = attachment_error([p for p in ps if p["part"] == "attachment"])
        forms = [p for p in ps if p["part"] == "form"]
        if not forms:
            want_form[rid] = ("form: This field is required", None)
        else:
            n = page_count(forms[0]["content"])
            want_form[rid] = (None, n) if n is not None else ("form: error.pdf.invalid", None)
    got_att = {r["request_id"]: r["error"] for r in intake.validate_attachments(spark, d).collect()}
    got_form = {r["request_id"]: (r["error"], r["page_count"]) for r in intake.screen_forms(spark, d).collect()}
    assert got_att == want_att
    assert got_form == want_form


def test_marks_match_python_digest(spark, sf_dir):
    reqs = distinct(load(sf_dir, "requests"))
    parts = load(sf_dir, "request_parts")
    got = {r["request_id"]: r["submission_mark"] for r in intake.submission_marks(spark, sf_dir).collect()}
    assert got
    for rid, mark in got.items():
        caller = reqs[rid]["submission_mark"]
        if caller not in (None, ""):
            assert mark == caller
            continue
        ps = sorted((p for p in parts if p["request_id"] == rid), key=lambda p: p["position"])
        form = [p for p in ps if p["part"] == "form"][0]["content"]
        atts = sorted((p for p in ps if p["part"] == "attachment"), key=lambda p: p["name"].encode("utf-16-be"))
        digest = hashlib.sha1(form + b"".join(a["content"] for a in atts)).digest()
        assert mark == base64.b64encode(digest).decode()


REQUEST_COLS = "request_id string, owner string, received_at timestamp, submission_reference string, callback_url string, store string, source string, time_of_receipt string, form_id string, customer_id string, submission_mark string, cas_key string, classification_type string, business_area string"
PART_COLS = "request_id string, position int, part string, name string, content_type string, content binary"
T0 = datetime(2022, 2, 1, 12, 30, 45, tzinfo=timezone.utc)


def pdf_bytes(pages: int) -> bytes:
    kids = " ".join(f"{i + 3} 0 R" for i in range(pages))
    body = f"%PDF-1.4\n1 0 obj\n<< /Type /Catalog /Pages 2 0 R >>\nendobj\n2 0 obj\n<< /Type /Pages /Kids [{kids}] /Count {pages} >>\nendobj\n"
    return (body + "trailer\n<< /Root 1 0 R >>\n%%EOF\n").encode()


def valid_request(rid: str, **changes):
    row = dict(
        request_id=rid,
        owner="test-service",
        received_at=T0,
        submission_reference="1234567890AB",
        callback_url="http://localhost/callback",
        store=None,
        source="source",
        time_of_receipt="2022-02-01T12:30:45",
        form_id="formId",
        customer_id="customerId",
        submission_mark=None,
        cas_key=None,
        classification_type="classificationType",
        business_area="businessArea",
    )
    row.update(changes)
    return row


def test_fixed_validation_cases(spark):
    # Requests made up for the test, each breaking one rule.
    reqs = [
        valid_request("ok"),
        valid_request("ref", submission_reference="foobar"),
        valid_request("path", owner="../other"),
        valid_request("dots", owner=".."),
        valid_request("dotted", owner="my..service."),
        valid_request("url", callback_url="foobar"),
        valid_request("store", store="foobar"),
        valid_request("time", time_of_receipt="foobar"),
        valid_request("spaces", source="   "),
        valid_request("long", source="x" * 11),
        valid_request("offset", time_of_receipt="2022-02-01T12:30:45+05:00"),
        valid_request("nanos", time_of_receipt="2022-02-01T12:30:45.123456789"),
        valid_request("zone", time_of_receipt="2022-02-01T12:30:45+01:00[Europe/Paris]"),
        valid_request("lower", time_of_receipt="2022-02-01t12:30:45z"),
        valid_request("nosecs", time_of_receipt="2022-02-01T12:30"),
        valid_request("bare", time_of_receipt="2022-02-01"),
        valid_request("space", time_of_receipt="2022-02-01 12:30:45"),
        valid_request("feb30", time_of_receipt="2022-02-30T12:30:45"),
        valid_request("newline", submission_reference="1234567890AB\n"),
        valid_request("emoji", customer_id="\U0001F600" * 16),
        valid_request("emoji2", customer_id="\U0001F600" * 17),
        dict(valid_request("empty"), callback_url=None, source=None, time_of_receipt=None, form_id=None, customer_id=None, classification_type=None, business_area=None),
    ]
    df = spark.createDataFrame([tuple(r.values()) for r in reqs], REQUEST_COLS)
    got = {r["request_id"]: list(r["errors"]) for r in validation.validate_fields(df).collect()}
    assert got["ok"] == [] and got["offset"] == [] and got["nanos"] == [] and got["zone"] == [] and got["emoji"] == []
    assert got["lower"] == [] and got["nosecs"] == []
    for bad in ("bare", "space", "feb30"):
        assert got[bad] == ["metadata.timeOfReceipt: timeOfReceipt.invalid"]
    # Only intake, which stores packages by owner, minds the owner's name.
    assert got["path"] == got["dots"] == got["dotted"] == []
    admitted = df.select("request_id", "owner", "received_at", F.lit(True).alias("accepted"), F.array().cast("array<string>").alias("errors")).where("request_id in ('path', 'dots', 'dotted')")
    decided = {r.request_id: r.errors for r in intake.intake_decisions(admitted, df.withColumn("submission_reference", F.lit(None).cast("string")), spark.createDataFrame([], "owner string, id string")).collect()}
    assert decided == {"path": ["owner: owner.invalid"], "dots": ["owner: owner.invalid"], "dotted": []}
    assert got["ref"] == ["submissionReference: submissionReference.invalid"]
    assert got["newline"] == ["submissionReference: submissionReference.invalid"]
    assert got["url"] == ["callbackUrl: callbackUrl.invalid"]
    assert got["store"] == ["metadata.store: error.boolean"]
    assert got["time"] == ["metadata.timeOfReceipt: timeOfReceipt.invalid"]
    assert got["spaces"] == ["metadata.source: This field is required"]
    assert got["long"] == ["metadata.source: Maximum length is 10"]
    assert got["emoji2"] == ["metadata.customerId: Maximum length is 32"]
    assert "callbackUrl: This field is required" in got["empty"]
    typed = {r["request_id"]: r for r in validation.typed_fields(df).collect()}
    assert typed["offset"]["receipt"] == datetime(2022, 2, 1, 12, 30, 45)
    assert typed["ok"]["store_flag"] is True
    assert typed["lower"]["receipt"] == datetime(2022, 2, 1, 12, 30, 45)


def test_fixed_attachment_cases(spark):
    # Files made up for the test, including a deliberately broken form.
    big = b"x" * 5_000_001
    exact = b"x" * 5_000_000
    parts = [("a", 0, "form", "form.pdf", "application/pdf", pdf_bytes(4))]
    parts += [("seven", 0, "form", "form.pdf", "application/pdf", pdf_bytes(1))]
    parts += [("seven", i + 1, "attachment", f"f{i}.pdf", "application/pdf", b"1") for i in range(7)]
    parts += [("dup", 1, "attachment", "same.pdf", "application/pdf", b"1"), ("dup", 2, "attachment", "same.pdf", "application/pdf", b"2")]
    parts += [("size", 1, "attachment", "attachment.pdf", "application/pdf", big)]
    parts += [("exact", 1, "attachment", "attachment.pdf", "application/pdf", exact)]
    parts += [("mime", 1, "attachment", "attachment.pdf", "application/json", b"{}")]
    parts += [("text", 0, "form", "form.pdf", "application/pdf", b"Plain text, not a PDF")]
    reqs = [valid_request(r) for r in ["a", "seven", "dup", "size", "exact", "mime", "text"]]
    rdf = spark.createDataFrame([tuple(r.values()) for r in reqs], REQUEST_COLS)
    pdf_ = spark.createDataFrame(parts, PART_COLS)
    att = {r["request_id"]: r["error"] for r in validation.validate_attachments(rdf, pdf_).collect()}
    assert att == {
        "a": None,
        "seven": "attachments: error.maxNumber",
        "dup": "attachments: error.duplicate-names",
        "size": "attachments/attachment.pdf: error.file-size",
        "exact": None,
        "mime": "attachments/attachment.pdf: error.mime-type",
        "text": None,
    }
    forms = {r["request_id"]: (r["error"], r["page_count"]) for r in validation.screen_forms(rdf, pdf_).collect()}
    assert forms["a"] == (None, 4)
    assert forms["text"] == ("form: error.pdf.invalid", None)
    assert forms["dup"] == ("form: This field is required", None)


def test_mark_example(spark):
    df = spark.createDataFrame(
        [(b"PDF", [("b.pdf", b"FILE1"), ("a.pdf", b"FILE2")]), (b"PDF", [("a.pdf", b"FILE2"), ("b.pdf", b"FILE1")])],
        "form binary, attachments array<struct<name:string, content:binary>>",
    )
    marks = [r[0] for r in df.select(packaging.submission_mark(F.col("form"), F.col("attachments"), F.lit(None).cast("string"))).collect()]
    assert marks == ["VxEKpBebBf6ebaG3LkSqKu7uEDY=", "VxEKpBebBf6ebaG3LkSqKu7uEDY="]


def test_package_names_and_xml(spark):
    reqs = [valid_request("r1", submission_reference=None)]
    parts = [("r1", 0, "form", "form.pdf", "application/pdf", pdf_bytes(4)), ("r1", 1, "attachment", "myFile.pdf", "application/pdf", b"data")]
    rdf = spark.createDataFrame([tuple(r.values()) for r in reqs], REQUEST_COLS)
    pdf_ = spark.createDataFrame(parts, PART_COLS)
    admitted = validation.admit_requests(rdf, pdf_)
    assembled = intake.accepted_assembled(rdf, pdf_, admitted).withColumn("id", F.lit("correlationId"))
    created = datetime(2022, 3, 2, 12, 30, 45, tzinfo=timezone.utc)
    contents = packaging.package_contents(assembled, created)
    doc = contents.select("metadata_xml").first()[0]
    assert "<reconciliation_id>correlationId-20220201123045</reconciliation_id>" in doc
    assert "<attribute_value>01/02/2022 12:30:45</attribute_value>" in doc
    assert "<attribute_value>02/03/2022 12:30:45</attribute_value>" in doc
    assert "<attribute_name>attachment_count</attribute_name><attribute_type>int</attribute_type><attribute_values><attribute_value>1</attribute_value>" in doc
    listing = {r["entry_name"]: r["kind"] for r in intake.build_packages_for(spark, assembled, created).collect()}
    assert listing == {"correlationId-20220201-iform.pdf": "form", "correlationId-20220201-metadata.xml": "metadata", "myFile.pdf": "attachment"}
    planned = {(r["entry_name"], r["kind"], r["size"]) for r in packaging.entry_rows(contents).collect()}
    built = {(r["entry_name"], r["kind"], r["size"]) for r in intake.build_packages_for(spark, assembled, created).collect()}
    assert planned == built


def test_any_text_gives_well_formed_xml(spark):
    from xml.etree import ElementTree

    from ledgerline.functions.xml import element

    texts = ["".join(map(chr, range(0x300))), "\ud7ff\ue000\ufffd\ufffe\uffff\U0001f600\U0010ffff", "]]> &amp; <b>", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", element("a", F.col("t")).alias("xml")).collect()
    for text, xml in rows:
        want = re.sub("[^\t\n\r\x20-\ud7ff\ue000-\ufffd\U00010000-\U0010ffff]", "\ufffd", text)
        assert (ElementTree.fromstring(xml).text or "") == want


def test_intake_batch_invariants_and_rerun(spark, small_dir, scratch):
    first = intake.intake_batch(spark, small_dir, out_dir=scratch)
    rows = first.collect()
    ids = [r["request_id"] for r in rows]
    assert len(ids) == len(set(ids)) == len(distinct(load(small_dir, "requests")))
    accepted = [r for r in rows if r["accepted"]]
    assert accepted
    for r in accepted:
        assert re.fullmatch(r"[0-9A-Z]{12}", r["id"]) and r["errors"] == []
        assert re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r["correlation_id"])
    keys = [(r["owner"], r["id"]) for r in accepted]
    assert len(keys) == len(set(keys))
    ledger = spark.read.parquet(f"{scratch}/ledger")
    assert ledger.count() == len(accepted)
    one = ledger.first()
    path = os.path.join(scratch, "objects", one["object_summary"]["location"])
    with open(path, "rb") as fh:
        data = fh.read()
    assert base64.b64encode(hashlib.md5(data).digest()).decode() == one["object_summary"]["content_md5"]
    assert len(zipfile.ZipFile(io.BytesIO(data)).namelist()) >= 2
    again = intake.intake_batch(spark, small_dir, out_dir=scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert spark.read.parquet(f"{scratch}/ledger").count() == len(accepted)
    assert spark.read.parquet(f"{scratch}/audit_submissions").count() == len(accepted)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_assembly_matches_python(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    reqs = distinct(load(d, "requests"))
    parts = sorted((p for p in load(d, "request_parts") if p["request_id"] in reqs), key=lambda p: p["position"])
    want = {}
    for rid in reqs:
        mine = [p for p in parts if p["request_id"] == rid]
        forms = [p for p in mine if p["part"] == "form"]
        atts = [(p["name"], p["content_type"], len(p["content"]), p["content"]) for p in mine if p["part"] == "attachment"]
        want[rid] = (forms[0]["content"] if forms else None, forms[0]["name"] if forms else None, atts)
    got = {
        r["request_id"]: (
            None if r["form"] is None else bytes(r["form"]),
            r["form_name"],
            [(a["name"], a["content_type"], a["size"], bytes(a["content"])) for a in r["attachments"]],
        )
        for r in intake.assemble_requests(spark, d).collect()
    }
    assert got == want


def test_admission_joins_errors_in_order(spark, sf_dir):
    fields = {r["request_id"]: list(r["errors"]) for r in intake.validate_fields(spark, sf_dir).collect()}
    forms = {r["request_id"]: (r["error"], r["page_count"]) for r in intake.screen_forms(spark, sf_dir).collect()}
    atts = {r["request_id"]: r["error"] for r in intake.validate_attachments(spark, sf_dir).collect()}
    for r in intake.admit_requests(spark, sf_dir).collect():
        rid = r["request_id"]
        want = fields[rid] + [e for e in (forms[rid][0], atts[rid]) if e is not None]
        assert list(r["errors"]) == want
        assert r["accepted"] == (want == [])
        if r["accepted"]:
            assert r["page_count"] == forms[rid][1] and r["store"] is not None and r["time_of_receipt"] is not None
        else:
            assert r["page_count"] is None and r["store"] is None and r["time_of_receipt"] is None
