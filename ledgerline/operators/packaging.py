"""Assembling accepted requests into packages: marks, metadata and zips.

File bytes enter the plan only here, after validation, and only for accepted
requests. Each request's parts are gathered by one shuffle on request_id;
a request's files are bounded by the attachment limits, so a gathered row
stays small enough for one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.functions import archives, digests, xml
from ledgerline.functions.text import absent
from ledgerline.operators.validation import distinct_requests
from ledgerline.schemas import REQUEST_COLUMNS
from ledgerline.session import ts


def gather_parts(parts: DataFrame) -> DataFrame:
    """Per request: the form (lowest position) and its attachments in upload order."""
    is_form = F.col("part") == F.lit("form")
    attachment = F.struct(
        F.col("position"),
        F.col("name"),
        F.col("content_type"),
        F.octet_length("content").cast("bigint").alias("size"),
        F.col("content"),
    )
    gathered = parts.groupBy("request_id").agg(
        F.min_by(F.when(is_form, F.struct(F.col("content").alias("form"), F.col("name").alias("form_name"))), F.when(is_form, F.col("position"))).alias("_form"),
        F.sort_array(F.collect_list(F.when(F.col("part") == F.lit("attachment"), attachment))).alias("_att"),
    )
    return gathered.select(
        "request_id",
        F.col("_form.form").alias("form"),
        F.col("_form.form_name").alias("form_name"),
        F.transform("_att", lambda a: F.struct(a["name"].alias("name"), a["content_type"].alias("content_type"), a["size"].alias("size"), a["content"].alias("content"))).alias(
            "attachments"
        ),
    )


def file_lists(parts: DataFrame) -> DataFrame:
    """Per request with a form: the names of the form and its attachments in upload order, and their bytes.

    Of several forms the first counts. File bytes are measured where they are
    read and not shuffled.
    """
    is_form = F.col("part") == "form"
    one = F.struct("position", "name", F.octet_length("content").cast("bigint").alias("size"))
    gathered = parts.select("request_id", F.when(is_form, one).alias("form"), F.when(F.col("part") == "attachment", one).alias("attachment"))
    gathered = gathered.groupBy("request_id").agg(F.min("form").alias("form"), F.array_sort(F.collect_list("attachment")).alias("attachments"))
    files = F.concat(F.array("form"), F.col("attachments"))
    return gathered.where("form is not null").select(
        "request_id",
        F.transform(files, lambda f: f["name"]).alias("files"),
        F.aggregate(files, F.lit(0).cast("bigint"), lambda total, f: total + f["size"]).alias("bytes"),
    )


def assemble_requests(requests: DataFrame, parts: DataFrame) -> DataFrame:
    """Each distinct request's raw fields with its form and attachment files.

    Parts whose request does not exist are dropped; a request without parts
    gets a null form and no attachments.
    """
    reqs = distinct_requests(requests).select(*REQUEST_COLUMNS)
    gathered = gather_parts(parts.join(reqs.select("request_id"), "request_id", "left_semi"))
    joined = reqs.join(gathered, "request_id", "left")
    return joined.select(
        *REQUEST_COLUMNS,
        "form",
        "form_name",
        F.coalesce(F.col("attachments"), F.array().cast("array<struct<name:string,content_type:string,size:bigint,content:binary>>")).alias("attachments"),
    )


def submission_mark(form: Column, attachments: Column, caller_mark: Column) -> Column:
    """The caller's mark, or base64 SHA-1 of the form then attachments by name.

    Names are compared by UTF-16 code units, as the JVM sorts strings; only
    contents are hashed, with nothing between them.
    """
    keyed = F.transform(attachments, lambda a: F.struct(digests.utf16_sort_key(a["name"]).alias("k"), a["content"].alias("c")))
    ordered = F.transform(F.sort_array(keyed), lambda a: a["c"])
    computed = digests.base64_sha1(digests.concat_binary(F.coalesce(form, F.unhex(F.lit(""))), ordered))
    return F.when(absent(caller_mark), computed).otherwise(caller_mark)


def package_prefix(id_col: Column, receipt: Column) -> Column:
    return F.concat(id_col, F.lit("-"), F.date_format(receipt, xml.FILE_DAY))


def package_contents(accepted: DataFrame, as_of: datetime) -> DataFrame:
    """Per accepted, assembled request: mark, metadata document and zip entries.

    ``accepted`` carries the assembled columns plus ``id``, the typed
    ``store_flag`` and ``receipt``, and ``page_count``.
    """
    with_mark = accepted.withColumn("mark", submission_mark(F.col("form"), F.col("attachments"), F.col("submission_mark")))
    document = xml.metadata_document(
        F.col("id"),
        F.col("receipt"),
        ts(as_of),
        F.col("store_flag"),
        F.col("source"),
        F.col("form_id"),
        F.col("customer_id"),
        F.col("mark"),
        F.col("cas_key"),
        F.col("classification_type"),
        F.col("business_area"),
        F.col("page_count"),
        F.size("attachments"),
    )
    prefix = package_prefix(F.col("id"), F.col("receipt"))
    entries = F.concat(
        F.array(
            F.struct(F.concat(prefix, F.lit("-iform.pdf")).alias("name"), F.col("form").alias("content"), F.lit("form").alias("kind")),
            F.struct(F.concat(prefix, F.lit("-metadata.xml")).alias("name"), F.encode(document, "UTF-8").alias("content"), F.lit("metadata").alias("kind")),
        ),
        F.transform("attachments", lambda a: F.struct(a["name"].alias("name"), a["content"].alias("content"), F.lit("attachment").alias("kind"))),
    )
    return with_mark.withColumn("metadata_xml", document).withColumn("entries", entries)


def entry_rows(contents: DataFrame) -> DataFrame:
    """One row per planned zip entry: name, kind and byte size."""
    return contents.select("request_id", "id", F.explode("entries").alias("e")).select(
        "request_id",
        "id",
        F.col("e.name").alias("entry_name"),
        F.col("e.kind").alias("kind"),
        F.octet_length("e.content").cast("bigint").alias("size"),
    )


def build_zips(contents: DataFrame) -> DataFrame:
    """Add ``zip``, the package bytes built from the entries."""
    return contents.withColumn("zip", archives.build_zip(F.transform("entries", lambda e: F.struct(e["name"].alias("name"), e["content"].alias("content")))))


def zip_listing(zipped: DataFrame) -> DataFrame:
    """The entries of each built zip, read back from its bytes.

    A zip keeps its entries in the order they were written, so each listed
    entry takes its kind from the planned entry at the same position (names
    alone could repeat).
    """
    kinds = F.transform("entries", lambda e: e["kind"])
    listed = zipped.select("request_id", "id", kinds.alias("_kinds"), F.posexplode(archives.zip_entries(F.col("zip"))).alias("pos", "e"))
    return listed.select(
        "request_id",
        "id",
        F.col("e.name").alias("entry_name"),
        F.try_element_at("_kinds", F.col("pos") + F.lit(1)).alias("kind"),
        F.col("e.size").alias("size"),
    )


def package_location(owner: Column, correlation_id: Column) -> Column:
    return F.concat(F.lit("sdes/"), owner, F.lit("/"), correlation_id, F.lit(".zip"))


def submission_audit_events(ledger_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """One submission audit event per stored package; ``hash`` is the zip's MD5."""
    return ledger_rows.join(requests.select("request_id", "customer_id", "form_id", "classification_type", "business_area"), "request_id").select(
        F.lit(settings.AUDIT_SUBMIT).alias("event"),
        "id",
        "owner",
        "correlation_id",
        "customer_id",
        "form_id",
        "classification_type",
        "business_area",
        F.col("object_summary.content_md5").alias("hash"),
    )
