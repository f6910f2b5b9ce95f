"""Writing web pages to dictionary-compressed WARC archives and reading them back."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import bound_batches, read_table, sampled, written
from ledgerline.session import full_uri, new_run_dir

# The skippable frame that holds an archive's dictionary starts with this number.
DICTIONARY_FRAME = 0x184D2A5D
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DICTIONARY_BYTES = 112 * 1024
SAMPLE_RECORDS = 1000
SAMPLE_RECORD_BYTES = 32 * 1024
ARCHIVE_BYTES = 1 << 30
CAPTURE_DATE = "1970-01-01T00:00:00Z"
READ_BATCH_BYTES = 16 << 20


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def _record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record: the full response, or for a revisit its HTTP header alone."""
    revisit = refers_to is not None
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {_urn(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        *([f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {_urn(refers_to)}"] if revisit else []),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block) + (0 if revisit else len(payload))}",
    ]
    return b"".join(["\r\n".join(fields).encode(), b"\r\n\r\n", block, b"" if revisit else payload, b"\r\n\r\n"])


def _trained_dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary for records like these; empty where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes() if len(records) > 10 else b""
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, root: str, min_revisit_bytes: int = 0, date: str = CAPTURE_DATE, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write every row of ``pages`` (``page_id, url, html``) as a WARC record under ``root``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the smallest id is stored in full and the others point to it.
    Archives are ``.warc.zst`` files: a skippable frame with a dictionary,
    trained on a sample of at most ``SAMPLE_RECORDS`` records, then a frame of its own for each
    record. Every task writes its own archives and starts a new one after
    ``archive_bytes``. Returns ``(archive, records)``; only files listed there
    count, as a task that was started twice leaves a second file.

    A null ``html`` is an empty payload; a page without an id is stored, but
    never pointed to; repeated rows of the original page stay full records.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    bound_batches(spark)
    html = F.coalesce("html", F.lit(""))
    own = pages.select(F.col("page_id"), F.col("page_id").cast("string").alias("id"), "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"))
    groups = own.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.count("*").alias("pages"), F.min("page_id").alias("first"))
    # Stored first, so that the pages of a very frequent payload can be split over tasks.
    groups = written(groups.where("pages > 1 and first is not null").select("digest", "first"), "repeated-payloads")
    records = own.join(groups, "digest", "left").select("id", "url", "html", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first").cast("string")).alias("refers_to"))

    sample = sampled(own.where(F.octet_length("html") <= SAMPLE_RECORD_BYTES).select("id", "url", "html"), SAMPLE_RECORDS)
    dictionary = _trained_dictionary([_record(r.id, r.url, r.html.encode(), None, date) for r in sample])
    target = full_uri(spark, root)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(target)
        store.create_dir(folder, recursive=True)
        context = TaskContext.get()
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=shared, write_checksum=True)
        archives, out, room = [], None, 0
        for batch in batches:
            for page_id, url, text, refers_to in batch.itertuples(index=False, name=None):
                if room <= 0:
                    if out:
                        out.close()
                    name = f"pages-{context.partitionId():05d}-{context.taskAttemptId()}-{len(archives)}.warc.zst"
                    out, room = store.open_output_stream(f"{folder}/{name}", compression=None), archive_bytes
                    archives.append([f"{target}/{name}", 0])
                    if dictionary:
                        out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
                frame = compressor.compress(_record(page_id, url, text.encode(), refers_to, date))
                out.write(frame)
                room -= len(frame)
                archives[-1][1] += 1
        if out:
            out.close()
        yield pd.DataFrame(archives, columns=["archive", "records"])

    return written(records.mapInPandas(run, "archive string, records bigint"), "archive-list")


def _frames(file: BinaryIO) -> BinaryIO:
    """The decompressed records of an archive, as one stream."""
    start = file.read(8)
    magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
    dictionary = zstandard.ZstdCompressionDict(file.read(size)) if magic == DICTIONARY_FRAME else None
    if not dictionary:
        file.seek(0)
    return io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True), 1 << 20)


def _fields(stream: BinaryIO) -> dict[str, str]:
    """Header fields up to the empty line; the first line has no colon before its value and is left out."""
    stream.readline()
    fields = {}
    while (line := stream.readline().decode().rstrip("\r\n")):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def parse_records(file: BinaryIO) -> Iterator[dict]:
    """Records of one archive; a stored payload that does not match its digest raises ``ValueError``."""
    stream = _frames(file)
    while stream.peek(1):
        fields = _fields(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        stream.read(4)
        size, payload = int(_fields(block)["content-length"]), block.read()
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        kind = fields["warc-type"]
        if kind == "response" and (len(payload) != size or payload_digest(payload) != digest):
            raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
        page = lambda name: unquote(fields[name][len("<urn:page:") : -1]) or None if name in fields else None
        yield {"page_id": page("warc-record-id"), "url": unquote(fields["warc-target-uri"]), "payload_bytes": size, "payload_digest": digest, "record_type": kind, "refers_to": page("warc-refers-to"), "payload": payload if kind == "response" else None}


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of the listed archives, streaming through each file.

    Returns ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to, payload``; ids are strings, size and digest are those of the
    full payload, and the payload of a revisit is null.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                store, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with store.open_input_file(path) as file:
                    for record in parse_records(file):
                        rows.append(record)
                        held += len(record["payload"] or b"") + 200
                        if held > READ_BATCH_BYTES:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    schema = "page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload binary"
    files = max(1, min(archives.count(), 10_000))
    return archives.select("archive").repartition(files, "archive").mapInPandas(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, read the archives back, and list what each record holds."""
    pages = read_table(spark, tables_dir, "pages")
    records = read_archives(write_archives(pages, new_run_dir(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
