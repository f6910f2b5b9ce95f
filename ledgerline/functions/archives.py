"""Zip packages: building, listing and storing them on the executors.

A package is one flat zip per request. Entry times are fixed, so the same
entries always give the same bytes and the same MD5; a retried task rewrites
an identical object.
"""

from __future__ import annotations

import base64
import hashlib
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import full_uri

FIXED_TIME = (1980, 1, 1, 0, 0, 0)

ENTRY_LIST = T.ArrayType(T.StructType([T.StructField("name", T.StringType()), T.StructField("size", T.LongType())]))


def zip_bytes(entries) -> bytes:
    """A deflated zip of (name, content) pairs, in the given order."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for entry in entries:
            info = zipfile.ZipInfo(entry["name"], date_time=FIXED_TIME)
            info.compress_type = zipfile.ZIP_DEFLATED
            info.external_attr = 0o644 << 16
            zf.writestr(info, bytes(entry["content"]))
    return buf.getvalue()


@F.pandas_udf(T.BinaryType())
def build_zip(entries: pd.Series) -> pd.Series:
    """Zip bytes from an ``array<struct<name:string, content:binary>>`` column."""
    return entries.map(lambda arr: None if arr is None else zip_bytes(arr))


def list_zip(data: bytes | None):
    if data is None:
        return None
    with zipfile.ZipFile(io.BytesIO(bytes(data))) as zf:
        return [{"name": i.filename, "size": i.file_size} for i in zf.infolist()]


@F.pandas_udf(ENTRY_LIST)
def zip_entries(zips: pd.Series) -> pd.Series:
    """The entry names and uncompressed sizes of each zip, read back from its bytes."""
    return zips.map(list_zip)


STORED = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("content_length", T.LongType()),
        T.StructField("content_md5", T.StringType()),
    ]
)


def store_packages(packages, root: str):
    """Write each row's ``zip`` to ``<root>/<location>`` and describe the object.

    ``packages`` has request_id, location (``sdes/<owner>/<correlation_id>.zip``)
    and zip. ``root`` is a folder as Spark resolves it: a URI, or a path on
    the session's default file system. Writing goes through Arrow's file systems. Paths are fixed per
    request and bytes are repeatable, so a retried task is harmless.
    """

    target_root = full_uri(packages.sparkSession, root)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(target_root)
        for batch in batches:
            lengths, md5s = [], []
            for location, data in zip(batch["location"], batch["zip"]):
                data = bytes(data)
                target = f"{base.rstrip('/')}/{location}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                lengths.append(len(data))
                md5s.append(base64.b64encode(hashlib.md5(data).digest()).decode("ascii"))
            yield pd.DataFrame(
                {"request_id": batch["request_id"], "location": batch["location"], "content_length": lengths, "content_md5": md5s}
            )

    return packages.select("request_id", "location", "zip").mapInPandas(write, STORED)
