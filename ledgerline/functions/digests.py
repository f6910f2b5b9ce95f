"""Digests and encodings of file contents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_sha1(content: Column) -> Column:
    """Base64 (padded, one line) of the SHA-1 digest of binary content."""
    return F.base64(F.unhex(F.sha1(content)))


def base64_md5(content: Column) -> Column:
    """Base64 (padded, one line) of the MD5 digest of binary content."""
    return F.base64(F.unhex(F.md5(content)))


def concat_binary(first: Column, rest: Column) -> Column:
    """The bytes of ``first`` followed by every element of the array ``rest``."""
    return F.aggregate(rest, first, lambda acc, x: F.concat(acc, x))


def utf16_sort_key(name: Column) -> Column:
    """Bytes that sort like the name's UTF-16 code units (JVM string order)."""
    return F.encode(name, "UTF-16BE")
