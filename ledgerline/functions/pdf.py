"""A structural PDF check that runs inside the JVM.

A form is readable when its bytes begin with ``%PDF-``, end with the
``%%EOF`` marker (trailing white space allowed) and hold a catalog whose page
tree object states its page count (``/Count``). The bytes are decoded as
ISO-8859-1, which maps every byte to one character, and searched with
regular expressions. Many writers compress the catalog into an object stream.
Only files in which the search finds no catalog, but which hold such streams,
go to Python, where their objects are unpacked for a second search.
"""

from __future__ import annotations

import re
import zlib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An object stream beyond this size when unpacked is left as it is.
MAX_UNPACKED_BYTES = 64 * 1024 * 1024

_STREAM = re.compile(rb"\bobj\b((?:(?!endobj).)*?)\bstream\r?\n", re.DOTALL)

# The last match counts in every pattern: an update in place appends new
# versions of the objects it changes, and a new trailer.
_ROOT = r"(?s).*/Root\s+(\d+\s+\d+)\s+R\b"
_CATALOG = r"(?s).*(?<![0-9])(\d+\s+\d+)\s+obj\b[^>]*/Type\s*/Catalog\b"
_PAGES = r"/Pages\s+(\d+\s+\d+)\s+R\b"
_COUNT = r"/Count\s+(\d+)"


def _found(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def _object(text: Column, reference: Column) -> Column:
    """The last definition of the object that ``reference`` (number and generation) names."""
    numbers = F.regexp_replace(reference, r"\s+", r"\\s+")
    return F.call_function("regexp_extract", text, F.concat(F.lit(r"(?s).*(?<![0-9])"), numbers, F.lit(r"\s+obj\b(.*?)endobj")), F.lit(1))


def unpack_objects(content: bytes) -> bytes:
    """Write the objects of every compressed object stream as plain objects behind it."""
    pieces, done = [], 0
    for found in _STREAM.finditer(content):
        fields = {key: int(value) for key, value in re.findall(rb"/(N|First)\s+(\d+)", found[1])}
        end = content.find(b"endstream", found.end())
        if b"/ObjStm" not in found[1] or len(fields) < 2 or end < 0:
            continue
        packed = content[found.end() : end]
        if b"/FlateDecode" in found[1]:
            unpacker = zlib.decompressobj()
            try:
                packed = unpacker.decompress(packed, MAX_UNPACKED_BYTES)
            except zlib.error:
                continue
            if unpacker.unconsumed_tail:
                continue
        elif b"/Filter" in found[1]:
            continue
        # The stream begins with the number and place of each object.
        numbers = re.findall(rb"\d+", packed[: fields[b"First"]])[: 2 * fields[b"N"]]
        places = [fields[b"First"] + int(place) for place in numbers[1::2]] + [len(packed)]
        objects = [b"\n%s 0 obj\n%s\nendobj" % (number, packed[start:stop]) for number, start, stop in zip(numbers[::2], places, places[1:])]
        pieces += [content[done:end], b"endstream\nendobj", *objects, b"\n"]
        done = end
    return b"".join([*pieces, content[done:]])


@F.pandas_udf(T.BinaryType())
def _unpacked(contents: pd.Series) -> pd.Series:
    return contents.map(lambda c: None if c is None else unpack_objects(bytes(c)))


def page_count(content: Column) -> Column:
    """Pages stated by the page tree of a readable PDF, else null.

    The catalog is the object that the last trailer names as root, or the last
    one of type catalog where no trailer names any.
    """
    plain = _plain_page_count(content)
    packed = F.when(plain.isNull() & F.decode(content, "ISO-8859-1").contains("/ObjStm"), content)
    return F.coalesce(plain, _plain_page_count(_unpacked(packed)))


def _plain_page_count(content: Column) -> Column:
    text = F.decode(content, "ISO-8859-1")
    root = F.coalesce(_found(text, _ROOT), _found(text, _CATALOG))
    catalog = _object(text, root)
    count = _found(_object(text, _found(catalog, _PAGES)), _COUNT)
    framed = content.isNotNull() & text.startswith("%PDF-") & text.rlike(r"%%EOF[\x00-\x20]*\z")
    return F.when(framed & catalog.rlike(r"/Type\s*/Catalog\b"), count.try_cast("bigint"))
