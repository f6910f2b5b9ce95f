"""Text checks that follow JVM string rules.

Callers' limits are counted in UTF-16 code units and "blank" means every
character is at most U+0020, as the JVM's ``String.trim`` treats it. Spark's
``length`` counts code points and ``trim`` strips spaces only, so both are
written out here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(col: Column) -> Column:
    """Length in UTF-16 code units (an emoji counts 2)."""
    return F.floor(F.octet_length(F.encode(col, "UTF-16BE")) / F.lit(2))


def is_blank(col: Column) -> Column:
    """True when every character is at most U+0020 (the empty string too)."""
    return col.rlike(r"\A[\x00-\x20]*\z")


def absent(col: Column) -> Column:
    """An optional field is absent when null or empty."""
    return col.isNull() | (col == F.lit(""))
