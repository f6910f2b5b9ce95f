"""ISO date-time parsing for the time of receipt.

The accepted shape is ``yyyy-MM-ddTHH:mm[:ss[.fffffffff]]`` with an optional
offset (``Z`` or ``+HH:MM[:SS]``) and an optional ``[zone]``; the letters
``T`` and ``Z`` may be lower case, as the JVM's ISO parser allows. The offset and
zone are dropped: the local date-time is taken as UTC. Spark's own cast would
shift by the offset, accept a bare date or a space for ``T`` and refuse a
zone suffix, so the shape is checked with a pattern and only the local part
is cast. Jobs run with the session time zone set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = (
    r"\A(\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}(?::\d{2}(?:\.\d{0,9})?)?)"
    r"(?:[Zz]|[+-]\d{2}:\d{2}(?::\d{2})?)?(?:\[[A-Za-z0-9_+\-/]+\])?\z"
)


def local_part(text: Column) -> Column:
    """The local date-time text, without offset or zone; null when not ISO."""
    return F.when(text.rlike(_SHAPE), F.upper(F.regexp_replace(F.regexp_extract(text, _SHAPE, 1), r"\.$", "")))


def receipt_time(text: Column) -> Column:
    """The local date-time as a UTC timestamp, or null when not a valid ISO date-time."""
    return local_part(text).try_cast("timestamp_ntz").cast("timestamp")
