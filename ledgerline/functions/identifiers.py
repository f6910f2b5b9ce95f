"""Identifiers derived from a request, so a replayed batch gets the same ones.

A submission reference is 12 characters of ``0-9A-Z``; a correlation id is a
version-4-shaped UUID. Both come from SHA-256 of a salt and the request's
owner and delivery id, so rerunning a batch gives the same identifiers and
the ledger's unique keys catch any collision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digest(salt: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\u0000", F.lit(salt), *parts), 256)


def derived_reference(owner: Column, request_id: Column, salt: str = "reference") -> Column:
    """Twelve characters of ``0-9A-Z``, one per byte pair of the digest."""
    digest = _digest(salt, owner, request_id)
    chars = []
    for i in range(12):
        pair = F.conv(F.substring(digest, 4 * i + 1, 4), 16, 10).cast("int")
        chars.append(F.substring(F.lit(ALPHABET), (pair % F.lit(36)) + F.lit(1), 1))
    return F.concat(*chars)


def derived_uuid(owner: Column, request_id: Column, salt: str = "correlation") -> Column:
    """A lower-case UUID (version 4, IETF variant) taken from the digest."""
    d = _digest(salt, owner, request_id)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(d, 17, 1), 16, 10).cast("int") % F.lit(4)) + F.lit(1), 1)
    return F.concat(
        F.substring(d, 1, 8), F.lit("-"),
        F.substring(d, 9, 4), F.lit("-4"),
        F.substring(d, 14, 3), F.lit("-"), variant,
        F.substring(d, 18, 3), F.lit("-"),
        F.substring(d, 21, 12),
    )
