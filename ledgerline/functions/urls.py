"""Callback URL checks with the JVM URL parser's rules.

A URL is accepted when, after trimming characters up to U+0020 at both ends
and an optional ``url:`` prefix, it starts with the scheme ``http``,
``https``, ``ftp`` or ``file`` (any case) and a colon, and any port is
numeric. Host characters and spaces are not checked. The host is the
authority after ``//`` up to the first ``/``, ``?`` or ``#``, without user
information and port.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRIM = r"^[\x00-\x20]+|[\x00-\x20]+$"
_SCHEME = r"(?is)\A(?:url:)?(?:https?|ftp|file):.*\z"
_AUTHORITY = r"(?is)\A(?:url:)?[a-z]+://([^/?#]*)"


def _trimmed(url: Column) -> Column:
    return F.regexp_replace(url, _TRIM, "")


def callback_host(url: Column) -> Column:
    authority = F.regexp_extract(_trimmed(url), _AUTHORITY, 1)
    without_user = F.regexp_replace(authority, r"^.*@", "")
    return F.regexp_extract(without_user, r"^([^:]*)", 1)


def url_parses(url: Column) -> Column:
    trimmed = _trimmed(url)
    authority = F.regexp_replace(F.regexp_extract(trimmed, _AUTHORITY, 1), r"^.*@", "")
    port_ok = ~authority.contains(":") | authority.rlike(r"\A[^:]*:\d*\z")
    return trimmed.rlike(_SCHEME) & port_ok


def host_allowed(url: Column, suffix: str, allow_localhost: bool) -> Column:
    host = callback_host(url)
    ok = host.endswith(suffix)
    if allow_localhost:
        ok = ok | (host == F.lit("localhost"))
    return ok
