"""Deterministic MD5 keys.

A key is the lower-case hex MD5 of its parts rendered as text, NULL rendered
as the empty string, joined by a vertical bar (the separator is not escaped).
Timestamps render as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` in UTC with the
fraction trimmed of trailing zeros and left out when zero, dates as
``YYYY-MM-DD`` and integers as plain decimal text, so keys are stable across
engines and sessions.  The session time zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"


def timestamp_text(col: Column | str) -> Column:
    """UTC text of a timestamp with a ``+00`` zone suffix.

    Spark's cast to string already trims trailing zeros of the fraction and
    drops a zero fraction; only the zone suffix is appended.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(c.cast("string"), F.lit("+00"))


def key_text(col: Column | str, kind: str = "auto") -> Column:
    """Text of one key part; ``kind`` is ``timestamp`` for timestamp parts."""
    c = F.col(col) if isinstance(col, str) else col
    if kind == "timestamp":
        return timestamp_text(c)
    return c.cast("string")


def surrogate_key(*parts: Column) -> Column:
    """MD5 over the parts' text, NULL as empty string, joined by ``|``.

    Pass timestamp parts through :func:`timestamp_text` first.
    """
    texts = [F.coalesce(p.cast("string"), F.lit("")) for p in parts]
    return F.md5(F.concat_ws(SEPARATOR, *texts))
