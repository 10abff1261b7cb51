"""Byte payloads of message envelopes: strict UTF-8 decoding and encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utf8(payload: Column | str) -> Column:
    """True for valid UTF-8 bytes; NULL for a NULL payload."""
    return F.is_valid_utf8(_col(payload).cast("string"))


def utf8_text(payload: Column | str) -> Column:
    """Decoded text of a valid UTF-8 payload; NULL when NULL or invalid."""
    return F.try_validate_utf8(_col(payload).cast("string"))


def utf8_bytes(text: Column | str) -> Column:
    """UTF-8 bytes of a string; other values are turned into text first."""
    return F.encode(_col(text).cast("string"), "UTF-8")
