"""Rendering rows as text lines for text, message and console sinks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_value_line(key: Column | str, value: Column | str, separator: str = ": ") -> Column:
    """'key<separator>value', e.g. 'word: 3' or 'token=3'."""
    return F.concat(_col(key).cast("string"), F.lit(separator), _col(value).cast("string"))


def labelled(label: str, value: Column | str, separator: str = ": ") -> Column:
    """'label<separator>value'; a NULL value renders as an empty text."""
    return F.concat(F.lit(label), F.lit(separator), F.coalesce(_col(value).cast("string"), F.lit("")))


def utc_text(ts: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp as UTC text; the session time zone must be UTC."""
    return F.date_format(_col(ts), pattern)


def window_count_label(window_start: Column | str, count: Column | str) -> Column:
    """'Window starting YYYY-MM-DD HH:MM:SS: count = N' with the window's real start."""
    return F.concat(
        F.lit("Window starting "),
        utc_text(window_start),
        F.lit(": count = "),
        _col(count).cast("string"),
    )


def session_line(user: Column | str, count: Column | str, start: Column | str, end: Column | str, urls: Column | str) -> Column:
    """One text line per session summary."""
    return F.format_string(
        "%s: %d clicks from %s to %s: %s",
        _col(user),
        _col(count),
        utc_text(start, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        utc_text(end, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"),
        F.array_join(_col(urls), " "),
    )
