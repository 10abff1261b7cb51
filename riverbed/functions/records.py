"""Column functions that turn raw text fields into typed values.

Each parser has a validity test next to it, so a job can route bad input to a
dead-letter output instead of failing, and none of them relies on Spark's
lenient casts on their own ('80d' casts to 80.0 and ' 1e2 ' to 100.0).
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riverbed.functions.text import strip_white_space

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent; or nan, inf, infinity in any case.
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"

# A finite decimal number: the same without nan and the infinities.
FINITE_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# An ISO-8601 date-time with a 'T' separator, an optional fraction and an
# optional zone ('Z' or +hh:mm / -hh:mm); no zone means UTC.
ISO_DATE_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

# An ISO-8601 instant that must carry its zone.
ISO_INSTANT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str, finite: bool = False) -> Column:
    """True when the text, stripped of white space, is a number."""
    pattern = FINITE_NUMBER_PATTERN if finite else NUMBER_PATTERN
    return F.coalesce(F.regexp_like(strip_white_space(text), F.lit(pattern)), F.lit(False))


def number_from_text(text: Column | str, finite: bool = False) -> Column:
    """The number in the text as a double, NULL when it is not a number.

    A signed NaN ('+nan', '-nan') is NaN; Spark's cast only reads it unsigned.
    """
    stripped = strip_white_space(text)
    value = F.when(F.lower(stripped).isin("+nan", "-nan"), F.lit(float("nan"))).otherwise(stripped.try_cast("double"))
    if finite:  # digits can spell a number beyond the range of doubles
        value = F.when(F.abs(value) < F.lit(float("inf")), value)
    return F.when(is_number_text(text, finite), value)


def is_iso_date_time(text: Column | str, zone_required: bool = False) -> Column:
    pattern = ISO_INSTANT_PATTERN if zone_required else ISO_DATE_TIME_PATTERN
    return F.coalesce(F.regexp_like(_col(text), F.lit(pattern)), F.lit(False))


def iso_date_time(text: Column | str, zone_required: bool = False) -> Column:
    """Parse an ISO-8601 date-time to a timestamp; text without a zone is UTC."""
    t = _col(text)
    zoned = F.when(F.regexp_like(t, F.lit(r"(Z|[+-][0-9]{2}:[0-9]{2})$")), t).otherwise(
        F.concat(t, F.lit("Z"))
    )
    return F.when(is_iso_date_time(t, zone_required), zoned.try_cast("timestamp"))


def epoch_seconds(ts: Column | str) -> Column:
    """Fractional seconds since the epoch, kept to the microsecond."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def delimited_fields(line: Column | str, separator: str = ",") -> Column:
    """Split at every separator (no quoting) and strip white space from each field."""
    import re

    return F.transform(F.split(_col(line), re.escape(separator), -1), strip_white_space)


# --- JSON -------------------------------------------------------------------


def json_object_variant(text: Column | str) -> Column:
    """Parse text that is exactly one JSON object, apart from edge white space.

    Returns a VARIANT, or NULL for anything else: malformed or cut-short text,
    single-quoted strings, scalars, arrays, and text after the object. The
    parser itself ignores trailing text, so the line is also parsed as the
    first item of a list, alone and before another item: only a whole value
    gives lists of one and two.
    """
    t = _col(text)
    single = F.try_parse_json(t)
    is_object = F.schema_of_variant(single).startswith("OBJECT")

    def items(after: str) -> Column:
        listed = F.try_parse_json(F.concat(F.lit("["), t, F.lit(after)))
        return F.coalesce(F.size(F.try_variant_get(listed, "$", "array<variant>")), F.lit(-1))

    return F.when(is_object & (items("]") == 1) & (items(",0]") == 2), single)


def json_string_field(obj: Column, field: str) -> Column:
    """A field's value when it is a JSON string; NULL when missing or of another type."""
    value = F.variant_get(obj, f"$.{field}", "variant")
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def json_number_field(obj: Column, field: str) -> Column:
    """A field's value as a double when it is a JSON number; NULL otherwise."""
    value = F.variant_get(obj, f"$.{field}", "variant")
    kind = F.schema_of_variant(value)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith(
        "DECIMAL"
    )
    return F.when(is_number, F.try_variant_get(value, "$", "double"))


def parse_json_failfast(text: Column | str, schema: str) -> Column:
    """Parse JSON into a record, failing the job on the first malformed value.

    For jobs where bad input must stop the pipeline rather than be routed to
    a dead-letter output; single-quoted strings are rejected.
    """
    return F.from_json(_col(text), schema, {"mode": "FAILFAST", "allowSingleQuotes": "false"})


# What JSON text consists of: strings in either kind of quotes, marks, and runs of anything else.
JSON_TOKEN = re.compile(r"""\"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[{}\[\]:,]|[^"'{}\[\]:,]+""", re.DOTALL)


def values_as_written(text: str, fields: Sequence[str]) -> dict[str, str]:
    """The text of each field of a well-formed JSON object whose value is not a string; the last of a repeated field."""
    found: dict[str, str] = {}
    depth, name, start, last = 0, None, 0, ""
    for token in JSON_TOKEN.finditer(text):
        mark = token[0]
        if depth == 1 and mark in ",}":
            value = text[start: token.start()].strip(" \t\r\n")
            if name in fields:
                found.pop(name, None)
                if value[:1] not in ("'", '"'):
                    found[name] = value
            name = None
        if mark in ("{", "["):
            depth += 1
        elif mark in ("}", "]"):
            depth -= 1
            if not depth:
                break
        elif mark == ":" and depth == 1 and name is None:
            name, start = last, token.end()
        elif depth == 1 and mark[0] in "'\"":
            last = json.loads(f'"{mark[1:-1]}"', strict=False) if "\\" in mark and mark[0] == '"' else mark[1:-1]
    return found


def json_values_as_written(text: Column | str, fields: Sequence[str]) -> Column:
    """A struct of the given fields' values as they stand in the text, NULL where a value is a string or missing.

    Spark's own reader writes numbers anew (``1.50`` as 1.5) and drops the
    spaces in lists and objects. Only texts that may hold such a value for one
    of the fields are looked into. They must be well-formed objects.
    """
    names = "|".join(map(re.escape, fields))
    may_hold = _col(text).rlike(rf"""["']({names})["']\s*:\s*[^"'\s]|\\u""")

    @F.arrow_udf(", ".join(f"`{f}` string" for f in fields))
    def written(texts: pa.Array) -> pa.Array:
        found = [values_as_written(t, fields) if t is not None else {} for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([v.get(f) for v in found], pa.string()) for f in fields], names=list(fields))

    return written(F.when(may_hold, _col(text)))


def with_default(value: Column | str, default) -> Column:
    """A field's value, or ``default`` when it is missing or NULL."""
    return F.coalesce(_col(value), F.lit(default))


def set_field(record: Column | str, name: str, value: Column) -> Column:
    """A copy of a struct with one field set (added or replaced)."""
    return _col(record).withField(name, value)
