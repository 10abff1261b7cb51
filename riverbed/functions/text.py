"""Column functions for splitting, normalising and case-mapping text.

All of them are JVM expressions (regular expressions, ``split``, ``filter``),
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: the Unicode White_Space property plus the
# four information separators U+001C to U+001F, the set that Python's
# ``str.split()`` treats as white space.
WHITE_SPACE_CLASS = r"[\p{IsWhite_Space}\x1c-\x1f]"

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"

# Marks stripped from both ends of a word when counting normalised words.
EDGE_PUNCTUATION = ".,!?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _runs_outside(char_class: str) -> str:
    """A pattern matching maximal runs of characters not in ``char_class``."""
    return "[^" + char_class[1:-1] + "]+"


def tokenize_whitespace(text: Column | str) -> Column:
    """Maximal runs of non-white-space characters; never an empty token.

    Matched directly (no split-then-filter lambda), so the expression stays
    inside generated code together with the explode that usually follows.
    """
    return F.regexp_extract_all(_col(text), F.lit(_runs_outside(WHITE_SPACE_CLASS)), 0)


def tokenize_ascii(text: Column | str) -> Column:
    """Pieces between runs of ASCII white space, without empty pieces."""
    return F.regexp_extract_all(_col(text), F.lit(_runs_outside(ASCII_SPACE_CLASS)), 0)


def tokenize_ascii_keep_empty(text: Column | str) -> Column:
    """Split on runs of ASCII white space the way a Java ``split("\\s+")`` does.

    A leading separator yields a leading empty token, trailing empty tokens
    are removed, an empty line yields one empty token and a line made only of
    separators yields none.
    """
    t = _col(text)
    pieces = F.split(t, ASCII_SPACE_CLASS + "+", -1)
    blank = F.regexp_like(t, F.lit("^" + ASCII_SPACE_CLASS + "+$"))
    last_empty = F.element_at(pieces, -1) == F.lit("")
    return (
        F.when(t == "", F.array(F.lit("")))
        .when(blank, F.array().cast("array<string>"))
        .when(last_empty, F.slice(pieces, 1, F.size(pieces) - 1))
        .otherwise(pieces)
    )


def split_on(text: Column | str, separator: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty pieces."""
    import re

    return F.split(_col(text), re.escape(separator), -1)


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(
        _col(text), "^" + WHITE_SPACE_CLASS + "+|" + WHITE_SPACE_CLASS + "+$", ""
    )


def normalize_token(token: Column | str, marks: str = EDGE_PUNCTUATION) -> Column:
    """Lower-case a token, then strip the given marks from both of its ends."""
    return F.btrim(F.lower(_col(token)), F.lit(marks))


def upper_text(value: Column | str) -> Column:
    """Upper-case with the full Unicode case mapping ('ß' becomes 'SS')."""
    return F.upper(_col(value).cast("string"))
