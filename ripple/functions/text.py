"""Column expressions for text: tokenising, cleaning and formatting.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whitespace characters text is split on: space, tab, newline, carriage
# return, form feed and vertical tab (Java regex syntax).
WHITESPACE = "[ \\t\\n\\r\\f\\x0B]"
WHITESPACE_RUN = WHITESPACE + "+"

# Characters with code point U+0000 to U+0020, removed by ``strip_control``.
CONTROL_OR_SPACE = "[\\x00-\\x20]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same whitespace characters as a literal set, for ``trim``.
WHITESPACE_CHARS = " \t\n\r\f\x0b"
# Every character with code point U+0000 to U+0020, for ``trim``.
CONTROL_OR_SPACE_CHARS = "".join(chr(i) for i in range(0x21))


def strip_whitespace(c) -> Column:
    """Remove leading and trailing whitespace (the ``WHITESPACE`` class)."""
    return F.trim(_col(c), F.lit(WHITESPACE_CHARS))


def strip_control(c) -> Column:
    """Remove leading and trailing characters with code point <= U+0020."""
    return F.trim(_col(c), F.lit(CONTROL_OR_SPACE_CHARS))


def split_whitespace(c) -> Column:
    """Array of the tokens of ``c`` split on whitespace runs, empty tokens dropped."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN), lambda t: t != F.lit(""))


def split_literal(c, sep: str, keep_empty: bool = False) -> Column:
    """Split on one literal separator; empty pieces are dropped unless asked for."""
    parts = F.split(_col(c), _regex_quote(sep))
    return parts if keep_empty else F.filter(parts, lambda t: t != F.lit(""))


def _regex_quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def collapse_whitespace(c) -> Column:
    """Replace every whitespace run by one space, without trimming."""
    return F.regexp_replace(_col(c), WHITESPACE_RUN, " ")


def normalize_token(c) -> Column:
    """Lower-case and remove one leading ``#``."""
    return F.regexp_replace(F.lower(_col(c)), "^#", "")


def is_alphabetic(c) -> Column:
    """True when the token is non-empty and made only of Unicode letters."""
    return _col(c).rlike("^\\p{IsAlphabetic}+\\z")


def zero_pad(c, width: int = 4) -> Column:
    """Decimal text padded with zeros to at least ``width`` digits (never cut)."""
    return F.format_string(f"%0{width}d", _col(c))


def md5_bucket(c, buckets: int) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 text, unsigned, modulo ``buckets``."""
    head = F.conv(F.substring(F.md5(_col(c)), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(buckets)).cast("int")


def not_blank(c) -> Column:
    """True when the text has a character above U+0020 (null counts as blank)."""
    return F.coalesce(_col(c).rlike("[^\\x00-\\x20]"), F.lit(False))


def drop_blank_records(df, fields: list[str]):
    """Drop every row where any of ``fields`` is blank."""
    keep = F.lit(True)
    for f in fields:
        keep = keep & not_blank(F.col(f))
    return df.where(keep)


def format_record(cols: list, sep: str = ",") -> Column:
    """Join the chosen fields with ``sep``, without quoting (nulls become empty)."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
