"""Column expressions for text and numbers: blank checks, tokens, normalized forms, exact division and UTC days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is blank when it is null or holds only characters up to U+0020
# (the rule of the services' "not blank" validation).
_NON_BLANK_CHAR = r"[^\x00-\x20]"

# Index tokens: maximal runs of Unicode letters (any L category) and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def is_blank(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | ~c.rlike(_NON_BLANK_CHAR)


def trim_control(col: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends (Java's ``String.trim``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def tokens(col: Column | str, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of lower-cased tokens; a null text has no tokens.

    Runs are found on the original text and lower-cased afterwards, so case
    mapping that yields non-letter marks cannot split a token.
    """
    c = F.col(col) if isinstance(col, str) else col
    found = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(pattern), 0)
    return F.transform(found, lambda t: F.lower(t))


def code_points(col: Column | str) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.char_length(c)


def utc_day(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(time), 86_400).cast("int"))


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a long by a positive constant (no floating point)."""
    d = F.lit(int(divisor)).cast("bigint")
    return F.call_function("div", value - F.pmod(value, d), d)
