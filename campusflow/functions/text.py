"""Text cleaning and number extraction as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space characters that Python's str.split() splits on:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000. Java regex syntax.
WHITESPACE_CLASS = (
    "[\\t-\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def clean_text(c: Column) -> Column:
    """Collapse every white-space run to one space and trim; NULL becomes ''."""
    collapsed = F.regexp_replace(F.coalesce(c, F.lit("")), WHITESPACE_CLASS + "+", " ")
    return F.btrim(collapsed, F.lit(" "))


def name_key(c: Column) -> Column:
    """Case- and spacing-insensitive form of a name: cleaned, then lower-cased."""
    return F.lower(clean_text(c))


def extract_number(c: Column, pattern: str = "[0-9]+") -> Column:
    """First match of a pattern, by default a run of ASCII digits, as a 64-bit integer.

    The whole match counts, whatever groups the pattern has. NULL if nothing matches, or if
    the match is not a decimal integer with an optional sign, or is too large.
    """
    found = F.regexp_extract(c.cast("string"), pattern, 0)
    return F.when(found.rlike(r"\A[+-]?[0-9]+\z"), found.try_cast("bigint"))


def letter_words(c: Column) -> Column:
    """Maximal runs of Unicode letters, lower-cased, as an array (order kept)."""
    return F.regexp_extract_all(F.lower(c), F.lit("\\p{L}+"), 0)


def alnum_words(c: Column) -> Column:
    """Maximal runs of Unicode letters and digits, as an array (order kept)."""
    return F.regexp_extract_all(c, F.lit("[\\p{L}\\p{Nd}]+"), 0)
