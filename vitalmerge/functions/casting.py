"""Casts used by staging."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def strip_blanks(col: Column) -> Column:
    """Remove surrounding white space (any Unicode white space, not only the blank)."""
    return F.regexp_replace(col, r"(?U)\A\s+|\s+\z", "")


def is_decimal_text(col: Column) -> Column:
    """True when the text, with surrounding white space removed, is a decimal number."""
    return strip_blanks(col).rlike(DECIMAL_TEXT)


def lenient_double(col: Column) -> Column:
    """Text read as a decimal number after trimming; anything else (letters, empty) is NULL."""
    stripped = strip_blanks(col)
    return F.when(stripped.rlike(DECIMAL_TEXT), stripped.try_cast("double"))


def strict_double(col: Column) -> Column:
    """Text read as a number; with ANSI mode on, a non-number raises at run time."""
    return strip_blanks(col).cast("double")
