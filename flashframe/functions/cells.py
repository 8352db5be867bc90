"""Parsing raw text cells of loader files.

Loader files are read as text first, so a bad value never fails the load;
these expressions decide, per cell, whether it is missing, whether it fits a
declared type, and what its typed value is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for a missing value, compared after trimming and lower-casing.
MISSING_TOKENS = ("", "nan", "na", "n/a", "null")

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number with an optional exponent; a plain integer also matches.
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_missing(c: Column) -> Column:
    """True for NULL, empty-after-trim, or a missing-value token (any case)."""
    return c.isNull() | F.lower(strip_ws(c)).isin(*MISSING_TOKENS)


def parse_integer(c: Column) -> Column:
    """64-bit integer from an optional sign and digits; NULL when it doesn't fit."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def parse_float(c: Column) -> Column:
    """Double from a decimal number with optional exponent, or an integer."""
    s = strip_ws(c)
    return F.when(s.rlike(FLOAT_PATTERN), s.try_cast("double"))


def is_number(c: Column) -> Column:
    """True for a decimal number with optional exponent, or an integer."""
    return strip_ws(c).rlike(FLOAT_PATTERN)


def parse_decimal(c: Column, scale: int) -> Column:
    """Decimal with ``scale`` places from the same text forms as :func:`parse_float`;
    NULL when the whole part needs more than 38 - ``scale`` digits."""
    return F.when(is_number(c), strip_ws(c).try_cast(f"decimal(38,{scale})"))


def truncate_to_integer(c: Column) -> Column:
    """64-bit integer from a decimal number, truncated toward zero; NULL when it doesn't fit."""
    # A cast rounds what lies beyond its places, so digits there are cut off first.
    cut = F.regexp_replace(strip_ws(c), r"^([+-]?[0-9]*\.[0-9]{18})[0-9]+$", "$1")
    return parse_decimal(cut, 18).try_cast("long")


def parse_as(c: Column, kind: str) -> Column:
    """Typed value of a cell for a contract type: ``integer``, ``float`` or ``text``."""
    if kind == "integer":
        return parse_integer(c)
    if kind == "float":
        return parse_float(c)
    return c


def fits(c: Column, kind: str) -> Column:
    """True when a non-missing cell parses as ``kind``."""
    if kind == "text":
        return F.lit(True)
    return parse_as(c, kind).isNotNull()
