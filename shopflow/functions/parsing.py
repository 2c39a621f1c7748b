"""Strict text-to-number parsing as column expressions, evaluated JVM-side.

Form posts carry quantity and amount as free text. Spark's casts are lenient in ways
intake must not be (``try_cast`` reads ``'1e2'`` and non-ASCII digits as numbers), so
each parser checks the text against an ASCII pattern first and casts only what passes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# ASCII decimal: optional sign, digits, optional point followed by digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# Leading or trailing white space, including the Unicode space characters. The look-behind
# starts a trailing match only at the first character of a run, so long runs inside a text
# are read once.
EDGE_SPACE = r"^[\s\p{Z}]+|(?<![\s\p{Z}])[\s\p{Z}]+$"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space (ASCII and Unicode)."""
    return F.regexp_replace(col, EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True when the value is null, empty or white space only."""
    return col.isNull() | ~col.rlike(r"[^\s\p{Z}]")


def parse_int(col: Column) -> Column:
    """Trimmed ASCII integer within int range, else null."""
    text = strip_spaces(col)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_money(col: Column, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed ASCII decimal rounded half up to ``scale`` places; null if unreadable or too wide."""
    text = strip_spaces(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def parse_utc_timestamp(col: Column) -> Column:
    """ISO timestamp text; text without a zone is read as UTC whatever the session zone."""
    text = strip_spaces(col)
    has_zone = text.rlike(r"[T ][0-9:.]+(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")
    return F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def rounded_ratio(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Exact decimal ratio rounded half away from zero; null when the denominator is 0."""
    return F.round(F.try_divide(numerator, denominator), places)
