"""Lenient typing of raw text columns.

Every landing feed arrives as text. These helpers turn that text into typed
values without ever failing a job: anything that does not read as the target
type becomes null. They are plain Column expressions, so they stay inside
Spark's generated code and work with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesmart.functions._col import as_col

# Characters treated as surrounding white space when text is trimmed.
WHITESPACE = " \t\n\r\f\v"

# An optional sign, digits, and an optional fraction; ".5" and "5." count too.
_INTEGER_LIKE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# A plain decimal numeral, optionally signed, optionally in exponent notation.
_DECIMAL_LIKE = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Exactly yyyy-MM-dd with zero-padded month and day.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trim_space(c) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line ends)."""
    return F.trim(as_col(c), F.lit(WHITESPACE))


def empty_to_null(c) -> Column:
    """Empty text reads as null, as a CSV reader does for empty fields."""
    c = as_col(c)
    return F.when(c != F.lit(""), c)


def lenient_int(c) -> Column:
    """Read text as a 32-bit integer, dropping any fraction; junk gives null.

    '007' -> 7, ' 2 ' -> 2, '1.9' -> 1, '-1.9' -> -1, '.5' -> 0, '+1' -> 1;
    'abc', '1e2', '' and values outside the int range give null.
    """
    t = trim_space(c)
    whole = F.substring_index(t, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(t.rlike(_INTEGER_LIKE), value)


def normalize_key(c) -> Column:
    """Round-trip a key through a 32-bit integer: '007' -> '7', junk -> null."""
    return lenient_int(c).cast("string")


def parse_date_strict(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text written exactly as yyyy-MM-dd naming a real day, else null."""
    c = as_col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, fmt))


def cast_price(c, precision: int = 4, scale: int = 2) -> Column:
    """Type a price as decimal(precision, scale), rounding half up.

    Surrounding white space is ignored and exponent notation is accepted
    ('1e1' -> 10.00). Values that overflow the precision after rounding
    ('99.995', '100' for decimal(4,2)) and any other text give null.
    """
    t = trim_space(c)
    return F.when(t.rlike(_DECIMAL_LIKE), t.try_cast(f"decimal({precision},{scale})"))
