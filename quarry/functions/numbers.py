"""The number grammar of the text loaders, as JVM regular expressions.

A decimal number is an optional sign, digits with an optional point and
fraction, and an optional exponent; the exact words ``NaN`` and ``Infinity``
(with an optional sign) also read as numbers.  An integer is an optional sign
and ASCII digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_BODY = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
DECIMAL_PATTERN = rf"^{DECIMAL_BODY}\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Leading and trailing white space and control characters.
_EDGE_JUNK = r"^[\s\p{Cc}\p{Z}]+|[\s\p{Cc}\p{Z}]+$"
# Leading and trailing white space only.
_EDGE_SPACE = r"^\s+|\s+$"

INT32_MIN = -2147483648
INT32_MAX = 2147483647


def trim_control(col: Column) -> Column:
    """Strip white space and control characters from both ends."""
    return F.regexp_replace(col, _EDGE_JUNK, "")


def trim_space(col: Column) -> Column:
    """Strip white space from both ends."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_decimal(col: Column) -> Column:
    return col.rlike(DECIMAL_PATTERN)


def is_int32(col: Column) -> Column:
    """An optional sign and digits, within the signed 32-bit range."""
    value = col.try_cast("bigint")
    return (
        col.rlike(INTEGER_PATTERN)
        & value.isNotNull()
        & value.between(INT32_MIN, INT32_MAX)
    )


def decimal_value(col: Column) -> Column:
    """The double a decimal-number token denotes (NaN and Infinity included)."""
    return col.try_cast("double")
