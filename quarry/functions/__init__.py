"""Column expressions shared by the operators; all run inside the JVM."""

from quarry.functions.hashing import hashed_factor, keyed_uniform, split_label
from quarry.functions.numbers import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    decimal_value,
    is_decimal,
    is_int32,
    trim_control,
    trim_space,
)

__all__ = [
    "keyed_uniform",
    "hashed_factor",
    "split_label",
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "decimal_value",
    "is_decimal",
    "is_int32",
    "trim_control",
    "trim_space",
]
