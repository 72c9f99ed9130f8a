"""Shortest round-trip decimal text of doubles.

The JVM of the cluster may print doubles with more digits than needed, so the
text writers format numbers with Python's shortest round-trip repr, vectorized
over Arrow batches: an integral value prints without a fraction (``4``), any
other value as the fewest digits that read back as the same double.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shortest(x: float) -> str | None:
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    text = repr(float(x))
    if text.endswith(".0"):
        text = text[:-2]
    return text


@F.pandas_udf(T.StringType())
def _shortest_udf(values: pd.Series) -> pd.Series:
    # Arrow hands nulls to pandas as NaN; callers drop null values beforehand.
    return values.map(_shortest).astype(object)


def shortest_decimal(col: Column) -> Column:
    """The shortest decimal text that reads back as the same double."""
    return _shortest_udf(col.cast("double"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def _shortest_array_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda arr: None if arr is None else [_shortest(float(v)) for v in arr])


def shortest_decimal_array(col: Column) -> Column:
    """Element-wise :func:`shortest_decimal` of an array of doubles."""
    return _shortest_array_udf(col)
