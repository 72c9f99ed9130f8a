"""Text writers: typed rows back to '::' ratings lines and LIBSVM lines.

Numbers are written as the shortest decimal that reads back as the same
double, so ``parse -> export -> parse`` is an exact round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.formatting import shortest_decimal, shortest_decimal_array


def rating_line_text(user: Column, item: Column, rating: Column, rated_at: Column) -> Column:
    """``user::item::rating::epoch_seconds`` (seconds floored)."""
    return F.concat_ws(
        "::",
        user.cast("string"),
        item.cast("string"),
        shortest_decimal(rating),
        F.unix_seconds(rated_at).cast("string"),
    )


def libsvm_text(label: Column, indices: Column, values: Column) -> Column:
    """``+1`` or ``-1`` (label above 0.5 or not), then ``index+1:value`` per entry."""
    label_text = F.when(label > 0.5, F.lit("+1")).otherwise(F.lit("-1"))
    tokens = F.zip_with(
        indices,
        shortest_decimal_array(values),
        lambda i, v: F.concat((i + 1).cast("string"), F.lit(":"), v),
    )
    return F.concat_ws(" ", label_text, tokens)
