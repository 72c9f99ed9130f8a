"""Delimited ratings text: validation, parsing and finding a file's separator.

A ratings line reads ``user::item::rating[::epoch_seconds[::more]]``; other separators
than ``::`` can be named, or found from a file's own lines.  Lines are judged one by one, entirely with JVM column expressions, so validation is
a narrow map over any number of files with no shuffle.

Status of a line, first match wins:

* ``blank``           empty or only white space;
* ``too_few_fields``  fewer than 3 fields after dropping trailing empty fields;
* ``bad_id``          user or item is not an optional sign and ASCII digits, or
                      lies outside the signed 32-bit range;
* ``bad_rating``      the rating, trimmed of white space and control
                      characters, is not a decimal number;
* ``nan_rating``      the rating is NaN or infinite;
* ``ok``              otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import (
    decimal_value,
    is_decimal,
    is_int32,
    trim_control,
)

STATUSES = ("ok", "blank", "too_few_fields", "bad_id", "bad_rating", "nan_rating")
SEPARATOR = "::"
KNOWN_SEPARATORS = (SEPARATOR, "\t", ",", "|")


def _fields(value: Column, sep: Column | str) -> Column:
    # Java-style split keeps trailing empty fields; they are dropped when counting.
    # \Q and \E make the separator literal text in the pattern.
    pattern = F.concat(F.lit(r"\Q"), sep, F.lit(r"\E")) if isinstance(sep, Column) else rf"\Q{sep}\E"
    return F.split(value, pattern, -1)


def _field_count(fields: Column) -> Column:
    """Number of fields once trailing empty fields are dropped."""
    return F.coalesce(
        F.array_max(
            F.transform(fields, lambda x, i: F.when(x != F.lit(""), i + 1).otherwise(0))
        ),
        F.lit(0),
    )


def line_status(value: Column, sep: Column | str = SEPARATOR) -> Column:
    """Validation status of one ratings line (see the module docstring)."""
    fields = _fields(value, sep)
    user, item = F.get(fields, 0), F.get(fields, 1)
    rating_text = trim_control(F.get(fields, 2))
    rating = decimal_value(rating_text)
    return (
        F.when(value.rlike(r"^\s*$"), F.lit("blank"))
        .when(_field_count(fields) < 3, F.lit("too_few_fields"))
        .when(~(is_int32(user) & is_int32(item)), F.lit("bad_id"))
        .when(~is_decimal(rating_text), F.lit("bad_rating"))
        .when(F.isnan(rating) | (F.abs(rating) == F.lit(float("inf"))), F.lit("nan_rating"))
        .otherwise(F.lit("ok"))
    )


def validate_rating_lines(lines: DataFrame, value_col: str = "value", sep: Column | str = SEPARATOR) -> DataFrame:
    """Add a ``status`` column to a table of ratings lines."""
    return lines.withColumn("status", line_status(F.col(value_col), sep))


def find_separators(lines: DataFrame, separators: tuple[str, ...] = KNOWN_SEPARATORS) -> DataFrame:
    """Add ``sep``: of ``separators``, the one under which most lines of the same ``path`` are well-formed.

    Of equally good ones, the first wins, also in a file without a well-formed line.  The
    counts come from one scan and have a row for each file.
    """
    well_formed = [F.count_if(line_status(F.col("value"), sep) == "ok") for sep in separators]
    counts = lines.groupBy("path").agg(F.array(*well_formed).alias("_ok"))
    best = F.array_position("_ok", F.array_max("_ok")).cast("int")
    files = counts.select(F.col("path").alias("_file"), F.element_at(F.array(*map(F.lit, separators)), best).alias("sep"))
    return lines.join(files, F.col("path").eqNullSafe(F.col("_file"))).drop("_file")


def _epoch_field(fields: Column) -> Column:
    text = trim_control(F.get(fields, 3))
    seconds = text.try_cast("bigint")
    # Timestamps count microseconds in 64 bits; later times have no value.
    in_range = seconds.between(0, (2**63 - 1) // 10**6)
    return F.when(
        text.rlike(r"^[0-9]+$") & in_range, F.timestamp_seconds(seconds)
    ).cast("timestamp")


def typed_columns(value: Column, sep: Column | str = SEPARATOR) -> dict[str, Column]:
    """Typed fields of an 'ok' line: user_id, item_id, rating and rated_at."""
    fields = _fields(value, sep)
    return {
        "user_id": F.get(fields, 0).cast("int"),
        "item_id": F.get(fields, 1).cast("int"),
        "rating": decimal_value(trim_control(F.get(fields, 2))),
        "rated_at": _epoch_field(fields),
    }


def parse_rating_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",),
                       sep: Column | str = SEPARATOR) -> DataFrame:
    """Typed ratings of the well-formed lines; other lines are left out.

    Returns ``keep`` columns plus ``user_id int, item_id int, rating double``.
    Fields after the third are dropped; the rating is taken exactly as
    written (no range check), and repeated lines stay repeated.
    """
    typed = typed_columns(F.col("value"), sep)
    return (
        validate_rating_lines(lines, sep=sep)
        .where(F.col("status") == "ok")
        .select(
            *keep,
            typed["user_id"].alias("user_id"),
            typed["item_id"].alias("item_id"),
            typed["rating"].alias("rating"),
        )
    )


def read_rating_text(spark, path: str) -> DataFrame:
    """Distributed scan of headerless ratings text files into a line table.

    ``line_id`` is unique per line but only ordered within a file; ``path``
    is the source file and ``line_no`` is left null (text scans split files).
    """
    return (
        spark.read.text(path)
        .withColumn("path", F.input_file_name())
        .withColumn("line_id", F.monotonically_increasing_id())
        .withColumn("line_no", F.lit(None).cast("bigint"))
        .select("line_id", "path", "line_no", "value")
    )


def read_ratings(spark, path: str, sep: str | None = SEPARATOR) -> DataFrame:
    """Typed ratings from headerless text files (malformed lines skipped).

    With ``sep=None``, each file's separator is found from its lines.
    """
    lines = read_rating_text(spark, path)
    if sep is None:
        return parse_rating_lines(find_separators(lines), sep=F.col("sep"))
    return parse_rating_lines(lines, sep=sep)
