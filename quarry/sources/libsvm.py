"""LIBSVM text (``label index:value index:value ...``): validation, parsing, export.

Status of a line after trimming white space, first match wins:

* ``skipped``     empty or starting with ``#`` (comments vanish silently);
* ``bad_label``   the first token is not a decimal number;
* ``bad_token``   a later token is not ``index:value`` with an integer index
                  and a decimal value (``NaN`` allowed);
* ``index_zero``  an index is below 1;
* ``unsorted``    indices are not strictly ascending;
* ``ok``          otherwise.

Tokens are separated by runs of white space.  Indices in the file are
one-based; parsed examples carry zero-based ``indices`` and their ``values``
as parallel arrays, the label mapped to 1.0 when above 0.5 and to 0.0 else.
Everything is a column expression, so parsing is a narrow map.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.numbers import DECIMAL_BODY, decimal_value, is_decimal, trim_space

STATUSES = ("ok", "skipped", "bad_label", "bad_token", "index_zero", "unsorted")
_ENTRY_PATTERN = rf"^[+-]?[0-9]+:{DECIMAL_BODY}$"


def _tokens(value: Column) -> Column:
    return F.split(trim_space(value), r"\s+", -1)


def _entries(tokens: Column) -> Column:
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))


def _entry_index(token: Column) -> Column:
    # An index that does not fit 32 bits cannot address a feature; it reads as null.
    return F.substring_index(token, ":", 1).try_cast("int")


def _entry_value(token: Column) -> Column:
    return decimal_value(F.substring_index(token, ":", -1))


def _status(trimmed: Column, tokens: Column, indices: Column) -> Column:
    """Status from materialized ``tokens`` and parsed ``indices`` columns."""
    entries = _entries(tokens)
    well_formed = F.forall(
        entries, lambda t: t.rlike(_ENTRY_PATTERN) & _entry_index(t).isNotNull()
    )
    n = F.size(indices)
    tail = F.slice(indices, 2, F.greatest(n - 1, F.lit(0)))
    head = F.slice(indices, 1, F.greatest(n - 1, F.lit(0)))
    ascending = F.forall(F.zip_with(tail, head, lambda b, a: b > a), lambda ok: ok)
    return (
        F.when((trimmed == F.lit("")) | trimmed.startswith("#"), F.lit("skipped"))
        .when(~is_decimal(tokens.getItem(0)), F.lit("bad_label"))
        .when(~well_formed, F.lit("bad_token"))
        .when(F.exists(indices, lambda i: i < 1), F.lit("index_zero"))
        .when(~ascending, F.lit("unsorted"))
        .otherwise(F.lit("ok"))
    )


def validate_libsvm_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``status`` and ``n_entries`` (entries of 'ok' lines, else null).

    Tokens and indices are materialized as columns first, so every check is
    linear in the line length, even for lines with thousands of entries.
    """
    staged = (
        lines.withColumn("_trimmed", trim_space(F.col(value_col)))
        .withColumn("_tokens", F.split(F.col("_trimmed"), r"\s+", -1))
        .withColumn("_indices", F.transform(_entries(F.col("_tokens")), _entry_index))
    )
    return (
        staged.withColumn("status", _status(F.col("_trimmed"), F.col("_tokens"), F.col("_indices")))
        .withColumn("n_entries", F.when(F.col("status") == "ok",
                                        F.size(F.col("_indices"))).cast("int"))
        .drop("_trimmed", "_tokens", "_indices")
    )


def example_columns(value: Column) -> dict[str, Column]:
    """label (0/1), zero-based indices and values of an 'ok' line."""
    tokens = _tokens(value)
    entries = _entries(tokens)
    return {
        "label": F.when(decimal_value(tokens.getItem(0)) > 0.5, 1.0).otherwise(0.0),
        "indices": F.transform(entries, lambda t: _entry_index(t) - 1),
        "values": F.transform(entries, _entry_value),
    }


def parse_libsvm_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Labelled sparse examples from the 'ok' lines; other lines are left out."""
    cols = example_columns(F.col("value"))
    return (
        validate_libsvm_lines(lines)
        .where(F.col("status") == "ok")
        .select(
            *keep,
            cols["label"].alias("label"),
            cols["indices"].alias("indices"),
            cols["values"].alias("values"),
        )
    )


def libsvm_dimension(validated: DataFrame) -> DataFrame:
    """Inferred dimension of validated LIBSVM lines, as one row.

    ``num_features`` is the largest one-based index on an 'ok' line (0 when no
    ok line has an entry); ``n_examples`` and ``n_entries`` count ok lines and
    their tokens.  One aggregation pass; the last index of an ok line is its
    largest, because ok lines are strictly ascending.
    """
    ok = validated.where(F.col("status") == "ok")
    last_index = F.when(
        F.col("n_entries") > 0,
        _entry_index(F.element_at(_tokens(F.col("value")), -1)),
    )
    return ok.agg(
        F.coalesce(F.max(last_index), F.lit(0)).cast("int").alias("num_features"),
        F.count(F.lit(1)).alias("n_examples"),
        F.coalesce(F.sum("n_entries"), F.lit(0)).cast("bigint").alias("n_entries"),
    )


def binary_label(label: Column) -> Column:
    """1.0 when the label is above 0.5, 0.0 when at or below, null when null.

    Maps both plus-or-minus-one and 0/1 label files onto 0/1 classes.
    """
    return (
        F.when(label.isNull(), F.lit(None).cast("double"))
        .when(label > 0.5, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def read_libsvm_text(spark, path: str) -> DataFrame:
    """Distributed scan of LIBSVM text files into a line table.

    ``line_id`` is unique (task-ordered), ``path`` is the source file and
    ``line_no`` is left null, because text scans split files across tasks.
    """
    return (
        spark.read.text(path)
        .withColumn("path", F.input_file_name())
        .withColumn("line_id", F.monotonically_increasing_id())
        .withColumn("line_no", F.lit(None).cast("bigint"))
        .select("line_id", "path", "line_no", "value")
    )


def known_features(examples: DataFrame, num_features: int) -> DataFrame:
    """``examples`` without the entries whose feature is at or beyond ``num_features``."""
    kept = F.filter(F.arrays_zip("indices", "values"), lambda e: e["indices"] < num_features)
    return (examples.withColumn("_kept", kept)
            .withColumns({name: F.col("_kept").getField(name) for name in ("indices", "values")}).drop("_kept"))


def read_libsvm(spark, path: str, num_features: int | None = None) -> DataFrame:
    """Labelled sparse examples from LIBSVM text files (malformed lines skipped).

    With ``num_features``, examples are read into that many features, such as those of a
    model trained before; entries beyond them are left out.
    """
    examples = parse_libsvm_lines(read_libsvm_text(spark, path))
    return examples if num_features is None else known_features(examples, num_features)
