"""Ingest of raw text: validation reports, parsing, load jobs and exports.

The line tables (``rating_lines``, ``libsvm_lines``) hold one raw text line
per row with ``line_id``, ``path`` and ``line_no``.  Load jobs write a typed
table and a quarantine table of rejected lines; both are replaced on a rerun,
so running a load twice over the same input leaves the same tables.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ratings import keyed_split, pair_key, valid_rating
from quarry.plans.common import run_dir, tables, write_parquet
from quarry.sources import libsvm, rating_lines
from quarry.sources.writers import rating_line_text


class NoValidLines(RuntimeError):
    """Raised by a load job when not a single input line is well-formed."""


# --- ratings text ---------------------------------------------------------

def validate_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every raw ratings line: 'ok' or its first defect."""
    lines = tables(spark, data_dir, "rating_lines")[0]
    return rating_lines.validate_rating_lines(lines).select("line_id", "path", "line_no", "status")


def parse_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings of the well-formed lines; other lines are skipped."""
    return rating_lines.parse_rating_lines(tables(spark, data_dir, "rating_lines")[0])


def rating_line_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (file, status) with the first line number of each."""
    validated = rating_lines.validate_rating_lines(tables(spark, data_dir, "rating_lines")[0])
    return validated.groupBy("path", "status").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def split_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed ratings with the 80/20 split keyed on ``user_id:item_id``."""
    parsed = rating_lines.parse_rating_lines(tables(spark, data_dir, "rating_lines")[0])
    return keyed_split(parsed, pair_key())


def load_ratings_text(lines: DataFrame, out_dir: str, sep: str | None = rating_lines.SEPARATOR) -> DataFrame:
    """Validate lines, write ``ratings`` and ``quarantine`` tables under ``out_dir``.

    With ``sep=None``, each file's separator is found from its lines, and both tables
    have it in a column ``sep``.
    Typed rows carry ``line_id, path, user_id, item_id, rating, rated_at``;
    rejected lines keep ``line_id, path, line_no, value, status``.  Fails only
    when no line is well-formed.  Both tables are overwritten, so a rerun is
    idempotent.
    """
    found = ["sep"] if sep is None else []
    if sep is None:
        lines, sep = rating_lines.find_separators(lines), F.col("sep")
    # Validated once, then written to both tables.
    validated = rating_lines.validate_rating_lines(lines, sep=sep).persist(StorageLevel.MEMORY_AND_DISK)
    typed = rating_lines.typed_columns(F.col("value"), sep)
    good = validated.where(F.col("status") == "ok").select(
        "line_id", "path", *found,
        typed["user_id"].alias("user_id"), typed["item_id"].alias("item_id"),
        typed["rating"].alias("rating"), typed["rated_at"].alias("rated_at"),
    )
    bad = validated.where(F.col("status") != "ok").select(
        "line_id", "path", *found, "line_no", "value", "status"
    )
    try:
        table = write_parquet(good, os.path.join(out_dir, "ratings"))
        write_parquet(bad, os.path.join(out_dir, "quarantine"))
    finally:
        validated.unpersist()
    if table.limit(1).count() == 0:
        raise NoValidLines("no well-formed ratings line in the input")
    return table


def load_rating_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole ratings ingest: validate, quarantine, write the typed table."""
    lines = tables(spark, data_dir, "rating_lines")[0]
    return load_ratings_text(lines, run_dir(spark, "load-rating-files", out_dir))


def export_rating_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ratings back to headerless '::' lines, also written as text files."""
    ratings = tables(spark, data_dir, "ratings")[0]
    rows = ratings.where(valid_rating() & F.col("rated_at").isNotNull()).select(
        "user_id", "item_id", "rating",
        rating_line_text(F.col("user_id"), F.col("item_id"), F.col("rating"), F.col("rated_at"))
        .alias("line"),
    )
    folder = os.path.join(run_dir(spark, "export-rating-lines", out_dir), "ratings")
    rows.select("line").write.mode("overwrite").text(folder)
    return rows


# --- LIBSVM text -----------------------------------------------------------

def validate_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and entry count of every raw LIBSVM line."""
    lines = tables(spark, data_dir, "libsvm_lines")[0]
    return libsvm.validate_libsvm_lines(lines).select("line_id", "status", "n_entries")


def parse_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples (0/1 label, zero-based indices, values) of the usable lines."""
    return libsvm.parse_libsvm_lines(tables(spark, data_dir, "libsvm_lines")[0])


def libsvm_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred feature dimension, usable lines and entries."""
    lines = tables(spark, data_dir, "libsvm_lines")[0]
    return libsvm.libsvm_dimension(libsvm.validate_libsvm_lines(lines))


def split_libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed examples with the 80/20 split keyed on ``line_id``."""
    parsed = parse_libsvm_lines(spark, data_dir)
    return keyed_split(parsed, F.col("line_id").cast("string")).select("line_id", "label", "split")


def load_libsvm_text(lines: DataFrame, out_dir: str) -> DataFrame:
    """Validate LIBSVM lines; write ``examples`` (with ``num_features``) and ``quarantine``.

    Blank and comment lines vanish without quarantine.  The dimension is one
    small aggregation, attached to every row as a scalar subquery.
    """
    validated = libsvm.validate_libsvm_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    cols = libsvm.example_columns(F.col("value"))
    dim = libsvm.libsvm_dimension(validated).select("num_features").scalar()
    good = validated.where(F.col("status") == "ok").select(
        "line_id", cols["label"].alias("label"), cols["indices"].alias("indices"),
        cols["values"].alias("values"), dim.alias("num_features"),
    )
    bad = validated.where(~F.col("status").isin("ok", "skipped")).select(
        "line_id", "path", "line_no", "value", "status"
    )
    try:
        table = write_parquet(good, os.path.join(out_dir, "examples"))
        write_parquet(bad, os.path.join(out_dir, "quarantine"))
    finally:
        validated.unpersist()
    return table


def load_libsvm_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole LIBSVM ingest: validate, quarantine, write examples and dimension."""
    lines = tables(spark, data_dir, "libsvm_lines")[0]
    return load_libsvm_text(lines, run_dir(spark, "load-libsvm-files", out_dir))
