"""Reports over the labelled examples table, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import examples as ops
from quarry.operators.metrics import auc_from_counts, exact_auc
from quarry.plans.common import run_dir, tables
from quarry.sources.libsvm import binary_label, parse_libsvm_lines
from quarry.sources.writers import libsvm_text


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "examples")[0]


def count_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Examples, classes, null labels, empty rows and entries, before training."""
    return ops.count_examples(_examples(spark, data_dir))


def binarize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labels next to their 0/1 classes (label above 0.5 is positive)."""
    ex = _examples(spark, data_dir)
    return ex.select("example_id", F.col("label").alias("raw_label"),
                     binary_label(F.col("label")).alias("label01"))


def keyed_split_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled examples assigned to an 80/20 split by a seeded hash of the id."""
    return ops.keyed_split_examples(_examples(spark, data_dir)).select(
        "example_id", "label01", "split"
    )


def split_sizes_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and positives of each keyed example split."""
    return ops.split_sizes_examples(ops.keyed_split_examples(_examples(spark, data_dir)))


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-feature document frequency, positives, value sum and max, and idf."""
    return ops.feature_stats(_examples(spark, data_dir))


def libsvm_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the LIBSVM lines differs from the examples table, before a model scores them."""
    return ops.feature_drift(_examples(spark, data_dir), parse_libsvm_lines(tables(spark, data_dir, "libsvm_lines")[0]))


def duplicate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical examples stored under two or more ids."""
    return ops.duplicate_examples(_examples(spark, data_dir))


def split_leakage_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out examples whose exact label and features also occur in training."""
    return ops.split_leakage_examples(ops.keyed_split_examples(_examples(spark, data_dir)))


def roc_auc_by_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the number of entries as a score (heavy ties)."""
    ex = _examples(spark, data_dir).where(F.col("label").isNotNull())
    scored = ex.select(F.size("indices").cast("double").alias("score"),
                       binary_label(F.col("label")).alias("label"))
    return exact_auc(scored, "score", "label")


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of each feature's value alone, absent counting as 0.

    Per feature, the rows that contain it are grouped by value; the rows that
    do not all score 0, so they enter as one synthetic tie group per feature
    holding the remaining positives and negatives.  No row is ever expanded
    to the full dimension.
    """
    ex = _examples(spark, data_dir).where(F.col("label").isNotNull()).select(
        binary_label(F.col("label")).alias("y"), "indices", "values"
    )
    totals = ex.agg(F.struct(F.sum("y").alias("P"), F.sum(1 - F.col("y")).alias("Q"))).scalar()
    present = ops.entries(ex, "y").groupBy("feature", F.col("value").alias("_s")).agg(
        F.sum("y").cast("long").alias("_p"), F.sum(1 - F.col("y")).cast("long").alias("_q")
    )
    per_feature = present.groupBy("feature").agg(
        F.sum("_p").alias("p_f"), F.sum("_q").alias("q_f")
    )
    absent = per_feature.withColumn("_t", totals).select(
        "feature", F.lit(0.0).alias("_s"),
        (F.col("_t.P") - F.col("p_f")).cast("long").alias("_p"),
        (F.col("_t.Q") - F.col("q_f")).cast("long").alias("_q"),
    )
    counts = present.unionByName(absent).groupBy("feature", "_s").agg(
        F.sum("_p").alias("_p"), F.sum("_q").alias("_q")
    )
    auc = auc_from_counts(counts, by=("feature",))
    n_rows = per_feature.select("feature", (F.col("p_f") + F.col("q_f")).cast("bigint").alias("n_rows"))
    return auc.select("feature", "auc").join(n_rows, "feature").select("feature", "n_rows", "auc")


def feature_auc_screen_ranked(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` strongest features in each direction of the AUC screen.

    ``direction`` is 'positive' for AUC above 0.5 and 'negative' below; within
    a direction features rank by distance from 0.5 (AUC rounded to 12
    decimals), then by feature.  Features at exactly 0.5 or without both
    classes are left out.  The row-number filter is planned as a per-partition
    group limit ahead of the shuffle, so each task forwards at most ``k`` rows
    per direction.
    """
    auc = F.round("auc", 12)
    screen = feature_auc_screen(spark, data_dir).where(auc.isNotNull() & (auc != 0.5))
    order = Window.partitionBy("direction").orderBy(F.abs(auc - 0.5).desc(), "feature")
    return (
        screen.withColumn("direction", F.when(auc > 0.5, "positive").otherwise("negative"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("direction", "rank", "feature", "n_rows", "auc")
    )


def export_libsvm(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Labelled examples as LIBSVM lines, also written as text files.

    Returns ``(example_id, line)``; the lines are written to ``<run>/libsvm``.
    """
    ex = _examples(spark, data_dir).where(F.col("label").isNotNull())
    lines = ex.select("example_id", libsvm_text(F.col("label"), F.col("indices"), F.col("values"))
                      .alias("line"))
    folder = os.path.join(run_dir(spark, "export-libsvm", out_dir), "libsvm")
    lines.select("line").write.mode("overwrite").text(folder)
    return lines
