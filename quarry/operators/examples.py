"""Labelled sparse examples: counts, keyed splits, feature statistics, copies.

Examples are rows of ``label double, indices array<int>, values array<double>``
(zero-based, parallel arrays).  Feature-level work explodes the two arrays
together once; aggregations over features are bounded by the dimension and
partial-aggregated, so a feature present in most rows costs no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import DEFAULT_SEED
from quarry.operators.ratings import keyed_split, split_sizes
from quarry.operators.running import sums_before
from quarry.sources.libsvm import binary_label


def count_examples(examples: DataFrame) -> DataFrame:
    """One row: examples, classes, null labels, empty rows and total entries."""
    label = F.col("label")
    return examples.agg(
        F.count(F.lit(1)).alias("n_examples"),
        F.sum((label > 0.5).cast("long")).alias("n_positive"),
        F.sum((label <= 0.5).cast("long")).alias("n_negative"),
        F.sum(label.isNull().cast("long")).alias("n_null_label"),
        F.sum((F.size("indices") == 0).cast("long")).alias("n_empty"),
        F.sum(F.size("indices").cast("long")).alias("n_entries"),
    ).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
               ("n_examples", "n_positive", "n_negative", "n_null_label", "n_empty", "n_entries")])


def keyed_split_examples(
    examples: DataFrame, train_fraction: float = 0.8, seed: int = DEFAULT_SEED,
    id_col: str = "example_id",
) -> DataFrame:
    """Labelled examples with 0/1 labels and an 80/20 split keyed on the id.

    Rows with a null label are left out; exact repeats stay.  The indices and
    values stay on the row, so training and scoring need no join back.
    """
    labelled = examples.where(F.col("label").isNotNull()).withColumn(
        "label01", binary_label(F.col("label"))
    )
    return keyed_split(labelled, F.col(id_col).cast("string"), train_fraction, seed)


def split_sizes_examples(split_df: DataFrame) -> DataFrame:
    """Rows and positives of each split; an empty split reports zeros."""
    return split_sizes(split_df, {
        "n_rows": F.count(F.lit(1)),
        "n_positive": F.sum((F.col("label01") == 1.0).cast("long")),
    })


def entries(examples: DataFrame, *keep: str) -> DataFrame:
    """Long form: one row per (example, feature, value) entry."""
    return examples.select(
        *keep, F.explode(F.arrays_zip("indices", "values")).alias("e")
    ).select(*keep, F.col("e.indices").alias("feature"), F.col("e.values").alias("value"))


def feature_stats(examples: DataFrame) -> DataFrame:
    """Per feature: rows containing it, positives, sum and max of values, idf."""
    n_total = examples.agg(F.count(F.lit(1))).scalar()
    per_feature = entries(examples, "label").groupBy("feature").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("label") > 0.5, 1)).alias("n_positive"),
        F.sum("value").alias("sum_value"),
        F.max("value").alias("max_value"),
    )
    return per_feature.select(
        "feature", "n_rows", "n_positive", "sum_value", "max_value",
        F.log(n_total / F.col("n_rows")).alias("idf"),
    )


def duplicate_examples(examples: DataFrame) -> DataFrame:
    """Groups of identical (label, indices, values) under two or more ids.

    Rows are grouped on the content itself; Spark normalizes NaN and -0.0
    inside the grouping keys, so equality is element by element.  The
    distinct-id count is planned as a two-level aggregation, so a group of
    copies holding many rows is reduced map-side.
    """
    groups = examples.groupBy("label", "indices", "values").agg(
        F.min("example_id").alias("first_id"),
        F.countDistinct("example_id").alias("n_ids"),
    )
    return groups.where(F.col("n_ids") >= 2).select(
        "first_id", "n_ids", "label", F.size("indices").alias("n_entries")
    )


def split_leakage_examples(split_df: DataFrame) -> DataFrame:
    """Test rows whose exact label and features also occur in training.

    Training contents are reduced to distinct keys before a left-semi join,
    so each held-out row is matched at most once however many copies exist.
    """
    key = ["label01", "indices", "values"]
    train_keys = split_df.where(F.col("split") == "train").select(*key).distinct()
    test = split_df.where(F.col("split") == "test")
    leaked = test.join(train_keys, key, "left_semi")
    n_test = test.agg(F.count(F.lit(1))).scalar()
    return leaked.agg(
        F.count(F.lit(1)).alias("n_leaked"),
        F.countDistinct("example_id").alias("n_leaked_ids"),
    ).select(n_test.alias("n_test"), "n_leaked", "n_leaked_ids")


def feature_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """``feature, share_old, share_new, distance``: how far each feature's values differ between two sets of rows.

    Shares are of the rows that have an entry; null and NaN entries don't count.  ``distance``
    is the largest gap between the shares of rows with at most some value (the
    Kolmogorov-Smirnov distance), where rows without an entry have the value 0.  A side
    without rows has a null share, and then all distances are null.

    Only entries are counted, outermost values first and each sign by itself, so the many
    rows at 0 need none; a feature that most rows have is spread over tasks.
    """
    sides = {"old": old, "new": new}
    counted = [entries(rows).select("feature", "value", *(F.lit(int(name == side)).alias(name) for name in sides)) for side, rows in sides.items()]
    held = counted[0].unionByName(counted[1]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = held.groupBy("feature", F.signum("value").alias("sign"), (-F.abs("value")).alias("inward")).agg(
        *(F.sum(name).alias(name) for name in sides))
    n_rows = {name: rows.agg(F.count(F.lit(1))).scalar() for name, rows in sides.items()}
    beyond = [F.try_divide(F.col(name) + F.col(f"{name}_before"), n_rows[name]) for name in sides]
    running = sums_before(counts, ["feature", "sign"], "inward", list(sides))
    return running.withColumn("gap", F.abs(beyond[0] - beyond[1]) * F.abs("sign")).groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in sides), F.max("gap").alias("distance"),
    ).select("feature", *(F.try_divide(F.col(name), n_rows[name]).alias(f"share_{name}") for name in sides), "distance")
