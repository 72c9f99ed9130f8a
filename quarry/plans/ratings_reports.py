"""Reports over the ratings table, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  Every
report reads whole tables and returns a lazy DataFrame unless it has to write
a table first.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import approx
from quarry.operators import ratings as ops
from quarry.operators.baselines import bias_baseline_rmse as bias_rmse_op
from quarry.operators.baselines import global_mean_rmse as global_mean_op
from quarry.operators.upsert import merge_table
from quarry.plans.common import run_dir, tables, write_parquet


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables(spark, data_dir, "ratings")[0]


def profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count with exact distinct users and movies, as printed before training."""
    return ops.profile_ratings(_ratings(spark, data_dir))


def approx_profile_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings count with HyperLogLog++ estimates of distinct users and movies."""
    return approx.approx_profile_ratings(_ratings(spark, data_dir))


def clean_training_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings that may enter training (null and NaN ratings rejected)."""
    return ops.clean_training_ratings(_ratings(spark, data_dir))


def keyed_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings labelled 'train' or 'test' by a seeded hash of the pair."""
    return ops.keyed_split_ratings(_ratings(spark, data_dir))


def split_sizes_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and distinct movies of each keyed split."""
    return ops.split_sizes_ratings(ops.keyed_split_ratings(_ratings(spark, data_dir)))


def cold_start_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings no factor model can score (unseen user or movie)."""
    return ops.cold_start_counts(ops.keyed_split_ratings(_ratings(spark, data_dir)))


def random_split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unseeded random 80/20 split of the clean ratings, each row in one part."""
    return ops.random_split(ops.clean_training_ratings(_ratings(spark, data_dir)))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per star value, null, NaN and out-of-range values included."""
    return ops.rating_value_histogram(_ratings(spark, data_dir))


def ratings_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row data-quality report on the ratings table."""
    return ops.ratings_data_quality(_ratings(spark, data_dir))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies holding at least 1% of all rating rows."""
    return ops.hot_items(_ratings(spark, data_dir))


def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter movies from one pass, by a sketch of bounded size."""
    return approx.approx_hot_items(_ratings(spark, data_dir), min_share=0.01, error=0.0005)


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an estimate of distinct (user, movie) pairs."""
    return approx.approx_distinct_pairs(_ratings(spark, data_dir))


def approx_item_median_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rating per movie with its exact rating count."""
    return approx.approx_item_median_rating(_ratings(spark, data_dir))


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the number of ratings per user."""
    return approx.approx_user_activity_quantiles(_ratings(spark, data_dir))


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie count, distinct users, mean and spread, with the title."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return ops.item_rating_stats(ratings, movies)


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user count, distinct movies, mean and first/last rating time."""
    return ops.user_rating_stats(_ratings(spark, data_dir))


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count, distinct movies and mean per normalized genre."""
    ratings, movies = tables(spark, data_dir, "ratings", "movies")
    return ops.genre_rating_stats(ratings, movies)


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, distinct users, mean and late rows per UTC day of rating time."""
    return ops.daily_rating_counts(_ratings(spark, data_dir))


def global_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of predicting every rating by the training mean."""
    return global_mean_op(ops.keyed_split_ratings(_ratings(spark, data_dir)))


def bias_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of a damped user and movie bias model."""
    return bias_rmse_op(ops.keyed_split_ratings(_ratings(spark, data_dir)))


def upsert_latest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the ratings into a table keyed by (user, movie) holding the current rating.

    Running it again over the same rows leaves the table as it is; rows that the
    ratings have gained since are merged into it.
    """
    table = run_dir(spark, "upsert-latest-ratings", out_dir)
    return merge_table(_ratings(spark, data_dir), table)


def build_like_examples(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Examples for predicting whether a user will like a movie, from what was known before (written and returned)."""
    return write_parquet(ops.like_examples(_ratings(spark, data_dir)), run_dir(spark, "like-examples", out_dir))


def write_training_splits(spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 8) -> DataFrame:
    """Write the keyed split as tables ``train`` and ``test`` in even parts; return the rows of each part.

    A part is a folder ``part=<k>`` of its table.  A rerun replaces both tables.
    """
    folder = run_dir(spark, "training-splits", out_dir)
    dealt = ops.even_parts(ops.keyed_split_ratings(_ratings(spark, data_dir)), parts)
    counts = None
    for split in ("train", "test"):
        path = os.path.join(folder, split)
        rows = dealt.where(F.col("split") == split).drop("split")
        rows.repartition("part", "piece").drop("piece").write.mode("overwrite").partitionBy("part").parquet(path)
        # The schema is given, since a table without rows has no files to read it from.
        written = spark.read.schema("user_id int, item_id int, rating double, part int").parquet(path).groupBy("part").agg(F.count("*").alias("n"))
        every = spark.range(parts).select(F.lit(split).alias("split"), F.col("id").cast("int").alias("part"))
        here = every.join(written, "part", "left").select("split", "part", F.coalesce("n", F.lit(0)).alias("n_rows"))
        counts = here if counts is None else counts.unionByName(here)
    return counts
