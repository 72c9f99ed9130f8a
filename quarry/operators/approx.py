"""Approximate aggregates for very large ratings tables.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``).
* Quantiles use ``percentile_approx`` (Greenwald-Khanna summaries, merged
  across tasks); the value returned is always one of the inputs.
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``), whose size
  does not depend on the number of distinct keys.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ratings import valid_rating


def distinct_estimate(col: Column, lg_k: int) -> Column:
    """Aggregate: HyperLogLog estimate of the distinct non-null values of ``col``.

    Each task builds one sketch of ``2^lg_k`` registers (relative standard
    error about ``1.04 / sqrt(2^lg_k)``); sketches are merged as binaries, so
    the buffer stays the same size whatever the row count.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_profile_ratings(ratings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact count of valid ratings; estimated distinct users and movies."""
    return ratings.where(valid_rating()).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        distinct_estimate(F.col("user_id"), lg_k).alias("n_users"),
        distinct_estimate(F.col("item_id"), lg_k).alias("n_items"),
    )


def pair_code(user: Column, item: Column) -> Column:
    """One 64-bit value per (user, item) pair of 32-bit ids: user high, item low."""
    low = item.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftleft(user.cast("long"), 32).bitwiseOR(low)


def approx_distinct_pairs(ratings: DataFrame, lg_k: int = 16) -> DataFrame:
    """Exact row count and an estimate of distinct (user_id, item_id) pairs.

    A null id is a value of its own, as in ``SELECT DISTINCT``: pairs with
    both ids are sketched by their 64-bit code, pairs missing one id by the
    other id, and the all-null pair adds one if present. All four parts are
    computed in the same pass.
    """
    u, i = F.col("user_id"), F.col("item_id")
    both = F.when(u.isNotNull() & i.isNotNull(), pair_code(u, i))
    no_user = F.when(u.isNull() & i.isNotNull(), i.cast("long"))
    no_item = F.when(i.isNull() & u.isNotNull(), u.cast("long"))
    no_ids = F.max(F.when(u.isNull() & i.isNull(), F.lit(1)).otherwise(F.lit(0)))
    return ratings.agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.coalesce(distinct_estimate(both, lg_k), F.lit(0))
         + F.coalesce(distinct_estimate(no_user, lg_k), F.lit(0))
         + F.coalesce(distinct_estimate(no_item, lg_k), F.lit(0))
         + F.coalesce(no_ids, F.lit(0))).cast("long").alias("n_pairs"),
    )


def approx_item_median_rating(ratings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per movie: exact count of valid ratings and an approximate median."""
    return ratings.where(valid_rating()).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )


def approx_user_activity_quantiles(
    ratings: DataFrame, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the per-user count of valid ratings."""
    per_user = ratings.where(valid_rating()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_u")
    )
    qs = [float(q) for q in quantiles]
    values = per_user.agg(
        F.percentile_approx("n_u", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v")
    )
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), "v"))
    ).select(
        F.col("col.q").cast("double").alias("q"), F.col("col.v").cast("bigint").alias("value")
    )


def approx_hot_items(ratings: DataFrame, min_share: float = 0.01,
                     error: float = 0.0005) -> DataFrame:
    """Movies with at least ``min_share`` of all rows, from one pass.

    A frequent-items sketch tracks ``4 / error`` movies, whatever their number: every
    movie at or above the share appears, none below ``min_share - 2 * error`` does, and
    each estimate is within ``error`` of all rows.
    """
    most = math.ceil(1 / (min_share - error)) + 1
    sketch = ratings.agg(
        F.expr(f"approx_top_k(item_id, {most}, {math.ceil(4 / error)})").alias("top"), F.count("*").alias("n"))
    return (sketch.select("n", F.explode("top").alias("top"))
            .where(F.col("top.count") >= F.col("n") * (min_share - error))
            .select(F.col("top.item").alias("item_id"), F.col("top.count").alias("n_rows")))
