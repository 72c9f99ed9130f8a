"""Baseline rating predictors that a factor model should beat.

Both take the keyed split (``user_id, item_id, rating, split``) and return a
one-row report.  Scalars such as the training mean stay inside the plan as
scalar subqueries, so nothing is collected mid-job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def global_mean_rmse(split_df: DataFrame) -> DataFrame:
    """``mu`` = training mean; RMSE of predicting ``mu`` for every test row.

    One pass: per-split sums of ``r`` and ``r^2`` give the test error in
    closed form, ``mean((r - mu)^2) = S2/n - 2 mu S1/n + mu^2``.
    """
    is_train = F.col("split") == "train"
    is_test = F.col("split") == "test"
    r = F.col("rating")
    agg = split_df.agg(
        F.avg(F.when(is_train, r)).alias("mu"),
        F.sum(is_test.cast("long")).alias("n_test"),
        F.sum(F.when(is_test, r)).alias("s1"),
        F.sum(F.when(is_test, r * r)).alias("s2"),
    )
    n = F.col("n_test")
    mse = F.col("s2") / n - 2 * F.col("mu") * F.col("s1") / n + F.col("mu") * F.col("mu")
    return agg.select(
        "mu",
        F.coalesce(n, F.lit(0)).cast("bigint").alias("n_test"),
        F.when(F.col("mu").isNotNull() & (n > 0), F.sqrt(F.greatest(mse, F.lit(0.0)))).alias("rmse"),
    )


def biases(train: DataFrame, item_damping: float = 25.0, user_damping: float = 10.0) -> tuple[DataFrame, DataFrame]:
    """``item_id, b_i`` and ``user_id, b_u`` from training rows that carry their mean ``mu``.

    The items' biases go to the training rows, which stay where they are.
    """
    item_bias = train.groupBy("item_id").agg(
        (F.sum(F.col("rating") - F.col("mu")) / (F.count(F.lit(1)) + item_damping)).alias("b_i"))
    user_bias = train.join(F.broadcast(item_bias), "item_id").groupBy("user_id").agg(
        (F.sum(F.col("rating") - F.col("mu") - F.col("b_i")) / (F.count(F.lit(1)) + user_damping)).alias("b_u"))
    return item_bias, user_bias


def bias_baseline_rmse(split_df: DataFrame, item_damping: float = 25.0,
                       user_damping: float = 10.0) -> DataFrame:
    """RMSE of ``mu + b_u + b_i`` with damped item then user biases.

    ``b_i = sum(r - mu) / (n_i + item_damping)`` over the item's training rows;
    ``b_u = sum(r - mu - b_i) / (n_u + user_damping)`` over the user's; absent
    biases are 0.  Reports ``rmse`` over all test rows and ``rmse_seen`` over
    test rows whose user and item both have training rows.
    """
    train = split_df.where(F.col("split") == "train")
    test = split_df.where(F.col("split") == "test")
    mu = train.agg(F.avg("rating")).scalar()
    item_bias, user_bias = biases(train.withColumn("mu", mu), item_damping, user_damping)
    scored = (
        test.join(item_bias, "item_id", "left")
        .join(user_bias, "user_id", "left")
        .withColumn("mu", mu)
        .withColumn("seen", F.col("b_i").isNotNull() & F.col("b_u").isNotNull())
        .withColumn("err", F.col("mu") + F.coalesce("b_u", F.lit(0.0))
                    + F.coalesce("b_i", F.lit(0.0)) - F.col("rating"))
    )
    sq = F.col("err") * F.col("err")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.sqrt(F.avg(sq)).alias("rmse"),
        F.sqrt(F.avg(F.when(F.col("seen"), sq))).alias("rmse_seen"),
    )
