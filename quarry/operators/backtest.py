"""How a recommender would have done: trained on the past only, at several times.

Each training has its own share of the tasks, and some run side by side: a task then sums up
the equations of one training's movies only.  Afterwards the ids of users and movies carry the
number of their cutoff, so that all periods are scored together and never mix.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.baselines import biases
from quarry.operators.factorization import fit_als_unscaled, predict_ratings
from quarry.operators.ratings import valid_rating

# More than the range of 32-bit ids, so ids of different cutoffs never meet.
_STRIDE = 1 << 33
TRAININGS_AT_ONCE = 3


def _micros(day: dt.date) -> int:
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp()) * 10**6


def backtest(ratings: DataFrame, periods: Sequence[tuple[dt.date, dt.date]], run_dir: str, rank: int = 10,
             iterations: int = 20, reg: float = 1.0) -> DataFrame:
    """Error of explicit factors and of damped biases on each period, trained on what came before it.

    ``periods`` are pairs of a cutoff and the end of the time to predict, as UTC days.
    Returns one row for each: ``cutoff, n_train, n_test, n_scored`` (test rows whose user
    and movie both have training rows), ``rmse_factors`` and ``rmse_bias`` over those; null
    where there are none.  Ratings without a time or a valid value are left out.
    """
    spark = ratings.sparkSession
    at = F.unix_micros("rated_at")
    rows = ratings.where(valid_rating() & F.col("rated_at").isNotNull())
    number = lambda inside: F.explode(F.filter(F.array(*map(F.lit, range(len(periods)))), inside))
    starts, ends = (F.array(*(F.lit(_micros(period[k])) for period in periods)) for k in (0, 1))
    ids = lambda df: df.select("period", "rating", *(
        (F.col(c).cast("long") + F.col("period") * F.lit(_STRIDE)).alias(c) for c in ("user_id", "item_id")))
    train = ids(rows.withColumn("period", number(lambda k: at < F.get(starts, k))))
    test = ids(rows.withColumn("period", number(lambda k: (at >= F.get(starts, k)) & (at < F.get(ends, k)))))

    at_once = max(1, min(TRAININGS_AT_ONCE, len(periods)))
    tasks = max(1, spark.sparkContext.defaultParallelism // at_once)

    def fit(k: int) -> list[DataFrame]:
        past = rows.where(at < _micros(periods[k][0]))
        factors = fit_als_unscaled(past, os.path.join(run_dir, f"period-{k}"), rank, iterations, reg, num_partitions=tasks)
        return [side.select((F.col("id").cast("long") + k * _STRIDE).alias("id"), "factors") for side in factors]

    with ThreadPoolExecutor(at_once) as pool:
        fits = list(pool.map(inheritable_thread_target(spark)(fit), range(len(periods))))
    users, items = (reduce(DataFrame.unionByName, side) for side in zip(*fits))
    means = train.groupBy("period").agg(F.avg("rating").alias("mu"), F.count(F.lit(1)).alias("n_train"))
    means = F.broadcast(means)  # a row for each period
    item_bias, user_bias = biases(train.join(means, "period"))
    scored = predict_ratings(users, items, test).join(item_bias, "item_id").join(user_bias, "user_id").join(means, "period")
    error = lambda predicted: F.sqrt(F.avg((predicted - F.col("rating")) ** 2))
    errors = scored.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_scored"), error(F.col("prediction")).alias("rmse_factors"),
        error(F.col("mu") + F.col("b_u") + F.col("b_i")).alias("rmse_bias"))
    every = spark.createDataFrame([(k, cutoff) for k, (cutoff, _) in enumerate(periods)], "period int, cutoff date")
    tested = test.groupBy("period").agg(F.count(F.lit(1)).alias("n_test"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (every.join(means, "period", "left").join(tested, "period", "left").join(errors, "period", "left")
            .select("cutoff", count("n_train"), count("n_test"), count("n_scored"), "rmse_factors", "rmse_bias"))
