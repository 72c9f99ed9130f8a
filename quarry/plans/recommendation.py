"""Rating prediction jobs: factorization, prediction, RMSE, fold-in, top-k.

Training rows are the 'train' rows of the keyed ratings split (every row
counts, repeated pairs included); held-out rows are its 'test' rows.  Factor
tables are written as parquet ``(id int, factors array<double>)`` under the
run folder, and predictions are computed from what was written.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import hashed_factor
from quarry.operators import factorization as fz
from quarry.operators.backtest import backtest
from quarry.operators.metrics import joined_rmse_report, ranking_report, rmse_report
from quarry.operators.ratings import (
    keyed_split,
    keyed_split_ratings,
    pair_key,
    profile_ratings,
)
from quarry.operators.similarity import similar_items
from quarry.operators.upsert import latest_rating_aggregate
from quarry.plans.common import run_dir, stopwatch, tables
from quarry.plans.text_ingest import load_ratings_text

RANK = 10
ITERATIONS = 20
REG = 1.0
ALPHA = 1.0
FITS_AT_ONCE = 3  # of a sweep; a small fit leaves most of a cluster idle


def split_ratings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(train, test) rows ``user_id, item_id, rating`` of the keyed ratings split."""
    split = keyed_split_ratings(tables(spark, data_dir, "ratings")[0])
    cols = ["user_id", "item_id", "rating"]
    return (split.where(F.col("split") == "train").select(*cols),
            split.where(F.col("split") == "test").select(*cols))


# --- trainers ----------------------------------------------------------------

def _factor_rows(users: DataFrame, items: DataFrame, folder: str) -> DataFrame:
    users, items = fz.write_factors(users, items, folder)
    return fz.factor_rows(users, items)


def train_als_explicit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count-scaled explicit ALS (rank 10, 20 iterations, lambda 1)."""
    train, _ = split_ratings(spark, data_dir)
    users, items = fz.fit_als(train, RANK, ITERATIONS, REG)
    return _factor_rows(users, items, run_dir(spark, "train-als-explicit", out_dir))


def train_als_implicit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count-scaled implicit ALS (rank 10, 20 iterations, lambda 1, alpha 1)."""
    train, _ = split_ratings(spark, data_dir)
    users, items = fz.fit_als(train, RANK, ITERATIONS, REG, implicit=True, alpha=ALPHA)
    return _factor_rows(users, items, run_dir(spark, "train-als-implicit", out_dir))


def _unscaled_fit(spark, train, folder, implicit):
    users, items = fz.fit_als_unscaled(train, folder, RANK, ITERATIONS, REG, implicit, ALPHA)
    return users, items


def train_als_explicit_unscaled(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Explicit ALS with the unscaled penalty and hashed initial user factors."""
    train, _ = split_ratings(spark, data_dir)
    folder = run_dir(spark, "train-als-explicit-unscaled", out_dir)
    users, items = _unscaled_fit(spark, train, os.path.join(folder, "steps"), False)
    return _factor_rows(users, items, folder)


def train_als_implicit_unscaled(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Implicit ALS with the unscaled penalty and hashed initial user factors."""
    train, _ = split_ratings(spark, data_dir)
    folder = run_dir(spark, "train-als-implicit-unscaled", out_dir)
    users, items = _unscaled_fit(spark, train, os.path.join(folder, "steps"), True)
    return _factor_rows(users, items, folder)


def resume_als_training(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        stop_after: int = 12) -> DataFrame:
    """Unscaled explicit ALS that is stopped after a half-step and resumed.

    The first call stops after half-step ``stop_after`` (its factors already
    written); the second call with the same run folder continues from the next
    half-step and finishes with the factors of an uninterrupted run.
    """
    train, _ = split_ratings(spark, data_dir)
    folder = run_dir(spark, "resume-als-training", out_dir)
    steps = os.path.join(folder, "steps")
    try:
        fz.fit_als_unscaled(train, steps, RANK, ITERATIONS, REG, stop_after=stop_after, keep_users=True)
    except fz.TrainingStopped:
        pass
    users, items = fz.fit_als_unscaled(train, steps, RANK, ITERATIONS, REG, keep_users=True)
    return _factor_rows(users, items, folder)


# --- hashed factors: scoring and evaluation without training ----------------------

def _hashed_predictions(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, test, predictions) where factors come from the seeded hash.

    A test row is scored when its user and its item both occur in training
    rows (left-semi joins against the distinct training ids).
    """
    train, test = split_ratings(spark, data_dir)
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    scored = test.join(users, "user_id", "left_semi").join(items, "item_id", "left_semi")
    x = hashed_factor(F.col("user_id").cast("string"), RANK)
    y = hashed_factor(F.concat(F.lit("i"), F.col("item_id").cast("string")), RANK)
    predictions = scored.select("user_id", "item_id", "rating", fz.dot(x, y).alias("prediction"))
    return train, test, predictions


def predict_ratings_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings predicted from seeded-hash factors; unseen ids drop out."""
    return _hashed_predictions(spark, data_dir)[2]


def join_predictions_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions joined to observed test ratings on (user, item).

    Every prediction meets every observation of its pair: a pair with ``k`` test rows yields
    ``k * k`` joined rows.  The RMSE reports compute the same sums per pair
    without materializing them.
    """
    _, test, predictions = _hashed_predictions(spark, data_dir)
    return predictions.select("user_id", "item_id", "prediction").join(
        test.select("user_id", "item_id", "rating"), ["user_id", "item_id"]
    )


def _hashed_pair_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out (user, item) pair: counts, sums and the hashed-factor error terms.

    The split is keyed on the pair, so every pair is wholly 'train' or wholly
    'test', and only test pairs are joined.  Each gives its row count ``k`` and the sums
    ``s1 = sum r`` and ``s2 = sum r^2``, from which every squared-error sum follows.  Factors
    are hashed once for each user and item with training rows, not for each pair.
    """
    train, test = split_ratings(spark, data_dir)
    pairs = test.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("k"), F.sum("rating").alias("s1"), F.sum(F.col("rating") * F.col("rating")).alias("s2"))
    users = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_u")).withColumn("x", hashed_factor(F.col("user_id").cast("string"), RANK))
    items = train.select("item_id").distinct().withColumn("y", hashed_factor(F.concat(F.lit("i"), F.col("item_id").cast("string")), RANK))
    return (
        pairs.join(items, "item_id", "left").join(users, "user_id", "left")
        .withColumn("scored", F.col("x").isNotNull() & F.col("y").isNotNull())
        .withColumn("p", F.when(F.col("scored"), fz.dot(F.col("x"), F.col("y"))))
        # sum over the pair's rows of (p - r)^2
        .withColumn("sse", F.col("k") * F.col("p") * F.col("p")
                    - 2 * F.col("p") * F.col("s1") + F.col("s2"))
    )


def rmse_matched_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook RMSE over the scored test rows, with test and scored counts."""
    pairs = _hashed_pair_terms(spark, data_dir)
    agg = pairs.agg(
        F.sum("k").alias("n_test"),
        F.sum(F.when(F.col("scored"), F.col("k"))).alias("n_scored"),
        F.sum(F.when(F.col("scored"), F.col("sse"))).alias("sse"))
    return agg.select(
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_scored", F.lit(0)).cast("bigint").alias("n_scored"),
        F.when(F.col("n_scored") > 0, F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("n_scored")))
        .alias("rmse"))


def rmse_joined_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-joined RMSE: squared errors of joined pairs over the whole test count.

    A scored pair with ``k`` test rows is predicted ``k`` times and each
    prediction meets all ``k`` observations: ``k * k`` terms whose squared
    errors sum to ``k * sse`` -- computed per pair, never materialized.
    """
    pairs = _hashed_pair_terms(spark, data_dir)
    agg = pairs.agg(
        F.sum("k").alias("n_test"),
        F.sum(F.when(F.col("scored"), F.col("k") * F.col("k"))).alias("n_terms"),
        F.sum(F.when(F.col("scored"), F.col("k") * F.col("sse"))).alias("sse"))
    return agg.select(
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        F.when(F.col("n_terms") > 0, F.sqrt(F.greatest(F.col("sse"), F.lit(0.0)) / F.col("n_test")))
        .alias("rmse"))


ACTIVITY_BUCKETS = (("1-4", 1, 4), ("5-19", 5, 19), ("20-99", 20, 99), ("100+", 100, None))


def rmse_by_activity_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE per bucket of the user's training-row count."""
    pairs = _hashed_pair_terms(spark, data_dir)
    bucket = None
    for name, lo, hi in ACTIVITY_BUCKETS:
        cond = F.col("scored") & ((F.col("n_u") >= lo) if hi is None else F.col("n_u").between(lo, hi))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (
        pairs.where("scored").withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(F.countDistinct("user_id").alias("n_users"),
             F.sum("k").cast("bigint").alias("n_scored"),
             F.sqrt(F.greatest(F.sum("sse"), F.lit(0.0)) / F.sum("k")).alias("rmse"))
        .where(F.col("bucket").isNotNull())
    )


def fold_in_users_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of users with held-out rows, solved against fixed hashed item factors.

    One explicit least-squares half-step, ``(sum y y' + I) x = sum r y`` over
    each user's test rows (repeats included).
    """
    _, test = split_ratings(spark, data_dir)
    item_ids = test.select("item_id").distinct()
    items = fz.hashed_user_factors(item_ids, "item_id", RANK, prefix="i")
    eq = fz.normal_equations(test, items, "item_id", "user_id", RANK)
    counts = eq.select(F.col("id").alias("user_id"), F.col("n").alias("n_rows"))
    factors = fz.solve_normal_equations(eq, RANK, REG, scale_by_count=False)
    return counts.join(factors.withColumnRenamed("id", "user_id"), "user_id")


def item_cold_start_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of movies with held-out rows, solved against fixed hashed user factors.

    The mirror of ``fold_in_users_hashed``: one explicit least-squares
    half-step ``(sum x x' + I) y = sum r x`` over each movie's test rows
    (repeats included).  A movie holding a large share of the rows is summed
    by partial aggregation, so no task receives its rows whole.
    """
    _, test = split_ratings(spark, data_dir)
    user_ids = test.select("user_id").distinct()
    users = fz.hashed_user_factors(user_ids, "user_id", RANK)
    eq = fz.normal_equations(test, users, "user_id", "item_id", RANK)
    counts = eq.select(F.col("id").alias("item_id"), F.col("n").alias("n_rows"))
    factors = fz.solve_normal_equations(eq, RANK, REG, scale_by_count=False)
    return counts.join(factors.withColumnRenamed("id", "item_id"), "item_id")


# --- trained models -------------------------------------------------------------

def holdout_rmse_entry(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How well does a rank-10 explicit model predict held-out ratings?

    Trains count-scaled ALS on the training rows, writes the factors, and
    reports ``n_test, n_scored, rmse`` from the written factors.
    """
    train, test = split_ratings(spark, data_dir)
    users, items = fz.fit_als(train, RANK, ITERATIONS, REG)
    users, items = fz.write_factors(users, items, run_dir(spark, "holdout-rmse", out_dir))
    return rmse_report(test, fz.predict_ratings(users, items, test))


def als_rank_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   ranks=(5, 10, 20), regs=(0.01, 0.1, 1.0)) -> DataFrame:
    """Held-out RMSE of count-scaled explicit ALS across ranks and penalties, some fits side by side."""
    train, test = split_ratings(spark, data_dir)
    train = train.persist()
    test = test.persist()
    folder = run_dir(spark, "als-rank-sweep", out_dir)
    try:
        train.count(), test.count()  # so that the fits find both tables cached

        def fit(setting: tuple[int, float]) -> tuple:
            rank, reg = setting
            users, items = fz.fit_als(train, rank, ITERATIONS, reg)
            users, items = fz.write_factors(users, items, os.path.join(folder, f"rank={rank}", f"reg={reg}"))
            r = rmse_report(test, fz.predict_ratings(users, items, test)).collect()[0]
            return rank, float(reg), r["n_test"], r["n_scored"], r["rmse"]

        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            rows = list(pool.map(inheritable_thread_target(spark)(fit), [(rank, reg) for rank in ranks for reg in regs]))
        return spark.createDataFrame(
            rows, "rank int, reg double, n_test bigint, n_scored bigint, rmse double")
    finally:
        train.unpersist()
        test.unpersist()


def recommend_top_items(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        k: int = 10) -> DataFrame:
    """Ten unrated catalogue movies per user with the highest predicted rating."""
    train, _ = split_ratings(spark, data_dir)
    movies = tables(spark, data_dir, "movies")[0]
    users, items = fz.fit_als(train, RANK, ITERATIONS, REG)
    users, items = fz.write_factors(users, items, run_dir(spark, "recommend-top-items", out_dir))
    candidates = items.join(movies.select(F.col("item_id").alias("id")), "id", "left_semi")
    return fz.recommend_top_items(users, candidates, train.select("user_id", "item_id"), k)


def top_items_precision_at_k(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             k: int = 10, liked: float = 4.0) -> DataFrame:
    """How many held-out liked movies the top-``k`` lists of a trained model find.

    Trains count-scaled explicit ALS on the training rows, recommends ``k``
    unrated catalogue movies per user, and scores the lists against the
    movies each user rated at least ``liked`` stars in the held-out rows:
    ``k, n_users, n_hits, precision_at_k, recall_at_k``.
    """
    train, test = split_ratings(spark, data_dir)
    movies = tables(spark, data_dir, "movies")[0]
    users, items = fz.fit_als(train, RANK, ITERATIONS, REG)
    users, items = fz.write_factors(users, items, run_dir(spark, "top-items-precision", out_dir))
    candidates = items.join(movies.select(F.col("item_id").alias("id")), "id", "left_semi")
    top = fz.recommend_top_items(users, candidates, train.select("user_id", "item_id"), k)
    return ranking_report(top, test.where(F.col("rating") >= F.lit(liked)), k)


def recommend_top_items_unscaled(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 k: int = 10) -> DataFrame:
    """Ten unrated catalogue movies per user from the unscaled-penalty explicit model.

    The same report as ``recommend_top_items`` from the other objective, so
    the two models' recommendations can be compared user by user.
    """
    train, _ = split_ratings(spark, data_dir)
    movies = tables(spark, data_dir, "movies")[0]
    folder = run_dir(spark, "recommend-top-items-unscaled", out_dir)
    users, items = fz.fit_als_unscaled(train, os.path.join(folder, "steps"), RANK, ITERATIONS, REG)
    candidates = items.join(movies.select(F.col("item_id").alias("id")), "id", "left_semi")
    return fz.recommend_top_items(users, candidates, train.select("user_id", "item_id"), k)


# --- whole jobs ------------------------------------------------------------------

def _ratings_from_lines(spark, data_dir, folder):
    typed = load_ratings_text(tables(spark, data_dir, "rating_lines")[0],
                              os.path.join(folder, "ingest"))
    parsed = typed.select("user_id", "item_id", "rating")
    split = keyed_split(parsed, pair_key())
    train = split.where(F.col("split") == "train").drop("split").persist()
    test = split.where(F.col("split") == "test").drop("split").persist()
    return parsed, train, test


def compare_recommenders_unscaled(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Whole recommender job with the unscaled penalty.

    Loads the ratings text (quarantining bad lines), profiles it, splits it,
    reports the split sizes, then trains the implicit and explicit models and
    scores each by the pair-joined RMSE.  The report lists four model names,
    a static and a builder style of each computation; both styles compute
    the same factors, so each computation is trained once and reported under
    both names with its one measured training time.
    """
    folder = run_dir(spark, "compare-recommenders-unscaled", out_dir)
    parsed, train, test = _ratings_from_lines(spark, data_dir, folder)
    try:
        profile = profile_ratings(parsed).collect()[0]
        n_train, n_test = train.count(), test.count()
        results = {}
        for implicit in (True, False):
            with stopwatch() as clock:
                users, items = fz.fit_als_unscaled(
                    train, os.path.join(folder, "implicit" if implicit else "explicit", "steps"),
                    RANK, ITERATIONS, REG, implicit, ALPHA)
            preds = fz.predict_ratings(users, items, test)
            rmse = joined_rmse_report(test, preds).collect()[0]["rmse"]
            results[implicit] = (rmse, clock.seconds)
        rows = []
        for name, implicit in (("StaticImplicit", True), ("Static", False),
                               ("Builder", False), ("BuilderImplicit", True)):
            rmse, seconds = results[implicit]
            rows.append((name, profile["n_ratings"], profile["n_users"], profile["n_items"],
                         n_train, n_test, rmse, seconds))
        return spark.createDataFrame(
            rows, "model string, n_ratings bigint, n_users bigint, n_items bigint, "
                  "n_train bigint, n_test bigint, rmse double, train_seconds double")
    finally:
        train.unpersist()
        test.unpersist()


def compare_recommenders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole recommender job with count-scaled ALS: explicit and implicit models."""
    folder = run_dir(spark, "compare-recommenders", out_dir)
    _, train, test = _ratings_from_lines(spark, data_dir, folder)
    try:
        n_train, n_test = train.count(), test.count()
        rows = []
        for name, implicit in (("explicit", False), ("implicit", True)):
            with stopwatch() as clock:
                users, items = fz.fit_als(train, RANK, ITERATIONS, REG, implicit, ALPHA)
            users, items = fz.write_factors(users, items, os.path.join(folder, name))
            r = rmse_report(test, fz.predict_ratings(users, items, test)).collect()[0]
            rows.append((name, n_train, n_test, r["n_scored"], r["rmse"], clock.seconds))
        return spark.createDataFrame(
            rows, "model string, n_train bigint, n_test bigint, n_scored bigint, "
                  "rmse double, train_seconds double")
    finally:
        train.unpersist()
        test.unpersist()


# --- similar movies and backtests ------------------------------------------------

def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ten most similar ones by the current ratings of the users they share."""
    return similar_items(latest_rating_aggregate(tables(spark, data_dir, "ratings")[0]).select("user_id", "item_id", "rating"))


def backtest_recommender(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Error of explicit factors and biases on 2006, 2007 and 2008, each trained on the years before."""
    years = [(dt.date(year, 1, 1), dt.date(year + 1, 1, 1)) for year in (2006, 2007, 2008)]
    return backtest(tables(spark, data_dir, "ratings")[0], years, run_dir(spark, "backtest-recommender", out_dir), RANK, ITERATIONS, REG)
