"""The job library's operators under one roof, with their user-facing signatures.

Each function is a plan over DataFrames; see the modules they come from for
how they partition and scale.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import DEFAULT_SEED, keyed_uniform, split_label
from quarry.operators import convex, factorization, linear, metrics
from quarry.operators.examples import count_examples
from quarry.operators.ratings import profile_ratings, split_sizes, valid_rating
from quarry.sources.libsvm import binary_label, read_libsvm
from quarry.session import new_run_dir
from quarry.sources.rating_lines import parse_rating_lines, read_ratings

__all__ = [
    "read_libsvm", "read_ratings", "parse_ratings", "parse_rating_lines", "binarize_labels",
    "train_test_split", "prepare_splits", "split_sizes", "count_examples", "profile_ratings",
    "train_svm", "train_logistic", "score_examples", "train_als_explicit",
    "train_als_implicit", "predict_ratings", "join_predictions", "roc_auc", "rmse",
    "compare_classifiers", "compare_recommenders",
]


def parse_ratings(lines: DataFrame, sep: str = "::") -> DataFrame:
    """Typed ``user_id, item_id, rating`` of the well-formed lines in ``value``."""
    return parse_rating_lines(lines, keep=(), sep=sep)


def binarize_labels(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Labels above 0.5 become 1.0, others 0.0, so +-1 and 0/1 files train alike."""
    return df.withColumn(label_col, binary_label(F.col(label_col)))


def train_test_split(df: DataFrame, weights=(0.8, 0.2), seed: int = DEFAULT_SEED,
                     keys: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Two disjoint parts covering every row.

    With ``keys`` a row's part depends only on the seeded hash of its key
    columns (joined with ':'), so it is the same under any partitioning and
    repeated keys stay together; without, Spark's ``randomSplit``.
    """
    train_fraction = weights[0] / float(sum(weights))
    if keys:
        key = F.concat_ws(":", *[F.col(k).cast("string") for k in keys])
        labelled = df.withColumn("_split", split_label(keyed_uniform(key, seed), train_fraction))
        return (labelled.where(F.col("_split") == "train").drop("_split"),
                labelled.where(F.col("_split") == "test").drop("_split"))
    train, test = df.randomSplit([train_fraction, 1 - train_fraction], seed)
    return train, test


def prepare_splits(train: DataFrame, test: DataFrame, num_partitions: int,
                   level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Rebalance and cache both parts for repeated passes; rows are unchanged."""
    return (train.repartition(num_partitions).persist(level),
            test.repartition(num_partitions).persist(level))


def _train(df: DataFrame, loss: str, iterations: int, reg: float, optimizer: str, fit_intercept: bool):
    if optimizer == "gd":
        if fit_intercept:
            raise ValueError("fixed steps fit no intercept")
        (model,), _, _ = linear.fit_gd(df, [(loss, reg)], steps=iterations)
        return model.weights
    (fit,), _ = convex.fit_linear(df, [convex.Setting(loss, reg, fit_intercept)], relative=0.0, absolute=1e-6, max_passes=iterations)
    return (fit.weights, fit.bias) if fit_intercept else fit.weights


def train_svm(df: DataFrame, iterations: int = 100, reg: float = 1.0, optimizer: str = "ml", fit_intercept: bool = False):
    """Linear SVM weights (dense NumPy vector): ``"gd"`` takes fixed steps, ``"ml"`` goes for the optimum.

    With ``fit_intercept``, returns the weights and the intercept.
    """
    return _train(df, linear.SVM, iterations, reg, optimizer, fit_intercept)


def train_logistic(df: DataFrame, iterations: int = 100, reg: float = 0.0, optimizer: str = "ml", fit_intercept: bool = False):
    """Logistic regression weights, with the options of :func:`train_svm`."""
    return _train(df, linear.LOGISTIC, iterations, reg, optimizer, fit_intercept)


def score_examples(weights, df: DataFrame, kind: str = "margin",
                   keep: tuple[str, ...] = ("label01",)) -> DataFrame:
    """Raw scores: the margin for an SVM, the probability for logistic regression."""
    return linear.score_examples(df, weights, kind, keep)


def train_als_explicit(df: DataFrame, rank: int = 10, iterations: int = 20, reg: float = 1.0,
                       reg_scaling: str = "count", seed: int = DEFAULT_SEED,
                       run_dir: str | None = None):
    """(user_factors, item_factors); ``reg_scaling="none"`` needs a ``run_dir``."""
    if reg_scaling == "count":
        return factorization.fit_als(df, rank, iterations, reg, seed=seed)
    return factorization.fit_als_unscaled(df, run_dir, rank, iterations, reg, seed=seed)


def train_als_implicit(df: DataFrame, rank: int = 10, iterations: int = 20, reg: float = 1.0,
                       alpha: float = 1.0, reg_scaling: str = "count",
                       seed: int = DEFAULT_SEED, run_dir: str | None = None):
    """Implicit-feedback factors; ratings read as confidence."""
    if reg_scaling == "count":
        return factorization.fit_als(df, rank, iterations, reg, implicit=True, alpha=alpha, seed=seed)
    return factorization.fit_als_unscaled(df, run_dir, rank, iterations, reg, implicit=True,
                                          alpha=alpha, seed=seed)


def predict_ratings(model, pairs: DataFrame) -> DataFrame:
    """Dot products of factors for ``(user_id, item_id)`` pairs; unseen ids drop out."""
    users, items = model
    return factorization.predict_ratings(users, items, pairs)


def join_predictions(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Inner join of predictions and observed ratings on the pair; repeats multiply."""
    return predictions.select("user_id", "item_id", "prediction").join(
        ratings.select("user_id", "item_id", "rating"), ["user_id", "item_id"])


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC AUC, ties counted half; null when a class is missing."""
    return metrics.exact_auc(scored, score, label)


def rmse(model, test: DataFrame, mode: str = "matched") -> DataFrame:
    """Held-out RMSE: ``"matched"`` over scored rows, ``"joined"`` pair-joined over all test rows."""
    preds = predict_ratings(model, test)
    if mode == "joined":
        return metrics.joined_rmse_report(test, preds)
    return metrics.rmse_report(test, preds)



def compare_classifiers(examples: DataFrame, iterations: int = 100, num_partitions: int = 12,
                        optimizer: str = "gd", seed: int = DEFAULT_SEED,
                        keys: tuple[str, ...] = ("example_id",)) -> DataFrame:
    """Train an SVM and a logistic regression on one shared split and report both.

    ``examples`` holds ``label`` (0/1 or +-1), ``indices``, ``values`` and the
    ``keys`` columns that fix each row's part of the 80/20 split.  Returns one
    row per model: ``model, n_train, n_test, auc, train_seconds``; the clock
    covers the training call only.
    """
    spark = examples.sparkSession
    data = examples.where(F.col("label").isNotNull()).select(
        *keys, binary_label(F.col("label")).alias("label01"), "indices", "values")
    train, test = prepare_splits(*train_test_split(data, seed=seed, keys=list(keys) or None),
                                 num_partitions)
    try:
        n_train, n_test = train.count(), test.count()
        rows = []
        for name, fit, kind in (("SVM", train_svm, "margin"), ("LR", train_logistic, "probability")):
            start = time.perf_counter()
            weights = fit(train, iterations=iterations, optimizer=optimizer)
            seconds = time.perf_counter() - start
            auc = roc_auc(score_examples(weights, test, kind), "score", "label01").first()["auc"]
            rows.append((name, n_train, n_test, auc, seconds))
        return spark.createDataFrame(
            rows, "model string, n_train bigint, n_test bigint, auc double, train_seconds double")
    finally:
        train.unpersist()
        test.unpersist()


def compare_recommenders(ratings: DataFrame, rank: int = 10, iterations: int = 20, reg: float = 1.0,
                         alpha: float = 1.0, num_partitions: int = 2, reg_scaling: str = "count",
                         rmse_mode: str = "matched", seed: int = DEFAULT_SEED,
                         run_dir: str | None = None) -> DataFrame:
    """Train explicit and implicit factorizations on one shared split and report both.

    Valid ratings are split 80/20 on the (user, item) pair, so repeats of a
    pair stay in one part.  ``reg_scaling="none"`` trains the unscaled-penalty
    loop, whose half-steps are written under ``run_dir`` (a fresh folder under
    the session's checkpoint folder by default).  Returns one row per model:
    ``model, n_train, n_test, n_scored, rmse, train_seconds``.
    """
    spark = ratings.sparkSession
    rows_in = ratings.where(valid_rating()).select("user_id", "item_id", "rating")
    train, test = prepare_splits(
        *train_test_split(rows_in, seed=seed, keys=["user_id", "item_id"]), num_partitions)
    folder = run_dir or (new_run_dir(spark, "compare-recommenders") if reg_scaling == "none" else None)
    try:
        n_train, n_test = train.count(), test.count()
        out = []
        for name, implicit in (("explicit", False), ("implicit", True)):
            sub = f"{folder}/{name}" if folder else None
            start = time.perf_counter()
            if implicit:
                model = train_als_implicit(train, rank, iterations, reg, alpha, reg_scaling, seed, sub)
            else:
                model = train_als_explicit(train, rank, iterations, reg, reg_scaling, seed, sub)
            seconds = time.perf_counter() - start
            matched = rmse(model, test).first()
            value = rmse(model, test, "joined").first()["rmse"] if rmse_mode == "joined" else matched["rmse"]
            out.append((name, n_train, n_test, matched["n_scored"], value, seconds))
        return spark.createDataFrame(
            out, "model string, n_train bigint, n_test bigint, n_scored bigint, rmse double, "
                 "train_seconds double")
    finally:
        train.unpersist()
        test.unpersist()
