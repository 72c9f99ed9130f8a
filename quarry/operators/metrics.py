"""Evaluation: exact and binned ROC AUC, and held-out RMSE in two conventions.

Exact AUC, ties counted half: with ``p`` positives and ``q`` negatives at
each distinct score and totals ``P`` and ``Q``::

    AUC = sum(p * (negatives at lower scores + q / 2)) / (P * Q)

It needs, for every distinct score, the number of negatives below it: a
running sum in score order, taken range by range (``operators.running``).
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.running import sums_before
from quarry.session import checkpoint_dir


def exact_auc(
    scored: DataFrame,
    score: str = "score",
    label: str = "label",
    by: tuple[str, ...] = (),
    num_ranges: int | None = None,
) -> DataFrame:
    """Exact ROC AUC (ties half) of ``score`` against a 0/1 ``label``.

    Returns one row per group of ``by`` (one row overall when empty) with
    ``n_rows, n_positive, auc``; ``auc`` is null when a class is missing.
    Rows with a null label or score are expected to be filtered by the caller.
    """
    spark = scored.sparkSession
    by = tuple(by)
    distinct_scores = scored.groupBy(*by, F.col(score).alias("_s")).agg(
        F.sum((F.col(label) == 1.0).cast("long")).alias("_p"),
        F.sum((F.col(label) != 1.0).cast("long")).alias("_q"),
    )
    return auc_from_counts(distinct_scores, by=by, num_ranges=num_ranges, spark=spark)


def auc_from_counts(counts: DataFrame, by: tuple[str, ...] = (), num_ranges: int | None = None,
                    spark=None) -> DataFrame:
    """Exact AUC from ``(by..., _s, _p, _q)`` rows: distinct scores per group."""
    spark = spark or counts.sparkSession
    joined = sums_before(counts, by, "_s", ["_q"], num_ranges)
    contribution = F.col("_p").cast("double") * (
        F.col("_q_before") + F.col("_q") / F.lit(2.0)
    )
    agg = joined.groupBy(*by).agg(
        F.sum(contribution).alias("_num"),
        F.sum("_p").alias("_P"),
        F.sum("_q").alias("_Q"),
    )
    auc = F.when(
        (F.col("_P") > 0) & (F.col("_Q") > 0),
        F.col("_num") / (F.col("_P").cast("double") * F.col("_Q").cast("double")),
    )
    result = agg.select(
        *by,
        (F.col("_P") + F.col("_Q")).cast("bigint").alias("n_rows"),
        F.col("_P").cast("bigint").alias("n_positive"),
        auc.alias("auc"),
    )
    if not by:
        # An empty input still yields its one row: zero counts, null AUC.
        empty = spark.createDataFrame([(0, 0)], "n_rows bigint, n_positive bigint").withColumn(
            "auc", F.lit(None).cast("double")
        )
        result = result.unionByName(empty).agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.sum("n_positive").cast("bigint").alias("n_positive"),
            F.max("auc").alias("auc"),
        )
    return result


def binned_auc(
    scored: DataFrame,
    score: str = "score",
    label: str = "label",
    num_bins: int = 1000,
    relative_error: float | None = None,
) -> DataFrame:
    """Approximate AUC from equal-frequency score bins, one row.

    Bin edges are approximate quantiles of the scores (one pass, a bounded
    sketch); scores sharing a bin count as ties.  With ``B`` balanced bins the
    error is at most about ``1 / (2B)`` plus the quantile error, and genuine
    ties cost nothing.  Counts are exact.
    """
    probs = [i / num_bins for i in range(1, num_bins)]
    err = relative_error if relative_error is not None else 1.0 / (4 * num_bins)
    edges = scored.approxQuantile(score, probs, err) if probs else []
    edges = sorted({e for e in edges if e == e and abs(e) != float("inf")})
    splits = [float("-inf"), *(edges or [0.0]), float("inf")]  # no edges: there is no score
    bucketed = Bucketizer(
        splits=splits, inputCol=score, outputCol="_bin", handleInvalid="keep"
    ).transform(scored.select(F.col(score).cast("double").alias(score), label))
    return exact_auc(bucketed, score="_bin", label=label, num_ranges=1)


def rmse_report(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """n_test, n_scored and matched RMSE, one row.

    ``test`` holds all held-out rows; ``predictions`` one row per scored test
    row with ``prediction`` and ``rating``.
    """
    n_test = test.agg(F.count(F.lit(1))).scalar()
    scored = predictions.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sum((F.col("prediction") - F.col("rating")) ** 2).alias("_sse"),
    )
    return scored.select(
        n_test.alias("n_test"),
        "n_scored",
        F.when(F.col("n_scored") > 0, F.sqrt(F.col("_sse") / F.col("n_scored"))).alias("rmse"),
    )


def joined_rmse_report(test: DataFrame, predictions: DataFrame) -> DataFrame:
    """Pair-joined RMSE, one row: ``n_test, n_terms, rmse``.

    Predictions are joined to observed test ratings on (user, item), so a pair
    with ``k`` test rows yields ``k * k`` error terms, and the squared errors
    are divided by the whole test count.  The ``k * k`` terms are summed per
    pair in closed form (every prediction of a pair is the same number), so
    a heavily repeated pair costs one row, never ``k * k``.
    """
    observed = test.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_k_obs"),
        F.sum("rating").alias("_s1"),
        F.sum(F.col("rating") * F.col("rating")).alias("_s2"),
    )
    predicted = predictions.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("_k_pred"),
        F.first("prediction").alias("_p"),
    )
    pairs = predicted.join(observed, ["user_id", "item_id"])
    # sum over observed r of (p - r)^2 = k p^2 - 2 p s1 + s2, times the k_pred predictions.
    sse = F.col("_k_pred") * (
        F.col("_k_obs") * F.col("_p") * F.col("_p") - 2 * F.col("_p") * F.col("_s1") + F.col("_s2")
    )
    terms = pairs.agg(
        F.sum(F.col("_k_pred") * F.col("_k_obs")).alias("n_terms"), F.sum(sse).alias("_sse")
    )
    return terms.withColumn("n_test", test.agg(F.count(F.lit(1))).scalar()).select(
        "n_test",
        F.coalesce(F.col("n_terms"), F.lit(0)).cast("bigint").alias("n_terms"),
        F.when(F.col("n_terms") > 0, F.sqrt(F.greatest(F.col("_sse"), F.lit(0.0)) / F.col("n_test")))
        .alias("rmse"),
    )


def ranking_report(top: DataFrame, relevant: DataFrame, k: int) -> DataFrame:
    """Mean precision and recall at ``k`` of recommendation lists, one row.

    ``top`` holds ``user_id, item_id, rank`` (rank 1 = best); ``relevant`` the
    held-out ``(user_id, item_id)`` pairs a user is known to like, repeats
    allowed.  Users averaged are those with at least one relevant movie and a
    list: precision is hits / k, recall hits / relevant movies.  Both sides
    are reduced per user before they meet, so a heavy user moves one row.
    """
    liked = relevant.select("user_id", "item_id").distinct()
    listed = top.where(F.col("rank") <= k).select("user_id", "item_id")
    hits = listed.join(liked, ["user_id", "item_id"]).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_hits"))
    n_liked = liked.groupBy("user_id").agg(F.count(F.lit(1)).alias("_liked"))
    users = listed.select("user_id").distinct().join(n_liked, "user_id").join(hits, "user_id", "left")
    h = F.coalesce(F.col("_hits"), F.lit(0)).cast("double")
    return users.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_users"),
        F.sum(h).cast("bigint").alias("n_hits"),
        F.avg(h / F.lit(float(k))).alias("precision_at_k"),
        F.avg(h / F.col("_liked")).alias("recall_at_k"),
    ).select(F.lit(k).alias("k"), "n_users", "n_hits", "precision_at_k", "recall_at_k")


def threshold_curve(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision and recall of predicting 1 from each distinct score on, one row per score.

    Returns ``threshold, n_predicted, n_true, precision, recall``.  Recall is null when no
    row has label 1.
    """
    true = (F.col(label) == 1.0).cast("long")
    falling = scored.groupBy((-F.col(score)).alias("_falling")).agg(F.count(F.lit(1)).alias("n"), F.sum(true).alias("true"))
    n_predicted, n_true = (F.col(c) + F.col(f"{c}_before") for c in ("n", "true"))
    running = sums_before(falling, [], "_falling", ["n", "true"])
    return running.select(
        (F.lit(0.0) - F.col("_falling")).alias("threshold"),
        n_predicted.alias("n_predicted"), n_true.alias("n_true"),
        (n_true / n_predicted).alias("precision"),
        F.try_divide(n_true, running.agg(F.sum("true")).scalar()).alias("recall"),
    )


def _places(rows: DataFrame, score: str, place: str) -> DataFrame:
    """Add each row's ``place`` among the other class: the share of it that ``score`` puts on the right side.

    ``rows`` holds ``n`` rows of class ``_positive`` (0 or 1) each.
    """
    classes = {"p": F.col("_positive"), "q": 1 - F.col("_positive")}
    counts = rows.groupBy(score).agg(*(F.sum(F.col("n") * c).alias(name) for name, c in classes.items()))
    running = sums_before(counts, [], score, ["p", "q"])
    positives, negatives = (running.agg(F.sum(name)).scalar() for name in classes)
    lower = F.col("q_before") + F.col("q") / 2
    higher = positives - F.col("p_before") - F.col("p") / 2
    places = running.select(score, F.try_divide(lower, negatives).alias("_below"), F.try_divide(higher, positives).alias("_above"))
    return (rows.join(places, score)
            .withColumn(place, F.when(F.col("_positive") == 1, F.col("_below")).otherwise(F.col("_above")))
            .drop("_below", "_above"))


def auc_gap(scored: DataFrame, first: str, second: str, label: str = "label") -> DataFrame:
    """Whether two scores of the same rows differ in AUC by more than chance, one row.

    Returns ``n_positive, n_negative, auc_first, auc_second, gap, std_error``.  The gap is
    the mean difference of the rows' places, so its error follows from how those differences
    spread in both classes.  AUCs and gap are null when a class is missing, the error also
    when one has a single row.
    """
    positive = (F.col(label) == 1.0).cast("long").alias("_positive")
    rows = scored.groupBy(F.col(first).alias("_a"), F.col(second).alias("_b"), positive).agg(F.count(F.lit(1)).alias("n"))
    placed = _places(_places(rows, "_a", "_place_a"), "_b", "_place_b")
    checkpoint_dir(scored.sparkSession)
    placed = placed.withColumn("d", F.col("_place_a") - F.col("_place_b")).checkpoint()
    total = lambda value, positive: F.sum(F.when(F.col("_positive") == positive, F.col("n") * value))
    mean = lambda name, positive: F.try_divide(total(F.col(name), positive), total(F.lit(1), positive))
    means = [placed.agg(mean("d", k)).scalar() for k in (0, 1)]
    off = F.col("d") - F.when(F.col("_positive") == 1, means[1]).otherwise(means[0])
    report = placed.withColumn("squares", off * off).agg(
        *(F.coalesce(total(F.lit(1), k), F.lit(0)).alias(name) for k, name in ((1, "n_positive"), (0, "n_negative"))),
        mean("_place_a", 1).alias("auc_first"), mean("_place_b", 1).alias("auc_second"),
        *(total(F.col("squares"), k).alias(f"squares_{k}") for k in (0, 1)))
    variance = lambda k, n: F.col(f"squares_{k}") / (F.col(n) - 1) / F.col(n)
    return report.select(
        "n_positive", "n_negative", "auc_first", "auc_second", (F.col("auc_first") - F.col("auc_second")).alias("gap"),
        F.when((F.col("n_positive") > 1) & (F.col("n_negative") > 1),
               F.sqrt(variance(1, "n_positive") + variance(0, "n_negative"))).alias("std_error"))
