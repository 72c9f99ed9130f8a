"""Running sums over groups of any size, and the reports built on them."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.metrics import auc_gap, threshold_curve
from quarry.operators.running import sums_before
from quarry.plans import classification


def test_a_group_with_most_rows_is_spread_over_ranges(spark):
    rng = np.random.default_rng(2)
    rows = [(None if g == 5 else int(g), int(p), int(p % 7)) for g, n in ((1, 3), (2, 900), (5, 40), (7, 1)) for p in rng.permutation(n)]
    frame = spark.createDataFrame(rows, "g int, p int, n int")
    ranged = sums_before(frame, ["g"], "p", ["n"], num_ranges=6).withColumn("task", F.spark_partition_id())
    found = {(r.g, r.p): r.n_before for r in ranged.collect()}
    assert found == {(g, p): sum(n for h, q, n in rows if h == g and q < p) for g, p, _ in rows}
    assert ranged.where("g = 2").groupBy("task").count().agg(F.max("count")).first()[0] < 900


def test_threshold_curve_by_hand(spark):
    scored = spark.createDataFrame([(0.5, 1.0), (0.5, 0.0), (-0.0, 1.0), (0.0, 0.0), (2.0, 1.0), (-1.0, 0.0)], "score double, label double")
    rows = sorted(map(tuple, threshold_curve(scored).collect()), reverse=True)
    assert rows == [(2.0, 1, 1, 1.0, 1 / 3), (0.5, 3, 2, 2 / 3, 2 / 3), (0.0, 5, 3, 3 / 5, 1.0), (-1.0, 6, 3, 0.5, 1.0)]
    assert math.copysign(1, rows[2][0]) == 1
    assert [r.recall for r in threshold_curve(scored.where("label = 0")).collect()] == [None] * 3
    assert threshold_curve(scored.limit(0)).collect() == []


def _gap_by_hand(rows):
    positive, negative = ([r[:2] for r in rows if r[2] == k] for k in (1, 0))
    if not positive or not negative:
        return len(positive), len(negative), None, None, None, None
    beats = lambda a, b: 1.0 if a > b else 0.5 if a == b else 0.0
    up = [[np.mean([beats(p[k], q[k]) for q in negative]) for p in positive] for k in (0, 1)]
    down = [[np.mean([beats(p[k], q[k]) for p in positive]) for q in negative] for k in (0, 1)]
    aucs = [float(np.mean(x)) for x in up]
    spread = [np.var(np.subtract(*x), ddof=1) / len(x[0]) if len(x[0]) > 1 else None for x in (up, down)]
    return len(positive), len(negative), *aucs, aucs[0] - aucs[1], None if None in spread else float(np.sqrt(sum(spread)))


@pytest.mark.parametrize("positives, negatives", [(40, 60), (1, 5), (0, 4), (0, 0), (2, 2)])
def test_auc_gap_against_all_pairs(spark, positives, negatives):
    rng = np.random.default_rng(positives)
    rows = [(float(a), float(b), float(k < positives)) for k, (a, b) in enumerate(np.round(rng.normal(size=(positives + negatives, 2)), 1))]
    found = auc_gap(spark.createDataFrame(rows, "a double, b double, label double"), "a", "b").first()
    assert tuple(found) == tuple(None if x is None else pytest.approx(x, abs=1e-12) for x in _gap_by_hand(rows))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reports_agree_with_the_scores(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    svm, logistic = ({tuple(r)[:2] + (k,): round(r.score, 9) for k, r in enumerate(rows)} for rows in (
        sorted(f(spark, path).select("example_id", "label01", "score").collect()) for f in (classification.score_svm_gd, classification.score_logistic_gd)))
    rows = [(svm[key], logistic[key], key[1]) for key in svm]
    gap = classification.auc_gap_error(spark, path).first()
    assert tuple(gap) == tuple(pytest.approx(x, abs=2e-9) for x in _gap_by_hand(rows))
    assert gap.auc_svm == pytest.approx(classification.auc_svm_gd(spark, path).first().auc)
    curve = {r.threshold: (r.n_predicted, r.n_true) for r in classification.svm_threshold_curve(spark, path).collect()}
    for threshold, counts in curve.items():
        above = [label for score, _, label in rows if score >= threshold]
        assert counts == (len(above), sum(above))
    assert set(curve) == {score for score, *_ in rows}
