"""Calibrated scores, drift of features, and retraining with new files."""

import math
import os
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry import storage
from quarry.operators.calibration import calibration_steps
from quarry.operators.examples import feature_drift
from quarry.plans import classification, examples_reports, text_ingest


def _steps_by_hand(rows):
    """Each score's probability is the greatest, over its starts, of the least mean up to any end."""
    scores = sorted({s for s, _ in rows})
    labels = [[int(y) for s, y in rows if s == score] for score in scores]
    total, positive = (np.cumsum([0, *(f(y) for y in labels)]).tolist() for f in (len, sum))
    mean = lambda a, b: Fraction(positive[b] - positive[a], total[b] - total[a])
    steps = {}
    for i, score in enumerate(scores):
        best = max(min(mean(a, b) for b in range(i + 1, len(scores) + 1)) for a in range(i + 1))
        steps.setdefault(best, []).append((score, len(labels[i]), sum(labels[i])))
    return [(k + 1, min(s for s, *_ in own), max(s for s, *_ in own), sum(n for _, n, _ in own), sum(p for *_, p in own), float(best))
            for k, (best, own) in enumerate(sorted(steps.items()))]


@pytest.mark.parametrize("size, slope", [(0, 0), (1, 0), (60, 3), (60, -3), (80, 0.5), (40, 100)])
def test_calibration_is_the_best_rising_fit(spark, size, slope):
    rng = np.random.default_rng(size)
    scores = np.round(rng.normal(size=size), 1) + 0.0
    rows = [(float(s), float(rng.random() < 1 / (1 + math.exp(-slope * s)))) for s in scores]
    found = calibration_steps(spark.createDataFrame(rows, "score double, label double").repartition(3))
    assert sorted(map(tuple, found.collect())) == _steps_by_hand(rows)


def test_written_calibration_covers_all_scores(spark, sf01, scratch_dir):
    steps = classification.calibrate_svm_scores(spark, sf01, scratch_dir).orderBy("step").collect()
    scored = [(round(r.score, 9) + 0.0, r.label01) for r in classification.score_svm_gd(spark, sf01).collect()]
    assert [tuple(r) for r in steps] == _steps_by_hand(scored)


def _drift_by_hand(old, new):
    sides = [[{i: v for i, v in zip(*row) if v is not None and v == v} for row in rows] for rows in (old, new)]
    out = {}
    for feature in {i for rows in sides for row in rows for i in row}:
        shares = [sum(feature in row for row in rows) / len(rows) if rows else None for rows in sides]
        columns = [np.sort([row.get(feature, 0.0) for row in rows]) for rows in sides]
        at = np.concatenate(columns)
        below = [np.searchsorted(c, at, side="right") / len(c) for c in columns if len(c)]
        out[feature] = (*shares, float(np.abs(below[0] - below[1]).max()) if len(below) == 2 else None)
    return out


def _approx(rows):
    return {k: tuple(None if x is None else pytest.approx(x, abs=1e-12) for x in row) for k, row in rows.items()}


def test_feature_drift_against_whole_columns(spark):
    rng = np.random.default_rng(4)
    odd = [([0, 3], [float("nan"), None]), ([], []), ([1, 9], [0.0, float("inf")]), ([1], [-0.0])]
    make = lambda n, shift: [([0, 1, 2], [float(x) for x in np.round(rng.normal(shift, 1, 3), 1)]) for _ in range(n)]
    old, new = make(50, 0) + odd, make(30, 0.5) + odd[:2] * 4
    frame = lambda rows: spark.createDataFrame(rows, "indices array<int>, values array<double>")
    for a, b in ((old, new), (new, old), (old, []), ([], new), (old, old * 2), (odd, odd[1:2])):
        found = {r.feature: tuple(r)[1:] for r in feature_drift(frame(a), frame(b)).collect()}
        assert found == _approx(_drift_by_hand(a, b))


def test_drift_of_new_files(spark, data_root):
    path = os.path.join(data_root, "odd")
    new = [(r.indices, r["values"]) for r in text_ingest.parse_libsvm_lines(spark, path).collect()]
    old = [(r.indices, r["values"]) for r in spark.read.parquet(os.path.join(path, "examples.parquet")).collect()]
    found = {r.feature: tuple(r)[1:] for r in examples_reports.libsvm_feature_drift(spark, path).collect()}
    assert found == _approx(_drift_by_hand(old, new))


def test_only_a_better_model_is_served(spark, sf001, scratch_dir):
    reports = [sorted(map(tuple, classification.refresh_classifier(spark, sf001, scratch_dir).collect())) for _ in range(2)]
    assert reports[0] == reports[1]
    (_, n_old, n_test, auc, served), (_, n_both, _, new_auc, new_served) = reports[0]
    assert new_served == (not served) == (new_auc is not None and new_auc > auc)
    assert storage.read_text(spark, os.path.join(scratch_dir, "served")) == ("retrained" if new_served else "current")
    usable = spark.read.parquet(os.path.join(scratch_dir, "examples")).where(~F.exists("values", F.isnan))
    assert n_both - n_old + n_test == usable.count()
    weights = {r.feature: r.weight for r in spark.read.parquet(os.path.join(scratch_dir, "weights-current")).collect()}
    expected = {r.feature: r.weight for r in classification.train_logistic_gd(spark, sf001).collect()}
    assert weights == {k: pytest.approx(v, abs=1e-9) for k, v in expected.items()}
